"""License notices in documents, by an exact set-similarity join of text blocks and templates.

A block holds a notice if it contains at least a given share of the template's distinct words. For a
template of ``n`` words, blocks are runs of ``4 * n`` words that start every ``2 * n`` words, whatever
the line breaks, so a notice lies whole in one block even with as many other words in between.

Words are ordered by how many documents hold them, rarest first. If a block holds ``least``
words of a template, the first ``size - least + 1`` words of both, in that order, have one in
common, so only blocks with a rare template word are joined; sizes and the places of that word
rule out most of these before the words are compared.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.texts import stored

# Wording of common notices, by label.
TEMPLATES = {
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program. If not, see",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at"],
}
# Phrases that name a license wherever they stand.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
# Notices of these licenses differ from another's in the name only: its own name, and the names that rule it out if alone.
NAMES = {"gpl": ("gnu general public license", [f"gnu {kind} general public license" for kind in ("lesser", "library", "affero")])}
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> str:
    """SQL expression: the lower-case words of ``text``; none for null.

    ``lower`` also changes letters beyond ASCII, which stay parts of words.
    """
    return f"array_remove(split(lower(coalesce({text}, '')), '{NO_WORD}'), '')".replace("\\", "\\\\")


def _literal(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def _phrase_starts(phrase: str) -> str:
    """SQL expression: where ``phrase`` starts in ``words``, looked for only where its rarest word is."""
    parts = phrase.split()
    here = " and ".join(f"words[i + {j}] = '{w}'" for j, w in enumerate(parts))
    places = f"filter(sequence(0, size(words) - {len(parts)}), i -> {here})"
    needed = " and ".join(f"array_contains(words, '{w}')" for w in sorted(parts, key=lambda w: w in ("under", "the", "by")))
    return f"if(size(words) >= {len(parts)} and {needed}, {places}, cast(array() as array<int>))"


def _blocks(length: int, words: list[str], least: int) -> str:
    """SQL expression: blocks of ``words`` for templates of ``length`` words, each as those of ``words`` it holds."""
    runs = f"transform(sequence(0, greatest(size(words) - 1, 0), {2 * length}), i -> slice(words, i + 1, {4 * length}))"
    blocks = f"transform({runs}, run -> named_struct('length', {length}, 'block', array_intersect({_literal(words)}, run)))"
    return f"filter({blocks}, b -> size(b.block) >= {least})"


def find_licenses(
    docs: DataFrame, key: str, text: str, templates: Mapping[str, list[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES, share: float = 0.9
) -> DataFrame:
    """Licenses named in each document.

    Returns for every row ``key``, ``n_words``, ``starts`` (per phrase label the word positions where
    it stands), ``notices`` (labels of templates of which a block holds ``share`` of the words or more)
    and ``containment`` (the highest such share, else 0). A null text counts as empty. Repeated rows
    stay, each with its own result.
    """
    spark = docs.sparkSession
    split = [(label, re.findall(r"[a-z0-9]+", t.lower())) for label, texts in templates.items() for t in texts]
    sets, lengths = [(label, sorted(set(words))) for label, words in split], [len(words) for _, words in split]
    least = [math.ceil(share * len(words) - 1e-9) for _, words in sets]
    vocabulary = sorted({w for _, words in sets for w in words})
    starts = F.expr("named_struct(" + ", ".join(f"'{k}', {_phrase_starts(p)}" for k, p in phrases.items()) + ")")
    could = " or ".join(f"size(array_intersect(terms, {_literal(w)})) >= {n}" for (_, w), n in zip(sets, least))
    read = docs.select(F.col(key), F.col(text).alias("text"), F.expr(words_of(f"`{text}`")).alias("words"))
    read = read.select(
        F.monotonically_increasing_id().alias("row"), F.col(key), F.size("words").cast("long").alias("n_words"), starts.alias("starts"),
        F.expr(f"array_intersect({_literal(vocabulary)}, words)").alias("terms"), "text",
    )
    # One pass over the texts; only those that could hold a notice are kept for the join.
    read = stored(read.withColumn("text", F.expr(f"if({could}, text, null)")), "license-terms")

    counts = {r[0]: r[1] for r in read.select(F.explode("terms").alias("w")).groupBy("w").count().collect()}
    ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ordered)}
    prefixes = []
    for (label, words), n, length in zip(sets, least, lengths):
        words = sorted(words, key=rank.get)
        prefixes += [(length, w, i, label, words, n) for i, w in enumerate(words[: len(words) - n + 1])]
    prefixes = spark.createDataFrame(prefixes, "length int, word string, i int, label string, template array<string>, least int")

    of_length = {n: [i for i, length in enumerate(lengths) if length == n] for n in sorted(set(lengths))}
    runs = [_blocks(n, [w for w in ordered if any(w in sets[i][1] for i in same)], min(least[i] for i in same)) for n, same in of_length.items()]
    texts = read.where("text is not null").select("row", F.expr(words_of("text")).alias("words"))
    named = lambda name: f"size({_phrase_starts(name)}) > 0"
    others = [f"if(not {named(own)} and ({' or '.join(map(named, names))}), '{label}', null)" for label, (own, names) in NAMES.items()]
    texts = texts.withColumn("others", F.expr(f"array_compact(array({', '.join(others)}))"))
    blocks = texts.select("row", "others", F.explode(F.expr(f"concat({', '.join(runs)})"))).select("row", "others", "col.length", "col.block")
    first = blocks.select("row", "others", "length", "block", F.posexplode("block").alias("j", "word"))
    near = first.join(F.broadcast(prefixes), ["length", "word"]).where(
        "size(block) >= least and j <= size(block) - least and least(size(template) - i, size(block) - j) >= least"
    )
    held = near.withColumn("held", F.size(F.array_intersect("template", "block"))).where("held >= least and not array_contains(others, label)")
    found = held.groupBy("row").agg(
        F.sort_array(F.collect_set("label")).alias("notices"), F.max(F.col("held") / F.size("template")).alias("containment")
    )
    return read.join(found, "row", "left").select(
        key, "n_words", "starts", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), F.coalesce("containment", F.lit(0.0)).alias("containment")
    )
