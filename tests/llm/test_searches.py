"""Searches and models on rows made up here: nulls, empty texts, repeated rows, empty tables."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from parcelmart.llm.context_mixing import SEGMENT, WIDTH, ContextMixer, context_counts, score_texts, word_counts
from parcelmart.llm.decontamination import Items, contaminated, normalised, without_contaminated
from parcelmart.llm.languages import language_column, learn_languages
from parcelmart.llm.licenses import find_licenses

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion at dawn."


def test_contaminated_texts_are_found_with_few_edits(spark):
    rows = [
        (1, "intro. " * 50 + ITEM + " more"), (2, ITEM.replace("quick", "quack").upper()), (2, ITEM[:40]), (3, None), (4, ""),
        (5, ITEM.replace("fox jumps over the lazy dog", "cat sits")), (6, "x" * 200_000 + ITEM),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "short")], "item_id long, text string")
    found = contaminated(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 0), (2, 7, 1), (6, 7, 0)]
    assert sorted(r.doc_id for r in without_contaminated(docs, "text", items, "text").collect()) == [2, 3, 4, 5]
    assert contaminated(docs, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def _fewest_edits(item: bytes, text: bytes) -> int:
    """Between an item and any region of a text, by the full table of distances."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        before, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
    return min(row)


def test_items_of_every_length_match_like_the_full_table_of_distances():
    chance = random.Random(3)
    letters = lambda most: "".join(chance.choices("abc de", k=chance.randint(0, most)))
    for _ in range(600):
        item = letters(70)
        changed = list(item)
        for _ in range(chance.randint(0, len(item) // 10 + 1)):
            at = chance.randint(0, len(changed))
            changed[at : at + chance.randint(0, 1)] = chance.choice(["", "z"])
        text, data = normalised(f"{letters(40)} {''.join(changed)} {letters(40)}"), normalised(item)
        # Without an edit to spare, an item must stand as whole words.
        edits = _fewest_edits(data if len(data) >= 10 else b" " + data + b" ", b" " + text + b" ")
        expected = {0: (edits, len(data))} if data and edits <= int(0.1 * len(data)) else {}
        assert Items([item], 0.1).matches(text) == expected, item


def test_short_and_long_items_and_shared_openings():
    found = Items(["Two plus two?", "a", "ab", "..."], 0.1).matches(normalised("What is two plus two? ab"))
    assert found == {0: (0, 12), 2: (0, 2)}
    chance = random.Random(5)
    words = lambda n: " ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n))
    long = words(300)
    assert Items([long], 0.1).matches(normalised(f"x {long} y")) == {0: (0, 2099)}
    assert Items([long], 0.1).matches(normalised(long[:1500])) == {}
    # Counting the opening's q-grams for every item alone would give some 20 million places here.
    opening = "Which of the following statements is true"
    items = Items([f"{opening} {words(8)}" for _ in range(2000)] + [f"{opening} when it rains all day"], 0.1)
    text = " ".join(f"{opening} {words(40)}" for _ in range(300)) + f" {opening} when it rains all day"
    assert items.matches(normalised(text)) == {2000: (0, 63)}


def test_license_notices_and_phrases(spark):
    rows = [
        (1, "a b\nReleased under the MIT License."), (1, "a b\nReleased under the MIT License."), (2, None), (3, "CC BY-NC cc by nc"),
        (4, "x\nThis work is licensed under the GNU General Public License, version 2\ny"), (5, "license mit the under"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.starts.mit, r.starts["cc-by-nc"], r.notices) for r in find_licenses(docs, "doc_id", "text").collect())
    assert found == [
        (1, 7, [3], [], ["mit"]), (1, 7, [3], [], ["mit"]), (2, 0, [], [], []), (3, 6, [], [0, 3], []), (4, 14, [], [], ["gpl"]), (5, 4, [], [], []),
    ]
    assert find_licenses(docs.limit(0), "doc_id", "text").count() == 0


def test_license_notices_over_several_lines(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\r\n// License, v. 2.0. If a copy",
    }
    # At every distance from the start, so that every place in a block occurs.
    rows = [(label, "word " * n + text + " word" * (60 - n)) for label, text in notices.items() for n in range(60)]
    rows.append(("", (" word" * 80).join(notices["mpl-2"].split())))
    found = find_licenses(spark.createDataFrame(rows, "label string, text string"), "label", "text").collect()
    assert len(found) == 181 and all(r.notices == [r.label] * bool(r.label) for r in found)


def test_standard_license_headers(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    apache = 'you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n'
    rows = [("gpl", gnu.format("")), ("", gnu.format("Lesser ")), ("", gnu.format("Affero ")), ("apache-2", apache)]
    found = find_licenses(spark.createDataFrame(rows, "label string, text string"), "label", "text").collect()
    assert len(found) == 4 and all(r.notices == [r.label] * bool(r.label) for r in found)


def test_languages_are_learned_and_told_apart(spark):
    texts = {"en": "the weather was fine and they went out", "de": "das wetter war schön und sie gingen hinaus"}
    labelled = spark.createDataFrame([(i, t, k) for i in range(5) for k, t in texts.items()] + [(9, None, "en"), (9, "x", None)], "id long, text string, lang string")
    filters = learn_languages(labelled, "id", "text", "lang")
    asked = spark.createDataFrame([("the weather",), ("das wetter",), (None,), ("12 !",), ("",)], "text string")
    assert [r.found.lang for r in asked.select(language_column(asked.text, filters).alias("found")).collect()] == ["en", "de", "und", "und", "und"]


def test_base_score_counts_training_words(spark):
    rows = [(1, "A b b", False), (2, "a c", True), (2, "a c", True), (3, None, False)]
    found = score_texts(spark.createDataFrame(rows, "id long, text string, held boolean"), "id", "text", "held").collect()
    # Training tokens: a, b, b and two ends, of three kinds.
    share = lambda *counts: sum(math.log10((c + 1) / 9) for c in counts)
    expected = [(1, 4, 4, share(1, 2, 2, 2)), (2, 3, 2, share(1, 0, 2)), (2, 3, 2, share(1, 0, 2)), (3, 1, 1, share(2))]
    got = sorted((r.id, r.n_tokens, r.n_known, r.base_score) for r in found)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(math.isclose(g[3], e[3]) for g, e in zip(got, expected)) and all(r.score < 0 for r in found)


def test_every_context_has_its_own_count(spark):
    r = random.Random(3)
    texts = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=3000)) for _ in range(200)]
    counts = context_counts(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    expected = {("\0" * 4 + t)[i : i + 4] for t in texts for i in range(len(t) + 1)}
    # More than a table of 2 ** 19 places would keep apart.
    assert counts.where("context >> 32 = 4").count() == len(expected) > 2**19
    assert counts.selectExpr("sum(aggregate(nexts, 0L, (a, x) -> a + (x >> 8)))").first()[0] == 4 * 200 * 3001


def slow_bits(mixer, text):
    """The same model, one bit after the other."""
    count = dict(zip(mixer.keys.tolist(), np.diff(mixer.before).tolist()))
    total = 0
    data = b"\0" * 4 + text + b"\0"
    for i in range(4, len(data)):
        if (i - 4) % SEGMENT == 0:
            weights, maps = mixer.weights[:, 0].astype(float), mixer.map[:, 0].astype(float)
        low, width = 0, 256
        for place in range(8):
            width //= 2
            x = []
            for order in (1, 2, 3, 4):
                at = (order << 32 | int.from_bytes(data[i - order : i], "little")) << 8
                zeros, ones = (sum(count.get(at + b, 0) for b in range(s, s + width)) for s in (low, low + width))
                x.append(math.log((ones + 0.2) / (zeros + 0.2)))
            level = (zeros + ones > 0) + (zeros + ones > 8)
            bit = data[i] >> (7 - place) & 1
            mixed = min(max(weights[place, level] @ x, -11.9), 11.9)
            cell = int(mixed + 12.5)
            refined = maps[place, cell]
            total += math.log2(1 + math.exp((mixed + refined) * (0.5 - bit)))
            weights[place, level] += 0.02 * (bit - 1 / (1 + math.exp(-mixed))) * np.array(x)
            maps[place, cell] += 0.02 * (bit - 1 / (1 + math.exp(-refined)))
            low += bit * width
    return total


def test_weights_learn_from_every_bit_of_a_text(spark):
    texts = [b"the cat sat on the mat. " * 20, b"", b"a dog", "ein schöner Tag ".encode() * 9, b"the cat sat on a dog. " * 200]
    rows = context_counts(spark.createDataFrame([(t.decode(),) for t in texts[:3]], "text string"), "text").collect()
    mixer = ContextMixer(np.array([r.context for r in rows]), pa.array([r.nexts for r in rows]))
    found, _ = mixer.read(texts)
    assert np.allclose(found, [slow_bits(mixer, t) for t in texts], rtol=1e-3)
    assert np.allclose(found[::-1], mixer.read(texts[::-1])[0], rtol=1e-5)


def test_memory_is_bounded_however_varied_texts_are():
    letters = np.random.default_rng(5).integers(33, 127, (300, 4000), np.uint8)
    mixer = ContextMixer(np.zeros(0, np.int64), pa.array([], pa.list_(pa.int64())))
    tracemalloc.start()
    bits, _ = mixer.read([row.tobytes() for row in letters])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (bits > 0).all() and peak < 256 << 20


def test_windows_of_many_texts_are_looked_up_once(monkeypatch):
    mixer = ContextMixer(np.zeros(0, np.int64), pa.array([], pa.list_(pa.int64())))
    looked_up, inputs = [], mixer._inputs
    monkeypatch.setattr(mixer, "_inputs", lambda windows: looked_up.extend(windows.tolist()) or inputs(windows))
    texts = [b"one text after the other"] * (3 * WIDTH)
    bits, ends = mixer.read(texts)
    assert len(looked_up) == len(set(looked_up)) == 25 and np.allclose(bits, bits[0]) and bits[0] > 0
    unscored, same_ends = mixer.read(texts, score=False)
    assert not unscored.any() and (same_ends == ends).all()


def test_only_words_that_other_groups_hold_get_their_counts_back(spark):
    asked = spark.createDataFrame([(0, 7, 2), (1, 7, 1), (2, 7, 0), (0, 8, 5), (1, 9, 0)], "part int, key long, n long")
    words, total, distinct = word_counts(asked)
    assert sorted(map(tuple, words.collect())) == [(0, 7, 3), (1, 7, 3), (2, 7, 3)] and (total, distinct) == (8, 2)


def test_texts_are_scored_without_any_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "id long, text string, held boolean")
    found = score_texts(docs, "id", "text", "held").collect()
    assert sorted((r.id, r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(r.score < 0 for r in found) and score_texts(docs.limit(0), "id", "text", "held").count() == 0


def test_signs_that_are_no_letters_have_no_language(spark):
    filters = learn_languages(spark.createDataFrame([(1, "plain words here", "en")], "id long, text string, lang string"), "id", "text", "lang")
    asked = spark.createDataFrame([("½ ²",), ("٣ 7_",), ("½ plain words here",)], "text string")
    assert [r.found.lang for r in asked.select(language_column(asked.text, filters).alias("found")).collect()] == ["und", "und", "en"]
