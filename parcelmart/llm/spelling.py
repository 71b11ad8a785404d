"""Spelling variants of words: which words differ by one letter, and which form the rare ones belong to.

Two words that differ by one letter added, dropped or replaced have nearly the same letters: counted by
letter group, one has at most one letter too many and one too few. Words are arranged in a trie by these
counts, one group a level: first of 4 coarse groups, then of 8 finer ones that these split into, then of
16 and 32. A search goes down depth first with one surplus and one deficit to spend on each set of
groups. The words at the leaves it reaches are compared letter by letter.

The coarse levels are spread over the cluster: words with equal counts of the 4 groups share a cell, and
a word visits the few cells within its budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.texts import stored

COARSE_GROUPS = 4
GROUPS = 32
# Levels at which a finer set of groups begins, with a budget of its own.
STARTS = (0, 4, 12, 28)
BLOCK_WORDS = 150_000
VISITS_AT_ONCE = 100_000
WIDTH = 24
_COMPARED_AT_ONCE = 3_000_000


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each word by code point modulo 4, 8, 16 and 32, one row a word and one column a level.

    Counts are kept modulo 256. Two that are near stay so, and words that only seem near are compared later.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % GROUPS
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    fine = np.bincount(rows * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int8)
    return np.hstack([*[fine.reshape(len(words), GROUPS // n, n).sum(1, dtype=np.int8) for n in (4, 8, 16)], fine])


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one letter added, dropped or replaced turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return at < len(a) and a[at + 1 :] == b[at + (len(a) == len(b)) :]


class Letters:
    """Words as rows of letters, from both ends, so that many pairs are compared at once."""

    def __init__(self, words: list[str]):
        self.words, self.lengths = words, np.array([len(w) for w in words])
        rows = lambda parts: np.array(parts, f"U{WIDTH}").view(np.uint32).reshape(-1, WIDTH)
        self.letters, self.reversed = rows([w[:WIDTH] for w in words]), rows([w[: -WIDTH - 1 : -1] for w in words])
        self.ends = np.stack([side[:, :3].astype(np.int64) @ np.array([1 << 42, 1 << 21, 1]) for side in (self.letters, self.reversed)], 1)

    def one_apart(self, mine: np.ndarray, other: Letters, theirs: np.ndarray) -> np.ndarray:
        """:func:`one_letter_apart` of the words ``mine`` and the ``other``'s words ``theirs``, pair by pair."""
        unlike = self.letters[mine] != other.letters[theirs]
        agree = unlike.argmax(1) + (self.reversed[mine] != other.reversed[theirs]).argmax(1)
        lengths = self.lengths[mine], other.lengths[theirs]
        longest = np.maximum(*lengths)
        found = unlike.any(1) & (agree >= longest - 1) & (np.abs(np.subtract(*lengths)) <= 1)
        for i in np.flatnonzero(longest > WIDTH):
            found[i] = one_letter_apart(self.words[mine[i]], other.words[theirs[i]])
        return found


class CountTrie:
    """Words sorted by their letter counts, so that each node of the trie is a run of rows."""

    def __init__(self, words: list[str]):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.words, self.counts = [words[i] for i in order], counts[order]
        self.letters, self.short = Letters(self.words), min(map(len, words)) < 6

    def near(self, asked: list[str]) -> Iterator[tuple[int, int]]:
        """Places in ``asked`` and in ``self.words`` of all words one letter apart."""
        wanted, letters = letter_counts(asked), Letters(asked)
        nodes = [(0, 0, len(self.words), np.arange(len(asked)), None, None)]
        while nodes:
            level, first, end, who, surplus, deficit = nodes.pop()
            if level == wanted.shape[1] or len(who) * (end - first) <= _COMPARED_AT_ONCE:
                yield from self._leaf(letters, wanted, first, end, who)
                continue
            if level in STARTS:
                surplus = deficit = np.ones(len(who), np.int8)
            here = self.counts[first:end, level]
            bounds = [0, *(np.flatnonzero(np.diff(here)) + 1).tolist(), end - first]
            mine = wanted[who, level]
            for a, b in zip(bounds, bounds[1:]):
                more = mine - here[a]
                left, missing = surplus - np.maximum(more, 0), deficit + np.minimum(more, 0)
                on = (left >= 0) & (missing >= 0)
                if on.any():
                    nodes.append((level + 1, first + a, first + b, who[on], left[on], missing[on]))

    def _alike(self, mine: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that agree in the first three letters or the last three, as words of six or more do after one edit."""
        if self.short:
            return tuple(np.indices((len(mine), len(theirs))).reshape(2, -1))
        pairs = []
        for side in (0, 1):
            order = np.argsort(theirs[:, side])
            start, stop = (np.searchsorted(theirs[order, side], mine[:, side], to) for to in ("left", "right"))
            n = stop - start
            at = np.repeat(np.arange(len(mine)), n)
            found = order[np.arange(len(at)) + np.repeat(start - np.cumsum(n) + n, n)]
            new = mine[at, 0] != theirs[found, 0] if side else slice(None)
            pairs.append((at[new], found[new]))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _leaf(self, letters, wanted, first, end, who) -> Iterator[tuple[int, int]]:
        at, found = self._alike(letters.ends[who], self.letters.ends[first:end])
        who, found = who[at], found + first
        more = wanted[who, -GROUPS:] - self.counts[found, -GROUPS:]
        fits = np.abs(more).sum(1, dtype=np.int16) <= 2
        who, found = who[fits], found[fits]
        near = letters.one_apart(who, self.letters, found)
        yield from zip(who[near].tolist(), found[near].tolist())


def _cells(word: str, groups: int) -> tuple[Column, Column]:
    """The word's own cell, and all cells to visit so that of two near words at least one meets the other.

    A cell is the counts of the first ``groups`` coarse groups.
    """
    letters = F.transform(F.split(word, ""), lambda c: F.ascii(c) % COARSE_GROUPS)
    count = lambda group: F.size(F.filter(letters, lambda g: g == group))
    steps = [{}, *[{i: -1} for i in range(COARSE_GROUPS)], *[{i: -1, j: 1} for i, j in combinations(range(COARSE_GROUPS), 2)]]
    moves = sorted({tuple(step.get(i, 0) for i in range(groups)) for step in steps})
    moved = lambda move: F.array(*[F.get("counts", F.lit(i)) + by for i, by in enumerate(move)])
    return F.array(*map(count, range(groups))), F.filter(F.array(*map(moved, moves)), lambda cell: F.array_min(cell) >= 0)


def near_words(words: DataFrame, blocks: int) -> DataFrame:
    """Pairs of ``word``s (one row each, with its number ``n``) that are one letter apart, both ways round.

    Returns ``word, near, near_n``. A word has at most a few pairs per letter, so none is hot. A task
    holds the words of one block at a time, and those that visit it pass by.
    """
    # Few groups keep near words in few blocks; more are needed for cells to be smaller than many blocks.
    counts, reach = _cells("word", min(COARSE_GROUPS, 2 + int(math.log(blocks, 32))))
    block = lambda cell: F.pmod(F.xxhash64(cell), F.lit(blocks)).cast("int")
    placed = words.withColumn("counts", counts)
    held = placed.select(block(F.col("counts")).alias("block"), F.lit(False).alias("visits"), "word", "n")
    visits = placed.select(F.explode(F.array_distinct(F.transform(reach, block))).alias("block"), F.lit(True).alias("visits"), "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, trie, known = None, None, {}
        waiting, counts = [], []

        def found() -> Iterator[pa.RecordBatch]:
            nonlocal trie
            if waiting and known:
                trie = trie or CountTrie(list(known))
                pairs = [(waiting[i], counts[i], trie.words[j], known[trie.words[j]]) for i, j in trie.near(waiting)]
                # Two words of this block find each other both ways.
                pairs = [p for p in pairs if p[0] not in known or p[0] < p[2]]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], ["word", "n", "near", "near_n"])
            waiting.clear()
            counts.clear()

        for batch in batches:
            at, asks = batch[0].to_numpy(), batch[1].to_numpy(zero_copy_only=False)
            runs = [0, *(np.flatnonzero((at[1:] != at[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(at)]
            for a, b in zip(runs, runs[1:]):
                if a < b and at[a] != current:
                    yield from found()
                    current, trie, known = at[a], None, {}
                if a < b and asks[a]:
                    waiting += batch[2][a:b].to_pylist()
                    counts += batch[3][a:b].to_pylist()
                elif a < b:
                    known.update(zip(batch[2][a:b].to_pylist(), batch[3][a:b].to_pylist()))
                if len(waiting) >= VISITS_AT_ONCE:
                    yield from found()
        yield from found()

    dealt = held.unionByName(visits).repartitionById(blocks, "block").sortWithinPartitions("block", "visits")
    found = dealt.mapInArrow(search, "word string, n long, near string, near_n long")
    back = found.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.select("word", "near", "near_n").unionByName(back).distinct()


def spelling_variants(words: DataFrame, word: str, least_length: int = 7, least_n: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings in a column with one word per row.

    Returns one row per ``word`` of ``least_length`` letters and ``least_n`` occurrences: its number ``n``,
    ``n_near`` words one letter apart, and its ``form``: the most frequent of these (ties: the first in
    code-point order) with ``form_n``, if that is at least ``ratio`` times as frequent, else null.
    ``root`` follows forms to the last one. Null words don't count.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could go round in circles")
    spelt = words.select(F.col(word).alias("word")).where(F.char_length("word") >= least_length)
    counted = stored(spelt.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n), "words")
    size, most = counted.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(1))).first()
    blocks = max(counted.sparkSession.sparkContext.defaultParallelism, size // BLOCK_WORDS + 1)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(counted, blocks).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    formed = counted.join(near, "word", "left").withColumn("form_n", -F.col("best.n"))
    formed = stored(formed.select(
        "word", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_n")).alias("form_n"),
    ), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the steps; every round doubles those taken.
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
