"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint is the bitwise majority of the 64-bit hashes of its word shingles, so texts
that share most shingles differ in few bits. Fingerprints are compared through an embedding:
the number of set bits in each two-bit segment. One flipped bit moves one of these counts by one,
so the Manhattan distance of two count vectors never exceeds the fingerprints' bit distance, and
fingerprints that are close lie in equal or adjacent cells of the grid of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.components import connected_components
from parcelmart.llm.texts import bound_batches, free_name, stored
from parcelmart.operators.joins import join_unique_sides

SEED = 42
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_STEP = 1 << 16
_LOW = 0x5555555555555555


def simhash(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint of ``text``: a bit is set if it is in over half of the hashes.

    Words are split at ASCII white space after lower-casing A-Z; shingles of ``words`` words are
    joined by one space and hashed by XXH64, repeats included. A text of fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").translate(LOWER_ASCII).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens)))
    starts = [0, *ends[:-1]]
    size = min(words, len(tokens))
    hashes = (xxhash.xxh64_intdigest(joined[i : j - 1], SEED) for i, j in zip(starts, ends[size - 1 :]))
    n = len(tokens) - size + 1
    found = np.fromiter(hashes, np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _STEP):
        bits = np.unpackbits(found[i : i + _STEP].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprints(text)


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints ``prints.fp`` that differ in ``max_bits`` bits or
    fewer, each pair once.

    The 32 segment counts are dealt to ``(max_bits + 2) // 2`` blocks. Two close fingerprints then
    have a block in which their counts are equal or differ by one in a single segment, so each
    fingerprint is stored in one cell a block and looked up there and in the cells one step up. The
    bit distance itself decides.
    """
    blocks = (max_bits + 2) // 2
    # Two bits a segment hold its count: the low one is set for one set bit, the high one for two.
    counts = f"((fp ^ shiftrightunsigned(fp, 1)) & {_LOW}L) | (fp & shiftleft(fp, 1) & {~_LOW}L)"
    cells = prints.select("fp", F.expr(counts).alias("counts"))
    own, up = [], []
    for block in range(blocks):
        segments = range(32 * block // blocks, 32 * (block + 1) // blocks)
        mask = sum(3 << 2 * s for s in segments)
        cell = f"(counts & {_signed(mask)}L)"
        own.append(F.expr(f"struct({block} as block, {cell} as cell, false as up)"))
        for s in segments:
            one, two = _signed(1 << 2 * s), _signed(2 << 2 * s)
            step = f"{cell} ^ if(counts & {one}L = 0, {one}L, {one | two}L)"
            up.append(F.expr(f"if(counts & {two}L = 0, struct({block} as block, {step} as cell, true as up), null)"))
    stored_in = cells.select(F.col("fp").alias("b"), F.inline(F.array(*own))).drop("up")
    looked_up = cells.select(F.col("fp").alias("a"), F.inline(F.array(*own, *up))).where("cell is not null")
    near = F.expr(f"bit_count(a ^ b) <= {max_bits} and (up or a < b)")
    return looked_up.join(stored_in, ["block", "cell"]).where(near).select("a", "b")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicate_groups(docs: DataFrame, key: str, text: str, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``key, fp, component_id`` for every row of ``docs``: its fingerprint and the smallest key
    reachable over fingerprints that differ in ``max_bits`` bits or fewer.

    Copies share a fingerprint and count as one node, so a group of copies of any size costs one
    row in the comparison. Texts without words link to each other like any others. Repeated rows
    stay; an empty table gives an empty result.
    """
    prints = bound_batches(docs).select(F.col(key), simhash_column(F.col(text), words).alias("fp"))
    prints = stored(prints, "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(firsts, max_bits)).withColumnRenamed("node", "fp")
    linked = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    found = join_unique_sides(linked, [groups], "root", "inner").select("fp", "component_id")
    return join_unique_sides(prints, [found], "fp", "inner").select(key, "fp", "component_id")


def without_near_duplicates(docs: DataFrame, key: str, text: str, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that with the smallest ``key``.

    Rows are told apart by a number of their own, so of rows with equal or null keys one stays as well.
    """
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    keyed = numbered.select(F.struct(F.col(key).alias("key"), F.col(row).alias("row")).alias("_key"), F.col(text).alias("_text"))
    groups = near_duplicate_groups(keyed, "_key", "_text", words, max_bits)
    first = groups.where("_key.row = component_id.row").select(F.col("_key.row").alias(row))
    return numbered.join(first, row, "left_semi").select(*docs.columns)
