"""Short locality-sensitive digests of texts.

A digest counts the hashed byte triplets of a text in 256 buckets, notes for each bucket in which
quartile of all buckets its count lies, and puts a length code in front. Texts that share most of
their bytes agree in most buckets, so digests can be compared without the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
_STEP = 1 << 20
# Offsets of the triplets taken from each window of five bytes; all hold the window's first byte.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
# Largest difference that still counts as likeness: bodies of unrelated texts differ by about this much.
MOST = BUCKETS


def bucket_digest(text: str | None) -> str:
    """Digest of the whole text: two hex digits for its length, then two bits a bucket.

    Equal texts have equal digests. A null text counts as empty; texts of under five bytes are
    padded with zero bytes.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").ljust(5, b"\0"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 4, _STEP):
        part = data[at : at + _STEP + 4].astype(np.uint32)
        n = len(part) - 4
        for salt, (i, j, k) in enumerate(TRIPLETS):
            mixed = (part[i : n + i] << 16 | part[j : n + j] << 8 | part[k : n + k]) * np.uint32(2654435761) + np.uint32(salt * 0x9E3779B1 & 0xFFFFFFFF)
            counts += np.bincount((mixed ^ mixed >> 15) * np.uint32(2246822519) >> 24, minlength=BUCKETS)
    low, middle, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = ((counts > low).astype(np.uint8) + (counts > middle) + (counts > high)).reshape(-1, 4)
    body = (quartiles << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8)
    length = min(255, round(12 * math.log2(1 + len(text or ""))))
    return f"{length:02x}" + body.tobytes().hex()


def digest_likeness(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Likeness of digests pair by pair: 1 for equal ones, falling to 0 as the difference reaches ``MOST``.

    A bucket adds the distance of its quartiles, with opposite quartiles counting double; the
    length codes add their distance beyond a small tolerance.
    """
    x, y = (np.frombuffer(bytes.fromhex("".join(d)), np.uint8).reshape(-1, 1 + BUCKETS // 4).astype(np.int16) for d in (a, b))
    difference = np.maximum(0, np.abs(x[:, 0] - y[:, 0]) - 2)
    for shift in (6, 4, 2, 0):
        apart = np.abs((x[:, 1:] >> shift & 3) - (y[:, 1:] >> shift & 3))
        difference = difference + apart.sum(axis=1) + 3 * (apart == 3).sum(axis=1)
    return np.maximum(0.0, 1.0 - difference / MOST)


def digest_column(text: Column) -> Column:
    """Digest of a text column; see :func:`bucket_digest`."""

    @F.pandas_udf("string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([bucket_digest(t) for t in texts], dtype=object)

    return digests(text)


def likeness_column(a: Column, b: Column) -> Column:
    """Likeness of two digest columns; see :func:`digest_likeness`."""

    @F.pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(digest_likeness(left, right))

    return likeness(a, b)
