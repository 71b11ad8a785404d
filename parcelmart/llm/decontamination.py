"""Find documents that contain benchmark items, exactly or with a few edits.

If a region of a document can be turned into an item by ``e`` edits, each edit spoils at most ``Q`` of
the item's q-grams, so of any ``Q * e + k`` of them at least ``k`` are shared, all on diagonals at most
``e`` apart (the q-gram lemma). The rarest q-grams of each item are taken, so an opening that many items
have in common costs nothing. Shared q-grams are counted in overlapping bands of diagonals, so that every
such region lies wholly in one band; bands that reach the bound are verified by alignments restricted
to the band, all of a text's side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.llm.texts import bound_batches

Q = 5
PIECE = 400
# Above this rate a short item could lose all its q-grams to the edits it may have.
MOST_EDITS = 0.1
BLOCK_ITEMS, BLOCK_BYTES = 10_000, 4 << 20
_PART, _HITS, _SIDE = 4 << 20, 4 << 20, 4096
_GAP = re.compile(rb"[^a-z0-9\x80-\xff]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and each run of other ASCII than letters and digits as one space."""
    return _GAP.sub(b" ", (text or "").encode("utf-8", "replace").translate(_LOWER)).strip()


def q_grams(data: bytes) -> np.ndarray:
    """Every run of ``Q`` bytes as one integer."""
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", data + b"\0" * 8, 0, (1,)) & np.uint64((1 << 8 * Q) - 1)


class Items:
    """Index of the rarest q-grams of benchmark items.

    An item too short for a single edit is searched with a space on either side, so as whole words.
    Items of over ``PIECE`` bytes are cut in equal parts, all of which must be found.
    """

    def __init__(self, texts: list[str], rate: float):
        if not 0 <= rate <= MOST_EDITS:
            raise ValueError(f"rate must be in [0, {MOST_EDITS}]")
        self.words, self.parts, self.lengths = {}, [], []
        pieces, items, edits = [], [], []
        for item, text in enumerate(texts):
            data = normalised(text)
            whole = data if int(rate * len(data)) else b" " + data + b" "
            parts = -(-len(whole) // PIECE)
            self.lengths.append(len(data))
            self.parts.append(parts)
            if len(whole) >= Q:
                pieces += [whole[p * len(whole) // parts : (p + 1) * len(whole) // parts] for p in range(parts)]
                items += [item] * parts
                edits += [int(rate * len(data) / parts)] * parts
            elif data:
                # Two bytes at most, hence one word.
                self.words.setdefault(data, []).append(item)
        self.items, self.edits, self.sizes = (np.array(x, np.int64) for x in (items, edits, [len(p) for p in pieces]))
        self.codes = np.full((len(pieces), max(self.sizes, default=0)), -2, np.int16)
        for row, piece in zip(self.codes, pieces):
            row[: len(piece)] = np.frombuffer(piece, np.uint8)
        self._index([q_grams(p) for p in pieces])

    def _index(self, grams: list[np.ndarray]) -> None:
        sizes = np.array([len(g) for g in grams], np.int64)
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        piece = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _, same, times = np.unique(every, return_inverse=True, return_counts=True)
        sure = sizes - Q * self.edits
        self.bounds = np.maximum(np.minimum(sure, 3), sure // 4)
        rarest = np.lexsort((times[same], piece))
        kept = rarest[place < (Q * self.edits + self.bounds)[piece]]
        kept = kept[np.argsort(every[kept], kind="stable")]
        self.piece, self.place = piece[kept], place[kept]
        self.grams, self.first, self.times = np.unique(every[kept], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 22, bool)
        self.known[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def regions(self, data: bytes, start: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``pieces, diagonals`` of the bands of ``data`` that reach their piece's bound; each band spans
        twice the piece's edits and two from that diagonal on. ``start`` is added to the diagonals.

        Texts that are long, or share very many q-grams, are halved; the halves overlap by more than any region.
        """
        halves = len(data) > _PART
        if not halves:
            grams = q_grams(data)
            found = np.flatnonzero(self.known[self._slot(grams)])
            row = np.searchsorted(self.grams, grams[found])
            row[row == len(self.grams)] = 0
            same = self.grams[row] == grams[found] if len(self.grams) else np.zeros(len(found), bool)
            found, row = found[same], row[same]
            times = self.times[row]
            halves = times.sum() > _HITS and len(data) > 8 * PIECE
        if halves:
            middle = len(data) // 2
            yield from self.regions(data[: middle + 2 * PIECE], start)
            yield from self.regions(data[middle:], start + middle)
            return
        hit = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        piece = self.piece[hit]
        band = (np.repeat(found, times) - self.place[hit] + 2 * PIECE) // (self.edits[piece] + 1)
        keys = (piece << 32) | band
        keys, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        piece, band = keys >> 32, keys & 0xFFFFFFFF
        reached = counts >= self.bounds[piece]
        piece, band = piece[reached], band[reached]
        yield piece, band * (self.edits[piece] + 1) - 2 * PIECE + start

    def matches(self, data: bytes) -> dict[int, tuple[int, int]]:
        """Per contained item its fewest edits, added up over its parts, and its length."""
        found = {i: (0, self.lengths[i]) for w in self.words.keys() & set(data.split(b" ") if self.words else ()) for i in self.words[w]}
        data = b" " + data + b" "
        best: dict[int, int] = {}
        for pieces, diagonals in self.regions(data):
            for most in np.unique(self.edits[pieces]).tolist():
                alike = np.flatnonzero(self.edits[pieces] == most)
                for at in range(0, len(alike), _SIDE):
                    chosen = alike[at : at + _SIDE]
                    p = pieces[chosen]
                    edits = banded_edits(self.codes[p], self.sizes[p], data, diagonals[chosen], 2 * (most + 1), most)
                    for i in np.flatnonzero(edits <= most).tolist():
                        best[int(p[i])] = min(best.get(int(p[i]), most), int(edits[i]))
        parts: dict[int, list[int]] = {}
        for piece, edits in best.items():
            parts.setdefault(int(self.items[piece]), []).append(edits)
        return found | {i: (sum(e), self.lengths[i]) for i, e in parts.items() if len(e) == self.parts[i]}


def banded_edits(pieces: np.ndarray, sizes: np.ndarray, data: bytes, diagonals: np.ndarray, width: int, most: int) -> np.ndarray:
    """Fewest edits between each piece and any region of ``data`` on ``width`` diagonals from its own on.

    ``pieces`` has one piece a row, of which the first ``sizes`` codes count. Above ``most``, any larger number.
    """
    longest = int(sizes.max())
    places = diagonals[:, None] + np.arange(longest + width)
    codes = np.frombuffer(data, np.uint8)
    regions = np.where((places >= 0) & (places < len(codes)), codes[np.clip(places, 0, len(codes) - 1)], np.int16(-1))
    rows, fewest = np.arange(len(sizes)), np.full(len(sizes), most + 1)
    steps = np.arange(width, dtype=np.int16)
    costs = np.zeros((len(sizes), width), np.int16)
    for i in range(longest):
        through = costs + (regions[:, i : i + width] != pieces[:, i : i + 1])
        through[:, :-1] = np.minimum(through[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(through - steps, 1) + steps
        ended = sizes == i + 1
        if ended.any():
            fewest[rows[ended]] = costs[ended].min(1)
        if i % 8 == 7 or ended.any():
            on = ~ended & (costs.min(1) <= most)
            if not on.all():
                rows, sizes, costs, regions, pieces = rows[on], sizes[on], costs[on], regions[on], pieces[on]
            if not len(rows):
                break
    return fewest


def contaminated(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str, rate: float = 0.1) -> DataFrame:
    """``key, item, edits, length`` for every document that holds a benchmark item.

    An item of any length is held if all of it is there with at most ``rate`` edits a character, after
    lower-casing and dropping punctuation; without an edit to spare, it must stand as whole words. Edits may not gather in one part of an item of over ``PIECE``
    bytes. Null items, and those without a letter or digit, match nothing; repeated ones count once. Items
    are searched in blocks of bounded size, each over all documents, so a benchmark of any size fits in memory.
    """
    schema = StructType([docs.schema[key], benchmark.schema[item]]).add("edits", "integer").add("length", "integer")
    found = [
        bound_batches(docs).select(key, text).mapInArrow(_search([r[0] for r in rows], [r[1] for r in rows], rate, schema), schema)
        for rows in _blocks(benchmark, item, item_text)
    ]
    return reduce(DataFrame.unionByName, found)


def without_contaminated(docs: DataFrame, text: str, benchmark: DataFrame, item_text: str, rate: float = 0.1) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item (see :func:`contaminated`), columns as given."""
    for rows in _blocks(benchmark, item_text, item_text):
        docs = bound_batches(docs).where(~_holds_item([r[1] for r in rows], rate)(text))
    return docs


def _blocks(benchmark: DataFrame, item: str, item_text: str) -> Iterator[list[Row]]:
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct()
    n, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // BLOCK_ITEMS), -(-n_bytes // BLOCK_BYTES))
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()


def _holds_item(texts: list[str], rate: float):
    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Items(texts, rate)
        for documents in batches:
            yield pd.Series([bool(index.matches(normalised(t))) for t in documents], dtype=bool)

    return holds


def _search(ids: list, texts: list[str], rate: float, schema: StructType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Items(texts, rate)
        for batch in batches:
            rows = [
                (k, ids[i], edits, length)
                for k, t in zip(batch[0].to_pylist(), batch[1])
                for i, (edits, length) in index.matches(normalised(t.as_py())).items()
            ]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [batch.schema.types[0], pa.array(ids).type if ids else pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

    return search
