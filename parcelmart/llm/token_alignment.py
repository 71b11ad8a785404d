"""Which tokens of two tokenizers stand for the same text.

Each tokenizer's tokens and the bytes they cover form an incidence matrix in compressed sparse rows. The
product of one with the other's transpose, added up row by row (Gustavson's way), links all tokens that
overlap. Where two linked tokens end at the same byte, both tokenizations can be cut, and the cuts make
groups. The product of the matrices of tokens and the groups they close links the tokens that end together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.llm.bpe import loaded
from parcelmart.llm.texts import bound_batches

SLICE_CHARS = 1 << 18


class Csr(NamedTuple):
    """A sparse matrix: row ``i`` has ``values`` at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Csr:
    """The matrix with these entries, those at one place added up."""
    place = rows * width + columns
    if (place[1:] < place[:-1]).any():
        order = np.argsort(place, kind="stable")
        place, values = place[order], values[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    place, values = place[first], np.add.reduceat(values, first) if len(first) else values
    starts = np.concatenate([[0], np.cumsum(np.bincount(place // width, minlength=height))]) if width else np.zeros(height + 1, np.int64)
    return Csr(starts, place % width if width else place, values, width)


def transposed(m: Csr) -> Csr:
    return from_entries(m.columns, m.rows(), m.values, m.width, len(m.starts) - 1)


def product(a: Csr, b: Csr) -> Csr:
    """``a`` times ``b``: for each entry of a row of ``a``, the row of ``b`` that it names is added."""
    n = np.diff(b.starts)[a.columns]
    at = np.arange(int(n.sum())) + np.repeat(b.starts[a.columns] - np.cumsum(n) + n, n)
    return from_entries(np.repeat(a.rows(), n), b.columns[at], np.repeat(a.values, n) * b.values[at], len(a.starts) - 1, b.width)


def covering(lengths: np.ndarray) -> Csr:
    """Tokens of these ``lengths``, one after another, by the bytes they cover."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    size = int(starts[-1])
    return Csr(starts, np.arange(size), np.ones(size, np.int64), size)


def closing(ends: np.ndarray, cuts: np.ndarray) -> Csr:
    """Tokens with these ``ends`` by the groups they close."""
    tokens = np.flatnonzero(np.isin(ends, cuts, assume_unique=True))
    return from_entries(tokens, np.arange(len(cuts)), np.ones(len(cuts), np.int64), len(ends), len(cuts))


class Aligned(NamedTuple):
    overlaps: Csr  # tokens by tokens: the bytes they share
    links: Csr  # tokens by tokens: those that end together
    groups: tuple[np.ndarray, np.ndarray]  # the group of each token


def align(lengths: np.ndarray, other_lengths: np.ndarray) -> Aligned:
    """Align two tokenizations of the same bytes by the lengths of their tokens."""
    a, b = covering(lengths), covering(other_lengths)
    overlaps = product(a, transposed(b))
    ends, other_ends = a.starts[1:], b.starts[1:]
    together = ends[overlaps.rows()] == other_ends[overlaps.columns]
    cuts = ends[overlaps.rows()[together]]
    links = product(closing(ends, cuts), transposed(closing(other_ends, cuts)))
    return Aligned(overlaps, links, (np.searchsorted(cuts, ends), np.searchsorted(cuts, other_ends)))


class Vocabulary:
    """Bytes of every token, and its id in digits."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        width = len(str(len(tokens)))
        digits = np.array([str(i).rjust(width, "\0") for i in range(len(tokens))]).view(np.uint32).reshape(-1, width)
        self.digits = np.hstack([digits, np.zeros((len(tokens), 1), np.uint32)]).astype(np.uint8)


@lru_cache(maxsize=2)
def _encoders(tokenizer_json: str, piece_model: bytes):
    """Both tokenizers with their vocabularies, once per Python worker."""
    bpe, pieces = loaded(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    tokens = [
        bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(pieces.id_to_piece(list(range(pieces.get_piece_size()))))
    ]
    return bpe.merger, Vocabulary(bpe.tokens), pieces, Vocabulary(tokens)


def _written(ids: tuple, groups: tuple, vocabularies: tuple, last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` for all groups, and the number of characters up to each group's end.

    ``last`` flags the groups that end a text, which no semicolon follows.
    """
    n = len(last)
    sizes = [np.bincount(g, minlength=n) for g in groups]
    before = [np.concatenate([[0], np.cumsum(s)]) for s in sizes]
    places = np.arange(len(ids[0])) + before[1][groups[0]], np.arange(len(ids[1])) + before[0][groups[1] + 1]
    width = max(v.digits.shape[1] for v in vocabularies)
    signs = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8)
    for place, some, v in zip(places, ids, vocabularies):
        signs[place, width - v.digits.shape[1] :] = v.digits[some]
    signs[:, -1] = ord(",")
    group_ends = before[0][1:] + before[1][1:] - 1
    signs[group_ends - sizes[1], -1] = ord("|")
    signs[group_ends, -1] = np.where(last, 0, ord(";"))
    return signs[signs != 0].tobytes(), np.cumsum((signs != 0).sum(1))[group_ends]


ALIGNED = "n_a long, n_b long, groups string, link_a array<int>, link_b array<int>"


def aligned_tokens(docs: DataFrame, key: str, text: str, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Encode every text, after a space, by a byte-level BPE (a) and a sentencepiece model (b), and align them.

    Returns ``key`` (the column ``key``), the numbers of tokens ``n_a`` and ``n_b``, the ``groups`` of ids
    written as ``a1,a2|b1;a3|b2,b3``, and the ids of tokens that end together, in order, in ``link_a`` and
    ``link_b``. Strings of special tokens are plain text. Null and empty texts, and texts that the tokens
    of either model don't spell, have no tokens.
    """
    fields = StructType().add("key", docs.schema[key].dataType)
    for field in StructType.fromDDL(ALIGNED):
        fields.add(field)

    def encode(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bpe, _, pieces, b = _encoders(tokenizer_json, piece_model)
        for value, others in zip(texts, pieces.encode([t or "" for t in texts], num_threads=1)):
            data = f" {value}".encode()
            # Byte-level ids always spell their text.
            spelt = value and b"".join(map(b.tokens.__getitem__, others)) == data
            yield (bpe.encode_to_numpy(data.decode(), disallowed_special=()), np.array(others)) if spelt else (np.zeros(0, int), np.zeros(0, int))

    def aligned(texts: list[str | None]) -> list[pa.Array]:
        _, a, _, b = _encoders(tokenizer_json, piece_model)
        found = list(encode(texts))
        sizes = [np.array([len(f[side]) for f in found]) for side in (0, 1)]
        ids = [np.concatenate([f[side] for f in found]).astype(np.int64) for side in (0, 1)]
        spelt = sizes[0] > 0
        if not spelt.any():
            written, upto, links = b"", np.zeros(len(found), int), Csr(np.zeros(1, int), *[np.zeros(0, int)] * 2, 0)
            per_text = upto
        else:
            result = align(a.lengths[ids[0]], b.lengths[ids[1]])
            links, groups = result.links, result.groups
            # Groups up to the end of each text; texts without tokens repeat the number before.
            per_text = np.concatenate([[0], groups[0] + 1])[np.cumsum(sizes[0])]
            last = np.zeros(per_text[-1], bool)
            last[per_text[spelt] - 1] = True
            written, ends = _written(ids, groups, (a, b), last)
            upto = np.concatenate([[0], ends])[per_text]
        strings = pa.Array.from_buffers(pa.string(), len(found), [None, pa.py_buffer(np.concatenate([[0], upto]).astype(np.int32)), pa.py_buffer(written)])
        offsets = pa.array(np.concatenate([[0], per_text]).astype(np.int32))
        linked = [ids[0][links.rows()], ids[1][links.columns]]
        return [*map(pa.array, sizes), strings, *[pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.cumsum(pc.fill_null(pc.utf8_length(batch[1]), 0)) // SLICE_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(steps)]
            for first, end in zip(bounds, bounds[1:]):
                if first < end:
                    yield pa.RecordBatch.from_arrays([batch[0][first:end], *aligned(batch[1][first:end].to_pylist())], fields.names)

    return bound_batches(docs).select(key, text).mapInArrow(run, fields)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in all texts: ``a, b, count``.

    One of two tokens that end together ends with the bytes of the other, so there are no more pairs than
    the vocabularies have bytes, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pairs(*batch.columns), return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (pairs >> 32, pairs & 0xFFFFFFFF, n))], ["a", "b", "count"])

    counted = bound_batches(aligned).select("link_a", "link_b").mapInArrow(count, "a long, b long, count long")
    return counted.groupBy("a", "b").agg(F.sum("count").alias("count"))


def _pairs(link_a: pa.Array, link_b: pa.Array) -> np.ndarray:
    """Both ids of every link as one number."""
    return link_a.flatten().to_numpy().astype(np.int64) << 32 | link_b.flatten().to_numpy()


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` (a stored table, read twice) with ``n_best`` and ``count_sum`` in place of the links.

    ``count_sum`` adds up how often each link's pair of ids is linked in all texts. ``n_best`` counts the
    links whose pair is the most frequent one of its ``b``, ties included.
    """
    # Bounded by the vocabularies (see linked_ids).
    counts = linked_ids(aligned).toPandas().sort_values(["a", "b"])
    best = counts["count"] == counts.groupby("b")["count"].transform("max")
    codes = (counts["a"].to_numpy(np.int64) << 32) | counts["b"].to_numpy(np.int64)
    table = aligned.sparkSession.sparkContext.broadcast((codes, counts["count"].to_numpy(np.int64), best.to_numpy(np.int64)))
    kept = [f for f in aligned.schema if f.name not in ("link_a", "link_b")]
    fields = StructType(kept + [*StructType.fromDDL("n_links long, n_best long, count_sum long")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, count, best = table.value
        for batch in batches:
            at, n = np.searchsorted(codes, _pairs(batch["link_a"], batch["link_b"])), batch["link_a"].value_lengths().to_numpy()
            ends = np.cumsum(n)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[at])])[np.concatenate([[0], ends])])
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in kept], *map(pa.array, (n.astype(np.int64), total(best), total(count)))], fields.names)

    return bound_batches(aligned).mapInArrow(look_up, fields)
