"""Score texts with a bit-wise context-mixing language model.

The next bit of a text is predicted from the counts of contexts of one to four bytes in all training
texts. The predictions are mixed in the logistic domain by weights that a gate selects (the place of
the bit in its byte, and how well the longest context is known), and an adaptive map then corrects the
mixed probability. Weights and map learn from every bit they score. They start every ``SEGMENT`` bytes of
a text from the same values, the mean of what all training texts end with, so a score doesn't depend on
other texts that are scored, and the segments of long texts are read side by side like short texts.

The counts are a table of whole contexts that grows with the training texts. Texts are dealt to groups
of similar length, and each group is joined to the counts of its own contexts. The segments of a group are
read side by side, a byte of each at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.llm.texts import bound_batches, stored

ORDERS = (1, 2, 3, 4)
LEVELS, CELLS = 3, 25
PRIOR, RATE = 0.2, 0.02
# Bytes of a segment, and how many segments are read side by side.
SEGMENT, WIDTH = 4096, 750
GROUP_BYTES, GROUP_ROWS = 16 << 20, 8000
# Four 32-bit numbers, one for each order, moved as one value.
_FOUR = np.complex128
_GAP = 4
_PART = 1 << 20


def _parts(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Five-byte windows ending at each byte to predict, and the text each belongs to.

    Every text starts after zero bytes, and one zero byte is its end. Long texts are cut in parts
    that still see the bytes before them.
    """
    group, owners, size = [], [], 0
    for i, text in enumerate(texts):
        whole = b"\0" * _GAP + text + b"\0"
        for at in range(_GAP, len(whole), _PART):
            group.append(whole[at - _GAP : at + _PART])
            owners.append(i)
            size += len(group[-1])
            if size >= _PART:
                yield _windows(group, owners)
                group, owners, size = [], [], 0
    if group:
        yield _windows(group, owners)


def _windows(group: list[bytes], owners: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(group) + b"\0\0\0"
    windows = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)) & np.uint64((1 << 40) - 1)
    lengths = np.array([len(g) for g in group])
    keep = np.ones(lengths.sum(), bool)
    starts = np.cumsum(lengths) - lengths
    keep[(starts[:, None] + np.arange(_GAP)).ravel()] = False
    return _context_first(windows[np.flatnonzero(keep) - _GAP]), np.repeat(owners, lengths - _GAP)


def _segment(text: bytes, at: int) -> bytes:
    """The segment of a text, with its end, that starts at ``at``; and the bytes before it."""
    before = text[max(at - _GAP, 0) : at].rjust(_GAP, b"\0")
    return before + text[at : at + SEGMENT] + b"\0" * (len(text) < at + SEGMENT)


def _context_first(windows: np.ndarray) -> np.ndarray:
    """Windows with the byte to predict lowest and the one before it highest, so those that end alike sort together."""
    return (windows & np.uint64((1 << 32) - 1)) << np.uint64(8) | windows >> np.uint64(32)


def _context(windows: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes before the one to predict, marked with their number."""
    return windows >> np.uint64(8 * (5 - order)) | np.uint64(order << 32)


def _summed(keys: Sequence[np.ndarray], times: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(times), len(found)).astype(np.int64)


def context_counts(training: DataFrame, text: str) -> DataFrame:
    """``context, nexts``: for every context in ``training`` the bytes that follow it, each as ``256 * count + byte``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for w, _ in _parts([(t.as_py() or "").encode("utf-8", "replace") for t in batch[0]]):
                parts.append(np.unique(w, return_counts=True))
                if len(parts) == 8:
                    parts = [_summed(*map(list, zip(*parts)))]
            if parts:
                windows, times = _summed(*map(list, zip(*parts)))
                for order in ORDERS:
                    keys, n = _summed([_context(windows, order) << np.uint64(8) | windows & np.uint64(255)], [times])
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    counted = bound_batches(training).select(text).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.groupBy(F.shiftright("key", 8).alias("context")).agg(F.collect_list(F.expr("n * 256 + (key & 255)")).alias("nexts"))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens of ``texts``; and for every token which of them it is, and its text.

    Tokens are words, A-Z lower-cased, and one end for each text.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))).combine_chunks()
    words, owners = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    distinct = [*coded.dictionary.cast(pa.binary()).to_pylist(), b""]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)
    which = np.append(coded.indices.to_numpy(), np.full(len(texts), len(distinct) - 1))
    return hashes, which, np.append(owners[real.to_numpy(zero_copy_only=False)], np.arange(len(texts)))


def _times(which: np.ndarray, owners: np.ndarray, held_out: pa.ChunkedArray, distinct: int) -> np.ndarray:
    """How often each distinct token occurs in the texts to learn from."""
    learned = pc.fill_null(pc.invert(held_out), False).to_numpy()
    return np.bincount(which[learned[owners]], minlength=distinct)


def _word_sums(rows: pa.Table, shared: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Tokens, known tokens and sum of log shares of each text, given the counts of words that other groups hold too."""
    words, which, owners = _tokens(rows["text"])
    times = _times(which, owners, rows["held_out"], len(words))
    if len(shared):
        order = np.argsort(words)
        times[order[np.searchsorted(words, shared, sorter=order)]] = counts
    known, shares = times > 0, np.log10((times + 1) / size)
    return np.stack([np.bincount(owners, each, len(rows)) for each in (None, known[which], shares[which])], 1)


def asked_counts(docs: DataFrame) -> DataFrame:
    """``part, key, n`` of ``docs`` (``part, held_out, text``): what the texts of each group have to look up.

    Every context is listed once a group, without ``n``; every word once, with its times in the texts to learn from.
    """

    def ask(docs: pa.Table) -> pa.Table:
        texts = [(t.as_py() or "").encode("utf-8", "replace") for t in docs["text"]]
        found = []
        for windows, _ in _parts(texts):
            found.append(np.unique(windows >> np.uint64(8)))
            if len(found) == 8:
                found = [np.unique(np.concatenate(found))]
        found = np.unique(np.concatenate(found)) << np.uint64(8)
        contexts = np.concatenate([np.unique(_context(found, order)) for order in ORDERS]).view(np.int64)
        words, which, owners = _tokens(docs["text"])
        times = _times(which, owners, docs["held_out"], len(words))
        keys = pa.array(np.concatenate([contexts, words]))
        return pa.table({"part": pa.repeat(docs["part"][0], len(keys)), "key": keys, "n": pa.concat_arrays([pa.nulls(len(contexts), pa.int64()), pa.array(times)])})

    # Texts are brought together first: far fewer keys are then listed than from texts of all groups mixed.
    return docs.select("part", "held_out", "text").groupBy("part").applyInArrow(ask, "part int, key long, n long")


def word_counts(asked: DataFrame) -> tuple[DataFrame, int, int]:
    """``part, key, c`` for the words of ``asked`` that other groups hold too; how many tokens there are to learn from, and how many kinds.

    Most words occur in one group alone, which knows their counts itself.
    """
    everywhere = Window.partitionBy("key")
    found = asked.select("part", "key", "n", F.sum("n").over(everywhere).alias("c"), F.min("part").over(everywhere).alias("first"))
    seen = Observation()
    found = found.observe(seen, F.sum("n").alias("total"), F.count_if(F.expr("part = first and c > 0")).alias("distinct"))
    words = stored(found.where("c > n").select("part", "key", "c"), "word-counts")
    return words, seen.get["total"] or 0, seen.get["distinct"]


def _numbered(segments: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lengths of segments, which of their windows stands at each step of each, and these windows.

    Segments stand longest first, each after the bytes before it. Those with too many windows are cut in parts.
    """
    few = (segments[at : at + 100] for at in range(0, len(segments), 100))
    coded = pa.chunked_array([_windows(s, range(len(s)))[0] for s in few]).dictionary_encode().combine_chunks()
    windows = coded.dictionary.to_numpy()
    if len(windows) > _PART // 2 and len(segments) > 1:
        half = len(segments) // 2
        del coded, windows
        return _numbered(segments[:half]) + _numbered(segments[half:])
    lengths = np.array([len(s) - _GAP for s in segments])
    ids = np.zeros((len(segments), lengths[0]), np.int32)
    ids[np.arange(lengths[0]) < lengths[:, None]] = coded.indices.to_numpy()
    return [(lengths, np.ascontiguousarray(ids.T), windows)]


def _joined(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Numbered parts in runs of at most four, whose windows are still few enough to look up together."""
    run, n_windows = [], 0
    for part in parts:
        if run and (len(run) == 4 or n_windows + len(part[2]) > _PART // 2):
            yield run
            run, n_windows = [], 0
        run.append(part)
        n_windows += len(part[2])
    if run:
        yield run


class ContextMixer:
    """Counts of contexts, and the weights and map that every text starts with."""

    def __init__(self, contexts: np.ndarray, nexts: pa.ListArray, start: np.ndarray | None = None):
        packed = nexts.flatten().to_numpy()
        keys = np.repeat(contexts, nexts.value_lengths().to_numpy()) << 8 | packed & 255
        order = np.argsort(keys)
        self.keys = keys[order].astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(packed[order] >> 8)])
        size = 8 * LEVELS * len(ORDERS)
        if start is None:
            start = np.concatenate([np.full(size, 0.4), np.tile(np.linspace(-12, 12, CELLS), 8)])
        self.weights = start[:size].reshape(8, 1, LEVELS, len(ORDERS)).astype(np.float32)
        self.map = start[size:].reshape(8, 1, CELLS).astype(np.float32)

    def _inputs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window and place of a bit: log odds by order, and level of the longest context."""
        odds = np.empty((len(windows), 8, len(ORDERS)), np.float32)
        for k, order in enumerate(ORDERS):
            # Short contexts are shared by many windows, so each is looked up once.
            pairs, shared = np.unique(_context(windows, order) << np.uint64(8) | windows & np.uint64(255), return_inverse=True)
            found, level = np.empty((len(pairs), 8), np.float32), np.empty((len(pairs), 8), np.int8)
            at = pairs & ~np.uint64(255)
            low, high = (self.before[np.searchsorted(self.keys, x)] for x in (at, at + np.uint64(256)))
            for place in range(8):
                bit = (pairs >> np.uint64(7 - place) & np.uint64(1)).astype(bool)
                middle = at + np.uint64(128 >> place)
                half = self.before[np.searchsorted(self.keys, middle)]
                found[:, place] = np.log((high - half + PRIOR) / (half - low + PRIOR))
                level[:, place] = (high > low).astype(int) + (high - low > 8)
                at, low, high = np.where(bit, middle, at), np.where(bit, half, low), np.where(bit, high, half)
            odds[:, :, k] = found[shared]
        return odds, level[shared]

    def read(self, texts: Sequence[bytes], score: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Information in each text, its end included, in bits; and the weights and map it ends with (the mean of its segments').

        Without ``score`` the information isn't worked out, and is 0.
        """
        bits, mean = np.zeros(len(texts)), np.zeros((len(texts), self.weights.size + self.map.size))
        segments = [(i, at) for i, text in enumerate(texts) for at in range(0, len(text) + 1, SEGMENT)]
        segments.sort(key=lambda s: -min(len(texts[s[0]]) + 1 - s[1], SEGMENT))
        owners = np.array([i for i, _ in segments])
        numbered = (
            part for first in range(0, len(segments), WIDTH)
            for part in _numbered([_segment(texts[i], at) for i, at in segments[first : first + WIDTH]])
        )
        for parts in _joined(numbered):
            # Segments share most of their windows, so these are looked up once for several parts.
            windows, places = np.unique(np.concatenate([w for *_, w in parts]), return_inverse=True)
            odds, level = self._inputs(windows)
            codes, nexts = (level @ LEVELS ** np.arange(8)).astype(np.int16), windows.astype(np.uint8)
            for lengths, ids, known in parts:
                ids, places = places[: len(known)].astype(np.int32).take(ids), places[len(known) :]
                costs, ends = self._side_by_side(lengths, ids, odds.reshape(len(odds), -1), codes.take(ids), nexts.take(ids), score)
                mine, owners = owners[: len(lengths)], owners[len(lengths) :]
                np.add.at(bits, mine, costs / math.log(2))
                np.add.at(mean, mine, ends * np.array([n / (len(texts[i]) + 1) for i, n in zip(mine, lengths)])[:, None])
        return bits, mean

    def _side_by_side(
        self, lengths: np.ndarray, ids: np.ndarray, odds: np.ndarray, codes: np.ndarray, nexts: np.ndarray, score: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cost of each segment and what it ends with. Segments stand longest first.

        ``ids``, ``codes`` and ``nexts`` hold for each step and segment the row of ``odds``, the levels and the byte.
        """
        n_all = len(lengths)
        # The eight bits of a byte have weights and maps of their own, so they are treated in one step.
        # Those of all segments stand together for each level and cell.
        size = 8 * n_all
        weights = np.repeat(self.weights.transpose(2, 1, 0, 3), n_all, 1).reshape(-1).view(_FOUR)
        maps = np.repeat(self.map.transpose(2, 1, 0), n_all, 1).reshape(-1)
        place = np.arange(size, dtype=np.int32)
        slots = np.arange(size).reshape(n_all, 8)
        levels = np.arange(LEVELS**8)[:, None] // LEVELS ** np.arange(8) % LEVELS * size
        # Levels seldom change from byte to byte, so the weights in use are held apart until they do.
        held, now = weights[:size].reshape(n_all, 8).copy(), np.zeros(n_all, np.int16)
        bits_of = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.float32)
        ones, eight = np.ones(len(ORDERS), np.float32), np.ones(8, np.float32)
        low, high, middle, half, rate, one = np.array([-11.9, 11.9, 12.5, 0.5, RATE, 1], np.float32)
        # Gives a number of each bit to all its orders, much faster than ``np.repeat``.
        spread = np.kron(np.eye(8), np.ones(len(ORDERS))).astype(np.float32)
        # All steps write to the same arrays, which stay in the processor's cache. ``clip`` spares a check of the indices.
        inputs, products = np.empty((2, n_all, 8 * len(ORDERS)), np.float32)
        next_bits, errors, mixes, refinements = np.empty((4, n_all, 8), np.float32)
        cells, cell_at = np.empty(size, np.int32), np.empty(size, np.int64)

        def correction(odds: np.ndarray, bit: np.ndarray, out: np.ndarray) -> np.ndarray:
            """``rate * (bit - one / (one + np.exp(-odds)))``"""
            np.exp(np.negative(odds, out), out)
            np.divide(one, np.add(out, one, out), out)
            return np.multiply(np.subtract(bit, out, out), rate, out)

        cost = np.zeros(n_all)
        for step, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()):
            x, w, product = inputs[:n], held[:n].view(np.float32), products[:n]
            bit, error, mixed, refined = next_bits[:n], errors[:n], mixes[:n], refinements[:n]
            code = codes[step, :n]
            changed = np.flatnonzero(code != now[:n])
            if len(changed):
                weights[levels[now[changed]] + slots[changed]] = held[changed]
                now[changed] = code[changed]
                held[changed] = weights[levels[now[changed]] + slots[changed]]
            odds.take(ids[step, :n], 0, x, "clip")
            bits_of.take(nexts[step, :n], 0, bit, "clip")
            np.matmul(np.multiply(x, w, product).reshape(-1, len(ORDERS)), ones, mixed.reshape(-1))
            np.minimum(np.maximum(mixed, low, mixed), high, mixed)
            cell, at = cells[: 8 * n], cell_at[: 8 * n]
            cell[:] = np.add(mixed, middle, error).reshape(-1)
            cell *= size
            cell += place[: 8 * n]
            at[:] = cell
            maps.take(at, 0, refined.reshape(-1), "clip")
            if score:
                np.multiply(np.add(mixed, refined, error), half - bit, error)
                cost[:n] += np.log(np.add(np.exp(error, error), one, error), error) @ eight
            x *= np.matmul(correction(mixed, bit, error), spread, product)
            w += x
            refined += correction(refined, bit, error)
            maps[at] = refined.reshape(-1)
        weights[levels[now] + slots] = held
        weights = weights.view(np.float32).reshape(LEVELS, n_all, 8, len(ORDERS)).transpose(1, 2, 0, 3)
        maps = maps.reshape(CELLS, n_all, 8).transpose(1, 2, 0)
        return cost, np.concatenate([weights.reshape(n_all, -1), maps.reshape(n_all, -1)], 1)


def in_groups(docs: DataFrame, key: str, text: str, group: str) -> DataFrame:
    """``docs`` with a number ``group`` shared by texts of similar length, about ``GROUP_BYTES`` and ``GROUP_ROWS`` at most."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    kind = F.floor(F.log2(size + 1)).cast("int")
    first, groups = 0, []
    for k, n_bytes, n in docs.groupBy(kind).agg(F.sum(size), F.count("*")).collect():
        count = max(-(-n_bytes // GROUP_BYTES), -(-n // GROUP_ROWS))
        groups += [F.lit(k), F.array(F.lit(first), F.lit(count))]
        first += count
    if not groups:
        return docs.withColumn(group, F.lit(0))
    dealt = F.create_map(*groups)[kind]
    return docs.withColumn(group, (dealt[0] + F.pmod(F.xxhash64(key, text), dealt[1])).cast("int"))


def learned_start(training: DataFrame, counts: DataFrame) -> np.ndarray:
    """Mean of the weights and maps that the texts of ``training`` (``part, text``) end with, by their length."""

    def learn(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts = [(t.as_py() or "").encode("utf-8", "replace") for t in texts["text"]]
        if not texts:
            return pa.table({"sums": pa.array([], pa.list_(pa.float64())), "n": pa.array([], pa.int64())})
        sizes = np.array([len(t) + 1 for t in texts])
        _, ends = _mixer(counts).read(texts, score=False)
        return pa.table({"sums": pa.array([sizes @ ends.astype(float)], pa.list_(pa.float64())), "n": pa.array([sizes.sum()], pa.int64())})

    ends = training.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(learn, "sums array<double>, n long")
    means = ends.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("col") / F.sum("n")).orderBy("pos").collect()
    return np.array([r[1] for r in means]) if means else None


def _mixer(counts: pa.Table, start: np.ndarray | None = None) -> ContextMixer:
    counts = counts.combine_chunks()
    nexts = counts["nexts"].combine_chunks()
    return ContextMixer(counts["context"].to_numpy(), nexts if isinstance(nexts, pa.Array) else pa.concat_arrays(nexts.chunks), start)


def score_texts(docs: DataFrame, key: str, text: str, held_out: str) -> DataFrame:
    """Log probability of every text under the mixed model and under single words.

    ``held_out`` is a boolean column; both models learn from the rows where it is false. Returns
    ``key, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for every row.
    Tokens are the words between ASCII white space, A-Z lower-cased, and one end; ``base_score``
    gives each the add-one share of its count. A null text counts as empty. Repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(held_out).alias("held_out"), F.col(text).alias("text"))
    rows = in_groups(rows, "key", "text", "part")
    model = stored(context_counts(rows.where("not held_out"), "text"), "context-counts")
    asked = stored(asked_counts(rows), "asked-keys")
    counts = stored(asked.where("n is null").select("part", F.col("key").alias("context")).join(model, "context"), "asked-counts")
    start = learned_start(rows.where("not held_out").select("part", "text"), counts)
    words, total, distinct = word_counts(asked.where("n is not null"))
    words = words.select("part", F.col("key").alias("context"), F.array("c").alias("nexts"), F.lit(True).alias("is_word"))
    counts = counts.withColumn("is_word", F.lit(False)).unionByName(words)
    schema = StructType([docs.schema[key]]).add("held_out", "boolean").add("n_tokens", "long").add("n_known", "long")
    schema.add("train_tokens", "long").add("base_score", "double").add("score", "double").add("bits_per_byte", "double")

    def read(rows: pa.Table, counts: pa.Table) -> pa.Table:
        texts = [(t.as_py() or "").encode("utf-8", "replace") for t in rows["text"]]
        words = counts.filter(counts["is_word"])
        base = _word_sums(rows, words["context"].to_numpy(), pc.list_flatten(words["nexts"]).to_numpy(), total + distinct + 1)
        bits = _mixer(counts.filter(pc.invert(counts["is_word"])), start).read(texts)[0]
        columns = [
            rows["key"], rows["held_out"], base[:, 0].astype(np.int64), base[:, 1].astype(np.int64), np.full(len(texts), total), base[:, 2],
            -bits * math.log10(2), bits / np.array([max(len(t), 1) for t in texts], float),
        ]
        return pa.table(columns, schema.names)

    return stored(rows.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(read, schema), "scored-texts")
