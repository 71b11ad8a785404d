"""Token sequences in length-delimited binary files, with an offset index for reads in any order.

A record is the length of its data (64 bits), a masked CRC-32C of that length, the data, and a masked
CRC-32C of the data, all little-endian. This is the TFRecord layout, so its readers can also read
these files from front to back. The data are the ids of one sequence, in 16 bits each where the
vocabulary allows it, else in 32. The index is a table of its own that names the file and place of
every record.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.llm.bpe import loaded
from parcelmart.llm.texts import bound_batches, free_name
from parcelmart.sources.fs import join

FILE_BYTES = 256 << 20
TASK_BYTES = 128 << 20
SLICE_BYTES = 8 << 20
_POLYNOMIAL = 0x82F63B78
_MASK = 0xA282EAD8
_ROW = 128


def _apply(tables: np.ndarray, x: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit words, given as one table per byte."""
    return tables[0][x & 255] ^ tables[1][x >> 8 & 255] ^ tables[2][x >> 16 & 255] ^ tables[3][x >> 24]


@lru_cache(maxsize=None)
def _over_zeros(doublings: int) -> np.ndarray:
    """Tables that carry a checksum over ``2 ** doublings`` pairs of zero bytes."""
    if doublings:
        half = _over_zeros(doublings - 1)
        return _apply(half, half)
    x = np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(16):
        x = np.where(x & 1, x >> 1 ^ np.uint32(_POLYNOMIAL), x >> 1)
    return x


def _carried(crc: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Each checksum carried over its own number of pairs of zero bytes."""
    for bit in range(int(pairs.max(initial=0)).bit_length()):
        far = (pairs >> bit & 1).astype(bool)
        crc[far] = _apply(_over_zeros(bit), crc[far])
    return crc


def masked_crc32c(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each of several runs of 16-bit integers that stand one after another.

    Runs are laid in rows of equal length, all rows are summed side by side, and each sum is carried
    over the rows that follow it in its run.
    """
    rows, ends = -(-sizes // _ROW), np.cumsum(sizes)
    last = np.cumsum(rows)
    # Zeros in front of a run leave its sum as it is, so a run fills its rows from the end.
    grid = np.zeros(int(rows.sum()) * _ROW, np.uint16)
    grid[np.arange(len(data)) + np.repeat(last * _ROW - ends, sizes)] = data
    sums = np.zeros(len(grid) // _ROW, np.uint32)
    step = _over_zeros(0)
    for column in np.ascontiguousarray(grid.reshape(-1, _ROW).T):
        x = sums ^ column
        sums = step[0][x & 255] ^ step[1][x >> 8 & 255] ^ x >> 16
    sums = _carried(sums, (np.repeat(last, rows) - 1 - np.arange(len(sums))) * _ROW)
    crc = _carried(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    filled = sizes > 0
    if filled.any():
        crc[filled] ^= np.bitwise_xor.reduceat(sums, (last - rows)[filled])
    crc = ~crc
    return (crc >> 15 | crc << 17) + np.uint32(_MASK)


def _places(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each record with ``pairs`` pairs of bytes, and flags of the places of its data."""
    starts = np.cumsum(pairs + 8) - pairs - 8
    data = np.ones(int((pairs + 8).sum()), bool)
    for i in range(6):
        data[starts + i] = False
    data[starts + pairs + 6] = data[starts + pairs + 7] = False
    return starts, data


def to_records(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Records, as 16-bit integers, of sequences of ``sizes`` ids (of 16 or 32 bits) that stand one after another."""
    pairs = sizes * (ids.itemsize // 2)
    starts, data = _places(pairs)
    out, lengths, content = np.empty(len(data), "<u2"), (2 * pairs).astype("<u8").view("<u2"), ids.view("<u2")
    crcs = masked_crc32c(lengths, np.full(len(sizes), 4)), masked_crc32c(content, pairs)
    for i in range(4):
        out[starts + i] = lengths[i::4]
    for place, crc in zip((starts + 4, starts + pairs + 6), crcs):
        out[place], out[place + 1] = crc & 0xFFFF, crc >> 16
    out[data] = content
    return out


def from_records(records: np.ndarray, sizes: np.ndarray, width: type) -> np.ndarray:
    """The ids of records of ``sizes`` ids each; every length and checksum is compared."""
    _, data = _places(sizes * (np.dtype(width).itemsize // 2))
    if len(records) == len(data):
        ids = records[data].view(width)
        if (records == to_records(ids, sizes)).all():
            return ids
    raise ValueError("a record does not match its length or checksum")


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive rows with about ``SLICE_BYTES`` of ids, one row at least."""
    steps = np.flatnonzero(np.diff((np.cumsum(sizes) * 4) // SLICE_BYTES)) + 1
    bounds = [0, *steps.tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(bounds, bounds[1:]) if a < b)


def _filled(sequences: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of consecutive rows and their numbers, ``SLICE_BYTES`` at a time."""
    found, size = [], 0
    for ids in sequences:
        found.append(ids)
        size += ids.nbytes
        if size >= SLICE_BYTES:
            yield np.concatenate(found), np.array([len(f) for f in found])
            found, size = [], 0
    if found:
        yield np.concatenate(found), np.array([len(f) for f in found])


def in_key_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` sorted by ``key`` over partitions of about ``TASK_BYTES`` of text.

    Null keys come first. Rows with equal keys keep the order in which they are read, and may lie in
    several partitions.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    place = free_name(docs, "place")
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    return placed.repartitionByRange(tasks, key, place).sortWithinPartitions(key, place).drop(place)


def given_ids(column: pa.Array) -> Iterator[np.ndarray]:
    """Sequences that are stored as little-endian unsigned 32-bit integers (null: none)."""
    return (np.frombuffer(v.as_py() or b"", "<u4") for v in column)


def text_ids(tokenizer_json: str, end_id: int | None = None) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Function from texts to their token ids, each closed by ``end_id``. A null text counts as empty."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def encode(column: pa.Array) -> Iterator[np.ndarray]:
        bpe = loaded(tokenizer_json)
        return (np.frombuffer(bpe.encode(v.as_py() or "") + end, "<u4") for v in column)

    return encode


def write_sequences(
    rows: DataFrame, key: str, column: str, folder: str, ids: Callable[[pa.Array], Iterable[np.ndarray]] = given_ids, n_ids: int = 1 << 32
) -> DataFrame:
    """Write one sequence of token ids per row, in the rows' order, and return the index.

    ``ids`` turns the values of ``column`` into sequences while the files are written. All ids are below
    ``n_ids``, which decides whether 16 bits hold them.

    The index holds ``key`` (the column ``key``), ``file``, ``offset`` (bytes), ``length`` (bytes of the
    data), ``n_ids`` and ``start``: the number of ids in all records before this one. Files sort by name
    as their rows do. ``folder`` must be new, on storage that all executors share and that ``pyarrow``
    can open. The index names only files of tasks that ended well, so a task that runs twice does no harm.
    """
    target, width = join(folder, "records"), np.uint16 if n_ids <= 1 << 16 else np.uint32
    fields = StructType().add("key", rows.schema[key].dataType).add("file", "string")
    for name in ("offset", "length", "n_ids", "start"):
        fields.add(name, "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(target)
        task, number, out, offset, before = TaskContext.get().partitionId(), 0, None, 0, 0
        try:
            for batch in batches:
                row = 0
                for found, sizes in _filled(ids(batch[1])):
                    if out is None or offset >= FILE_BYTES:
                        if out:
                            out.close()
                        store.create_dir(path, recursive=True)
                        name, offset, before = f"{task:08d}-{number:04d}-{uuid.uuid4().hex}.records", 0, 0
                        out, number = store.open_output_stream(f"{path}/{name}", compression=None), number + 1
                    if found.max(initial=0) >= n_ids:
                        raise ValueError(f"an id is not below {n_ids}")
                    out.write(to_records(found.astype(width), sizes))
                    lengths = sizes * np.dtype(width).itemsize
                    ends, ids_before = np.cumsum(lengths + 16), np.cumsum(sizes) - sizes
                    columns = [offset + ends - lengths - 16, lengths, sizes, before + ids_before]
                    keys = batch[0][row : row + len(sizes)]
                    yield pa.RecordBatch.from_arrays([keys, pa.array([name] * len(sizes)), *map(pa.array, columns)], fields.names)
                    row, offset, before = row + len(sizes), offset + int(ends[-1]), before + int(sizes.sum())
        finally:
            if out:
                out.close()

    bound_batches(rows).select(key, column).mapInArrow(write, fields).write.parquet(join(folder, "index"))
    return read_index(rows.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the files under ``folder`` (see :func:`write_sequences`)."""
    index = spark.read.parquet(join(folder, "index"))
    # One row a file, so one task can add them up.
    files = index.groupBy("file").agg(F.sum("n_ids").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    before = files.select("file", F.coalesce(earlier, F.lit(0)).alias("_before"))
    return index.join(before, "file").withColumn("start", F.col("start") + F.col("_before")).select(*index.columns)


def read_sequences(index: DataFrame, folder: str, seed: int | None = None) -> DataFrame:
    """The records that ``index`` lists (all, or any selection of its rows), with their ``ids`` (little-endian
    unsigned 32-bit integers).

    They come in the order of the files, or with ``seed`` in a random order over all files. Either way a
    task reads about ``TASK_BYTES``, and records that lie side by side are read at once.
    """
    source = join(folder, "records")
    size = index.agg(F.sum(F.col("length") + 16)).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    order = ["file", "offset"]
    draw = free_name(index, "draw")
    if seed is not None:
        index, order = index.withColumn(draw, F.xxhash64("file", "offset", F.lit(seed))), [draw, *order]
    dealt = index.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop(draw)
    at = [dealt.columns.index(c) for c in ("file", "offset", "length", "n_ids")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(source)
        for batch in batches:
            lengths, sizes = batch[at[2]].to_numpy(), batch[at[3]].to_numpy()
            for rows in _slices(sizes):
                names, offsets = np.array(batch[at[0]][rows].to_pylist()), batch[at[1]][rows].to_numpy()
                order = np.lexsort((offsets, names))
                names, offsets, records, some = names[order], offsets[order], lengths[rows][order] + 16, sizes[rows][order]
                apart = (names[1:] != names[:-1]) | (offsets[1:] != (offsets + records)[:-1])
                bounds, found, file, opened = [0, *(np.flatnonzero(apart) + 1).tolist(), len(some)], [], None, None
                for a, b in zip(bounds, bounds[1:]):
                    if names[a] != opened:
                        if file:
                            file.close()
                        opened, file = names[a], store.open_input_file(f"{path}/{names[a]}")
                    found.append(file.read_at(int(records[a:b].sum()), int(offsets[a])))
                file.close()
                width = np.uint16 if (records - 16 < 4 * some).any() else np.uint32
                ids = from_records(np.frombuffer(b"".join(found), "<u2"), some, width).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(4 * some)]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                columns = [column[rows] for column in batch.columns] + [data.take(pa.array(np.argsort(order)))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "ids"])

    return dealt.mapInArrow(read, StructType([*dealt.schema.fields]).add("ids", "binary"))
