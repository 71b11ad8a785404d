"""Record files: checksums bit by bit, the layout read by plain Python, and exact round trips."""

import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelmart.llm import queries
from parcelmart.llm.sequence_files import from_records, in_key_order, read_index, read_sequences, text_ids, to_records, write_sequences
from parcelmart.session import work_folder


def masked_bit_by_bit(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def parsed(data):
    """Sequences of a record file, read from front to back."""
    while data:
        (n,) = struct.unpack("<Q", data[:8])
        assert struct.unpack("<I", data[8:12])[0] == masked_bit_by_bit(data[:8])
        assert struct.unpack("<I", data[12 + n : 16 + n])[0] == masked_bit_by_bit(data[12 : 12 + n])
        yield data[12 : 12 + n]
        data = data[16 + n :]


def test_records_of_all_lengths():
    assert masked_bit_by_bit(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF
    sizes = np.array([0, 1, 2, 3, 127, 128, 129, 0, 200, 3000, 0])
    for width in (np.uint16, np.uint32):
        ids = np.random.default_rng(1).integers(0, np.iinfo(width).max, sizes.sum(), dtype=width, endpoint=True)
        runs = [r.tobytes() for r in np.split(ids, np.cumsum(sizes)[:-1])]
        records = to_records(ids, sizes)
        assert list(parsed(records.tobytes())) == runs and (from_records(records, sizes, width) == ids).all()
        for place in (0, 4, 8, 200, len(records) - 1):
            broken = records.copy()
            broken[place] ^= 1
            with pytest.raises(ValueError):
                from_records(broken, sizes, width)
        assert len(to_records(ids[:0], sizes[:0])) == 0


def test_files_hold_all_sequences_in_key_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary, library = file.read(), Tokenizer.from_file(path)
    r = random.Random(2)
    rows = [(k, r.choice([None, "", "word", "two words", "é <|endoftext|>"]), k) for k in r.sample(range(10**6), 300)]
    rows += [(None, "null key", 0), (5 * 10**6, "long text " * 10_000, 0), *[(7, "same", 0)] * 40]
    docs = spark.createDataFrame(rows, "ids long, text string, offset long")
    ordered, folder = in_key_order(docs, "ids", "text"), work_folder(spark, "test-records")
    index = write_sequences(ordered, "ids", "text", folder, text_ids(vocabulary, end_id=0), n_ids=60_000)
    found = sorted(read_sequences(index, folder).collect(), key=lambda row: row.start)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u2") for _, t, _ in rows]
    assert [(row.key, bytes(row.ids)) for row in found] == [(key, i.astype("<u4").tobytes()) for (key, *_), i in zip(rows, ids)]
    assert [row.start for row in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    files = {f.path: bytes(f.content) for f in spark.read.format("binaryFile").load(f"{folder}/records").collect()}
    assert [s for name in sorted(files) for s in parsed(files[name])] == [i.tobytes() for i in ids]

    some = read_index(spark, folder).where("key % 2 = 1")
    shuffled = read_sequences(some, folder, seed=3).collect()
    again = read_sequences(some, folder, seed=4).collect()
    assert sorted(row.start for row in shuffled) == sorted(row.start for row in found if (row.key or 0) % 2 == 1)
    assert [row.start for row in shuffled] != [row.start for row in again]
    by_start = {row.start: row.ids for row in found}
    assert all(by_start[row.start] == row.ids for row in shuffled)


def test_no_rows_and_null_ids(spark):
    none = spark.createDataFrame([], "key long, ids binary")
    folder = work_folder(spark, "test-records")
    assert read_sequences(write_sequences(none, "key", "ids", folder), folder).count() == 0
    folder = work_folder(spark, "test-records")
    row = read_sequences(write_sequences(spark.createDataFrame([("a", None)], "key string, ids binary"), "key", "ids", folder), folder).first()
    assert (row.key, row.n_ids, bytes(row.ids)) == ("a", 0, b"")


def test_query_reports_each_document(spark, scratch):
    spark.createDataFrame([(3, None), (1, "one"), (2, "one two")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = queries.stored_token_ids(spark, scratch).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(1, 0, 2), (2, 2, 3), (3, 5, 1)]
    assert rows[2].ids_crc32 == 0x2144DF1C  # of four zero bytes
