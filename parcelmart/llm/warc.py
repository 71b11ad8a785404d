"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. Each bundle ends in a seek table of
its frames (a skippable frame, so any Zstandard reader can also read the bundle from front to
back), and an index table maps every record to its frame and its offset inside it. One record, or
any part of an archive, is read without touching the rest.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.texts import bound_batches, free_name
from parcelmart.operators.joins import join_unique_sides
from parcelmart.sources.fs import join

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
TASK_BYTES = 32 << 20
INDEX = "record_id string, bundle string, frame_start long, frame_bytes long, offset long, length long"
RECORD = "record_id string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"
_URN = "urn:record:"


def with_revisits(pages: DataFrame, key: str, payload: str, least: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: for a payload of ``least`` bytes or more that several rows share,
    the largest key among them; null for the row with that key and for every other payload.

    Rows that share both that key and the payload all keep null. ``payload`` becomes binary, null as
    empty. The groups are found on digests alone, one row a group and task. A payload that very many rows
    share meets its group by broadcast, and short payloads are spread by their key, so no task gets them all.
    """
    pages = pages.withColumn(payload, F.coalesce(F.col(payload).cast("binary"), F.lit(b"")))
    digest, own = free_name(pages, "_digest"), F.concat(F.lit("#"), F.xxhash64(key))
    pages = pages.withColumn(digest, F.when(F.length(payload) >= least, F.sha1(payload)).otherwise(own))
    long = pages.where(F.length(payload) >= least)
    shared = long.groupBy(digest).agg(F.max(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = join_unique_sides(pages.drop("refers_to"), [shared], digest).drop(digest)
    return joined.withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("refers_to")), F.col("refers_to")))


def warc_record(record_id: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names another one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_URN}{quote(record_id or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe=":/?#[]@!$&'()*+,;=%~") if uri else None,
        "WARC-Refers-To": None if refers_to is None else f"<{_URN}{quote(refers_to)}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    named = lambda h: unquote(headers[h].strip("<>").removeprefix(_URN)) if h in headers else None
    revisit = headers["WARC-Type"] == "revisit"
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of record {headers['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": named("WARC-Record-ID") or None, "record_type": headers["WARC-Type"], "refers_to": named("WARC-Refers-To"),
        "uri": headers.get("WARC-Target-URI"), "payload_bytes": int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0]),
        "payload_digest": digest, "payload": None if revisit else payload,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with compressed and plain size of each frame, closed by a fixed footer."""
    entries = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, 0x8F92EAB1)
    return struct.pack("<II", 0x184D2A5E, len(entries)) + entries


def read_seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Sizes of the frames of a bundle, from its end."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != 0x8F92EAB1:
        raise ValueError("no seek table")
    return list(struct.iter_unpack("<II", bundle[-9 - 8 * n : -9]))


def write_bundles(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (``record_id, uri, refers_to`` strings, ``payload`` binary) as bundles under
    ``folder`` and return their index.

    ``folder`` must be new, on storage that all executors share and that ``pyarrow`` can open. Bundles
    have names of their own, and the index names only those of tasks that ended well, so a task that
    runs twice does no harm. A null ``record_id`` is written as an empty one and read back as null.
    """
    spark = records.sparkSession
    target, date = join(folder, "bundles"), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch[c] for c in ("record_id", "uri", "payload", "refers_to")]))
        row = next(rows, None)
        while row is not None:
            store, path = FileSystem.from_uri(target)
            store.create_dir(path, recursive=True)
            name, start, frames, index = f"{uuid.uuid4().hex}.warc.zst", 0, [], []
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                while row is not None and start < BUNDLE_BYTES:
                    plain, places = bytearray(), []
                    while row is not None and len(plain) < FRAME_BYTES:
                        record = warc_record(*[v.as_py() for v in row], date)
                        places.append((row[0].as_py(), len(plain), len(record)))
                        plain += record
                        row = next(rows, None)
                    frame = zstandard.ZstdCompressor(level=3).compress(bytes(plain))
                    out.write(frame)
                    index += [(i, name, start, len(frame), offset, length) for i, offset, length in places]
                    frames.append((len(frame), len(plain)))
                    start += len(frame)
                out.write(seek_table(frames))
            ids, bundles, *numbers = zip(*index)
            columns = [pa.array(ids, pa.string()), pa.array(bundles, pa.string()), *[pa.array(n, pa.int64()) for n in numbers]]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in INDEX.split(", ")])

    wanted = bound_batches(records).select("record_id", "uri", "payload", "refers_to")
    wanted.mapInArrow(write, INDEX).write.parquet(join(folder, "index"))
    return spark.read.schema(INDEX).parquet(join(folder, "index"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records that ``index`` lists (all, or any selection of its rows), read frame by frame."""
    source = join(folder, "bundles")
    places = F.collect_list(F.struct("offset", "length")).alias("places")
    # The index is small beside the records it names, so their bytes decide the number of tasks.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    frames = index.repartition(tasks, "bundle", "frame_start").groupBy("bundle", "frame_start", "frame_bytes").agg(places)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(source)
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORD.split(", ")])
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(f"{path}/{frame['bundle']}") as file:
                    plain = zstandard.ZstdDecompressor().decompress(file.read_at(frame["frame_bytes"], frame["frame_start"]))
                found = [parse_record(plain[p["offset"] : p["offset"] + p["length"]]) for p in frame["places"]]
                yield pa.RecordBatch.from_pylist(found, schema)

    return frames.mapInArrow(read, RECORD)
