"""Land the orders collection continuously into the raw orders table.

Document lines arrive as text files in a folder, in any order and batching.
Each line is parsed and normalised like a batch load, then deduplicated by
document key across all micro-batches with streaming state, and appended to
a Parquet table by the file sink. The checkpoint folder records progress and
state, so a stopped query restarts where it left off and the file sink's log
makes each micro-batch land exactly once.

The dedup state holds one entry per document key ever seen (no watermark can
bound it, because a copy may arrive arbitrarily late); on a cluster use the
RocksDB state store, which keeps that state on local disk per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelmart.sources.documents import ORDER_FIELDS, normalized_order_documents

LANDED_COLUMNS = ("_id", *ORDER_FIELDS, "landed_at")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_document_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of normalised, flattened order documents, one per distinct ``_id``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir).withColumnRenamed("value", "doc")
    docs = normalized_order_documents(lines).withColumnRenamed("_landed", "landed_at")
    return docs.select(*LANDED_COLUMNS).dropDuplicates(["_id"])


def land_order_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Start the landing query; with ``available_now`` it processes what is there and stops.

    ``rocksdb_state`` selects the RocksDB state store for the session before
    the query first starts (the choice is then fixed by its checkpoint).
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = order_document_stream(spark, source_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target_dir)


def read_landed_orders(spark: SparkSession, target_dir: str) -> DataFrame:
    """The landed table as written by the file sink (only committed micro-batches)."""
    return spark.read.parquet(target_dir)
