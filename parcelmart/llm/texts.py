"""What the text operators share: reading tables, storing steps, bounding batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.session import work_folder
from parcelmart.sources.fs import join

BATCH_BYTES = 32 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(join(root, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on the cluster's shared storage and read back.

    Cuts the lineage, so a step used twice runs once and a lost executor costs no recomputation.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bound_batches(df: DataFrame) -> DataFrame:
    """``df`` unchanged; the batches its session sends to Python hold at most ``BATCH_BYTES``.

    Batches are bounded by rows alone by default, so a run of very long texts could fill a worker.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
