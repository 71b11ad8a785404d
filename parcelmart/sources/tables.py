"""Table writes with replace, append and merge dispositions.

A table is a folder of numbered snapshot folders (``v00000001`` ...). A write
that changes existing rows (replace or merge) goes to a new snapshot and
becomes current only when Spark's job commit writes its ``_SUCCESS`` marker,
so readers never see a half-written table and a run stopped before its write
leaves the table as it was. Appends add files to the current snapshot.
Older snapshots are kept; pruning them is left to the table owner.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.sources import fs

SNAPSHOT_PREFIX = "v"
COMMIT_MARKER = "_SUCCESS"
DISPOSITIONS = ("replace", "append", "merge")


def _snapshot_name(n: int) -> str:
    return f"{SNAPSHOT_PREFIX}{n:08d}"


def _snapshot_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the snapshot folders under ``path``, committed or not, ascending."""
    names = fs.list_names(spark, path, dirs_only=True)
    return sorted(
        int(n[len(SNAPSHOT_PREFIX):]) for n in names
        if n.startswith(SNAPSHOT_PREFIX) and n[len(SNAPSHOT_PREFIX):].isdigit()
    )


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot, or None for a table never written.

    Snapshots are checked from the newest down, so this costs one marker
    lookup in the usual case however long the table's history is.
    """
    for n in reversed(_snapshot_numbers(spark, path)):
        folder = fs.join(path, _snapshot_name(n))
        if fs.exists(spark, fs.join(folder, COMMIT_MARKER)):
            return folder
    return None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_snapshot(spark, path) is not None


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Current snapshot of a table written by :func:`write_table`."""
    snap = current_snapshot(spark, path)
    if snap is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(snap)


def _next_snapshot(spark: SparkSession, path: str) -> str:
    taken = _snapshot_numbers(spark, path)
    return fs.join(path, _snapshot_name((taken[-1] if taken else 0) + 1))


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (then greatest other columns).

    Implemented as ``max(struct(...))`` so it aggregates partially before the
    shuffle: a key holding a large share of the rows costs one row per task,
    not a whole group in one task as a window would.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rest = [c for c in df.columns if c not in key]
    ranked = df.select(
        *key,
        F.struct(
            *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
            F.struct(*rest).alias("_row"),
        ).alias("_best"),
    )
    return (
        ranked.groupBy(*key)
        .agg(F.max("_best").alias("_best"))
        .select(*key, "_best._row.*")
        .select(*df.columns)
    )


def merge_rows(
    current: DataFrame | None,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``.

    Without ``order_by`` an incoming row replaces the stored row of its key
    (incoming keys are first made unique). With ``order_by`` the row with the
    greatest ordering wins among stored and incoming rows, so merging batches
    in any order, or merging one again, gives the same table.

    Stored rows are split by semi and anti joins against the incoming keys:
    only rows of touched keys meet the batch in the newest-row rollup, and a
    batch much smaller than the table lets Spark broadcast its keys, so the
    stored table is scanned but never shuffled.
    """
    key = list(key)
    if order_by is None:
        incoming = updates.dropDuplicates(key)
        if current is None:
            return incoming
        kept = current.join(incoming.select(*key), key, "left_anti").select(*current.columns)
        return kept.unionByName(incoming.select(*current.columns))
    if current is None:
        return latest_per_key(updates, key, order_by)
    updates = updates.select(*current.columns)
    keys = updates.select(*key).distinct()
    untouched = current.join(keys, key, "left_anti").select(*current.columns)
    touched = current.join(keys, key, "left_semi").select(*current.columns)
    return untouched.unionByName(latest_per_key(touched.unionByName(updates), key, order_by))


def write_table(
    df: DataFrame,
    path: str,
    disposition: str = "replace",
    key: Sequence[str] | None = None,
    order_by: Sequence[str | Column] | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    sort_within: Sequence[str] = (),
) -> str:
    """Write ``df`` to the table at ``path``; returns the snapshot folder written.

    ``replace`` writes a new snapshot holding exactly ``df``; ``append`` adds
    ``df``'s rows to the current snapshot; ``merge`` upserts on ``key`` (see
    :func:`merge_rows`) into a new snapshot. ``fmt`` and ``options`` choose
    the file format (Parquet by default) and its writer options;
    ``partition_by`` lays files out in folders by value (pruned by readers'
    filters) and ``sort_within`` sorts each file so its row-group statistics
    let readers skip data.
    """
    if disposition not in DISPOSITIONS:
        raise ValueError(f"disposition must be one of {DISPOSITIONS}, not {disposition!r}")
    spark = df.sparkSession
    writer_options = dict(options or {})
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    if disposition == "append":
        target = current_snapshot(spark, path) or _next_snapshot(spark, path)
        df.write.mode("append").options(**writer_options).partitionBy(*partition_by).format(fmt).save(target)
        return target
    if disposition == "merge":
        if not key:
            raise ValueError("merge needs a key")
        current = read_table(spark, path, fmt=fmt) if table_exists(spark, path) else None
        df = merge_rows(current, df, key, order_by)
    target = _next_snapshot(spark, path)
    df.write.mode("errorifexists").options(**writer_options).partitionBy(*partition_by).format(fmt).save(target)
    return target
