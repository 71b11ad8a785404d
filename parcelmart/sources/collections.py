"""Scanning document collections: filter, projection, incremental cursor, sort and limit.

The operators take a DataFrame of normalised documents, so they work the same
over an Extended JSON export (see :mod:`parcelmart.sources.documents`) and
over collections landed as JSON Lines folders (:func:`read_collection_files`).
A user predicate and the cursor window are always combined with AND.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmart.sources import fs
from parcelmart.sources.tables import current_snapshot

log = logging.getLogger(__name__)

DOCUMENT_KEY = "_id"
# Landed documents carry timestamps as ISO text with microseconds.
JSON_READ_OPTIONS = {"mode": "PERMISSIVE", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


@dataclass(frozen=True)
class Cursor:
    """An incremental cursor: field, last value already loaded, optional end, and direction.

    ``direction='max'`` selects ``last <= x < end``; ``'min'`` selects
    ``end < x <= last``. Without ``last`` nothing is filtered. ``row_order``
    ('asc' or 'desc') asks for the scan to be sorted by the cursor.
    """

    field: str
    last: Any = None
    end: Any = None
    direction: str = "max"
    row_order: str | None = None

    def __post_init__(self):
        if self.direction not in ("max", "min"):
            raise ValueError("direction must be 'max' or 'min'")
        if self.row_order not in (None, "asc", "desc"):
            raise ValueError("row_order must be None, 'asc' or 'desc'")


def typed_literal(value: Any, like: DataFrame, column: str) -> Column:
    """``value`` as a literal of ``column``'s type; dates and times go through ISO text, so no
    time zone (the Python process's or the session's) shifts them."""
    dtype = like.schema[column].dataType if column in like.columns else None
    if isinstance(value, (dt.datetime, dt.date)) and dtype is not None:
        return F.lit(value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()).cast(dtype)
    lit = F.lit(value)
    return lit.cast(dtype) if dtype is not None else lit


def cursor_condition(df: DataFrame, cursor: Cursor) -> Column | None:
    """Window predicate of ``cursor`` (NULL cursor values fail it); None when ``last`` is unset."""
    if cursor.last is None:
        return None
    c = F.col(cursor.field)
    last = typed_literal(cursor.last, df, cursor.field)
    if cursor.direction == "max":
        cond = c >= last
        if cursor.end is not None:
            cond = cond & (c < typed_literal(cursor.end, df, cursor.field))
    else:
        cond = c <= last
        if cursor.end is not None:
            cond = cond & (c > typed_literal(cursor.end, df, cursor.field))
    return cond


def cursor_range(df: DataFrame, field: str, last: Any = None, end: Any = None, direction: str = "max") -> DataFrame:
    """Documents inside the cursor window (see :class:`Cursor`)."""
    cond = cursor_condition(df, Cursor(field, last, end, direction))
    return df if cond is None else df.where(cond)


def filter_documents(df: DataFrame, predicate: Column | None = None, cursor: Cursor | None = None) -> DataFrame:
    """Documents matching ``predicate`` AND the cursor window; NULL comparisons fail."""
    conds = [c for c in (predicate, cursor_condition(df, cursor) if cursor else None) if c is not None]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    # A NULL predicate drops the row, and the plain predicate can reach the scan as a pushed filter.
    return df.where(cond)


def project_documents(
    df: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    key: str = DOCUMENT_KEY,
    incremental: bool = False,
) -> DataFrame:
    """Keep (``include``) or drop (``exclude``) fields, never both.

    An inclusion always returns the key; an exclusion drops it only when the
    read is not incremental, since an incremental load merges on it. Dotted
    names reach into nested documents.
    """
    if include and exclude:
        raise ValueError("a projection can include or exclude fields, not both")
    if include:
        names = [key] + [f for f in include if f != key]
        return df.select(*[F.col(n).alias(n) if "." in n else F.col(f"`{n}`") for n in names if _has(df, n)])
    if exclude:
        out = df
        for name in exclude:
            if name == key and incremental:
                continue
            if "." in name:
                parent, child = name.rsplit(".", 1)
                if _has(out, parent):
                    out = out.withColumn(parent.split(".")[0], _drop_nested(out, name))
            elif name in out.columns:
                out = out.drop(name)
        return out
    return df


def _has(df: DataFrame, path: str) -> bool:
    dtype = df.schema
    for part in path.split("."):
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            return False
        dtype = dtype[part].dataType
    return True


def _drop_nested(df: DataFrame, path: str) -> Column:
    top, rest = path.split(".", 1)
    return F.col(f"`{top}`").dropFields(rest)


def limit_documents(df: DataFrame, n: int | None, ordered: bool = True) -> DataFrame:
    """``n`` documents; 0 or None means no limit and a negative ``n`` means ``abs(n)``."""
    if not n:
        return df
    if not ordered:
        log.warning("limiting an unsorted scan returns an arbitrary subset of documents")
    return df.limit(abs(int(n)))


def cursor_sort_direction(row_order: str | None, direction: str) -> str | None:
    """'asc' for (asc, max) and (desc, min), 'desc' for (asc, min) and (desc, max); None if unsorted."""
    if row_order is None:
        return None
    ascending = (row_order == "asc") == (direction == "max")
    return "asc" if ascending else "desc"


def sort_columns(field: str, direction: str, tie_breakers: Sequence[str] = (DOCUMENT_KEY,)) -> list[Column]:
    first = F.asc_nulls_first(field) if direction == "asc" else F.desc_nulls_last(field)
    return [first] + [F.asc_nulls_first(t) for t in tie_breakers if t != field]


def cursor_order(df: DataFrame, cursor: Cursor, tie_breakers: Sequence[str] = (DOCUMENT_KEY,)) -> DataFrame:
    """Sort a cursor scan by its cursor (see :func:`cursor_sort_direction`); unsorted without
    a row order or a last value."""
    direction = cursor_sort_direction(cursor.row_order, cursor.direction)
    if direction is None or cursor.last is None:
        return df
    return df.orderBy(*sort_columns(cursor.field, direction, tie_breakers))


@dataclass(frozen=True)
class ScanOptions:
    """Per-collection scan options."""

    predicate: Column | None = None
    include: Sequence[str] | None = None
    exclude: Sequence[str] | None = None
    sort: Sequence[Column] | None = None
    limit: int | None = None
    cursor: Cursor | None = None
    schema: StructType | str | None = None
    extra: Mapping[str, Any] = field(default_factory=dict)


def scan_collection(df: DataFrame, options: ScanOptions = ScanOptions()) -> DataFrame:
    """Apply filter (with cursor window), projection, sort and limit, in that order."""
    incremental = options.cursor is not None
    out = filter_documents(df, options.predicate, options.cursor)
    out = project_documents(out, options.include, options.exclude, incremental=incremental)
    ordered = False
    if options.sort:
        out = out.orderBy(*options.sort)
        ordered = True
    elif options.cursor is not None:
        sorted_out = cursor_order(out, options.cursor)
        ordered = sorted_out is not out
        out = sorted_out
    return limit_documents(out, options.limit, ordered=ordered)


def read_collection_files(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """A collection landed as JSON Lines under ``root/name`` (its current snapshot when it was
    landed by :func:`parcelmart.sources.csv_export.land_documents`); typed by ``schema`` when given."""
    path = fs.join(root, name)
    snapshot = current_snapshot(spark, path)
    reader = spark.read.options(**JSON_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(snapshot or path)


def read_collections(
    spark: SparkSession,
    root: str,
    names: Sequence[str] | None = None,
    options: Mapping[str, ScanOptions] | None = None,
) -> dict[str, DataFrame]:
    """Scan the named collections under ``root`` (all of them when ``names`` is None), each with
    its own options."""
    options = options or {}
    if names is None:
        names = [n for n in fs.list_names(spark, root, dirs_only=True) if not n.startswith(("_", "."))]
    out = {}
    for name in names:
        opts = options.get(name, ScanOptions())
        out[name] = scan_collection(read_collection_files(spark, root, name, opts.schema), opts)
    return out
