"""Declarative data checks and table profiles.

A check returns its failing rows; it passes when it returns none. The report
runs a list of declared checks and gives one row per check with its failure
count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.delivery import DELIVERY_STATUSES
from parcelmart.functions.display import round_half_even


def check_not_null(df: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is NULL (with the ``carry`` columns first)."""
    cols = [c for c in carry if c != column] + [column]
    return df.where(F.col(column).isNull()).select(*cols)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent value (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    cols = [c for c in carry if c != column] + [column]
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
        .select(*cols)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


@dataclass(frozen=True)
class Check:
    """One declared check: ``test`` is not_null, unique, relationships or accepted_values."""

    model: str
    column: str
    test: str
    parent: str | None = None
    field: str | None = None
    values: tuple[str, ...] = ()


# The checks declared on the core tables and marts.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("dim_customer", "customer_id", "unique"),
    Check("dim_customer", "customer_id", "not_null"),
    Check("dim_date", "date_key", "unique"),
    Check("dim_date", "date_key", "not_null"),
    Check("dim_products", "product_id", "unique"),
    Check("dim_products", "product_id", "not_null"),
    Check("dim_seller", "seller_id", "unique"),
    Check("dim_seller", "seller_id", "not_null"),
    Check("fact_orders", "order_id", "unique"),
    Check("fact_orders", "order_id", "not_null"),
    Check("fact_orders", "customer_id", "not_null"),
    Check("fact_orders", "customer_id", "relationships", "dim_customer", "customer_id"),
    Check("fact_orders", "delivery_status", "accepted_values", values=DELIVERY_STATUSES),
    Check("mart_seller_performance", "seller_id", "not_null"),
    Check("mart_seller_performance", "seller_id", "unique"),
    Check("mart_seller_performance", "late_delivery_pct", "not_null"),
    Check("mart_seller_perf", "seller_id", "unique"),
    Check("mart_seller_perf", "seller_id", "not_null"),
    Check("mart_seller_perf", "seller_id", "relationships", "dim_seller", "seller_id"),
    Check("mart_delivery_delay_stages", "stage", "not_null"),
    Check("mart_delivery_delay_stages", "stage", "unique"),
    Check("mart_delivery_delay_stages", "stage", "accepted_values",
          values=("approval", "seller_handling", "transit")),
    Check("mart_delivery_delay_stages", "pct_of_delay", "not_null"),
)


REPORT_SCHEMA = "model string, column_name string, test string, failures bigint, passed boolean"


def failing_rows(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows (or values) that fail ``check``; its failure count is their number."""
    df = tables[check.model]
    if check.test == "not_null":
        failing = check_not_null(df, check.column)
    elif check.test == "unique":
        failing = check_unique(df, check.column)
    elif check.test == "relationships":
        failing = check_relationships(df, check.column, tables[check.parent], check.field)
    elif check.test == "accepted_values":
        failing = check_accepted_values(df, check.column, check.values)
    else:
        raise ValueError(f"unknown test {check.test!r}")
    return failing


def count_failures(check: Check, tables: Mapping[str, DataFrame]) -> int:
    return failing_rows(check, tables).count()


def column_failures(df: DataFrame, column: str, checks: Sequence[Check], parent: DataFrame | None = None) -> DataFrame:
    """Failure counts of several checks on one column from a single pass: one row, one column per test.

    The column is grouped once (``value, n``): unique failures are non-NULL
    values with ``n > 1``, not_null failures the ``n`` of the NULL group,
    accepted_values failures the distinct non-NULL values outside the list,
    and relationships failures the ``n`` of non-NULL values that a left join
    to the parent's distinct keys leaves unmatched.
    """
    key = F.col(column)
    keyed = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    rel = next((c for c in checks if c.test == "relationships"), None)
    if rel is not None:
        parents = parent.select(F.col(rel.field).alias(column)).where(F.col(column).isNotNull()).distinct()
        keyed = keyed.join(parents.withColumn("_found", F.lit(True)), column, "left")
    metrics = []
    for c in checks:
        if c.test == "unique":
            m = F.count_if(key.isNotNull() & (F.col("_n") > 1))
        elif c.test == "not_null":
            m = F.sum(F.when(key.isNull(), F.col("_n")).otherwise(F.lit(0)))
        elif c.test == "accepted_values":
            m = F.count_if(key.isNotNull() & ~key.isin(*c.values))
        elif c.test == "relationships":
            m = F.sum(F.when(key.isNotNull() & F.col("_found").isNull(), F.col("_n")).otherwise(F.lit(0)))
        else:
            raise ValueError(f"unknown test {c.test!r}")
        metrics.append(F.coalesce(m, F.lit(0)).cast("long").alias(c.test))
    return keyed.agg(*metrics)


def count_column_failures(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> dict[Check, int]:
    """Failure counts of checks that share one model and column, computed in one Spark job."""
    first = checks[0]
    rel = next((c for c in checks if c.test == "relationships"), None)
    row = column_failures(
        tables[first.model], first.column, checks, tables[rel.parent] if rel is not None else None
    ).first()
    return {c: int(row[c.test]) for c in checks}


def group_by_column(checks: Sequence[Check]) -> list[list[Check]]:
    """Checks grouped by (model, column), in declaration order."""
    groups: dict[tuple[str, str], list[Check]] = {}
    for c in checks:
        groups.setdefault((c.model, c.column), []).append(c)
    return list(groups.values())


def _failures(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    return failing_rows(check, tables).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.test).alias("test"),
        "failures",
    )


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per check: model, column_name, test, failures and passed.

    Each check is a global count over its failing rows (partial counts per
    task, no row shuffle beyond what the check itself needs).
    """
    parts = [_failures(c, tables) for c in checks]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


def row_counts(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """``dataset``, ``table`` and ``row_count`` for each (dataset, table) given."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(dataset).alias("dataset"), F.lit(table).alias("table"), "row_count"
        )
        for (dataset, table), df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Fact columns profiled for NULLs, with the metric name of each.
FACT_NULL_PROFILE = (
    ("null_purchase_at", "order_purchase_at"),
    ("null_approved_at", "order_approved_at"),
    ("null_delivered_carrier_at", "order_delivered_carrier_at"),
    ("null_delivered_customer_at", "order_delivered_customer_at"),
    ("null_estimated_delivery_at", "order_estimated_delivery_at"),
    ("null_avg_review_score", "avg_review_score"),
    ("null_delivery_status", "delivery_status"),
)


def null_profile(df: DataFrame, columns: Sequence[tuple[str, str]] = FACT_NULL_PROFILE) -> DataFrame:
    """A ``total_rows`` row, then one row per (metric, column) with its NULL count and % of rows.

    All counts come from one aggregate pass; ``unpivot`` turns the single row
    into one row per metric.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(col).isNull()).alias(metric) for metric, col in columns],
    )
    metrics = ["total_rows"] + [metric for metric, _ in columns]
    long = counts.select(
        "total_rows", *[F.col(m).alias(f"_v_{m}") for m in metrics]
    ).unpivot(["total_rows"], [f"_v_{m}" for m in metrics], "metric", "count")
    return long.select(
        F.regexp_replace("metric", "^_v_", "").alias("metric"),
        "count",
        round_half_even(
            F.try_divide(F.col("count").cast("double"), F.col("total_rows").cast("double")) * 100.0, 1
        ).alias("pct_of_total"),
    )


def date_coverage(fact: DataFrame) -> DataFrame:
    """Earliest and latest purchase and delivery times."""
    return fact.agg(
        F.min("order_purchase_at").alias("earliest_order"),
        F.max("order_purchase_at").alias("latest_order"),
        F.min("order_delivered_customer_at").alias("earliest_delivery"),
        F.max("order_delivered_customer_at").alias("latest_delivery"),
    )
