"""Delivery time arithmetic and the six-way delivery outcome.

Durations are whole elapsed hours (truncated toward zero) divided by 24, the
way the warehouse has always reported them. Hours come from the interval
``end - start`` divided by one hour, which is exact for both ``TIMESTAMP`` and
``TIMESTAMP_NTZ`` columns and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted delivery outcomes, in display order.
DELIVERY_STATUSES = (
    "early",
    "on_time",
    "late_1_3_days",
    "late_4_7_days",
    "late_8_plus_days",
    "not_delivered",
)
ON_TIME_STATUSES = ("early", "on_time")
LATE_PREFIX = "late"

HOURS_PER_DAY = 24


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def elapsed_hours(start: str, end: str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return F.expr(f"({_quote(end)} - {_quote(start)}) div interval '1' hour")


def days_from_hours(hours: Column) -> Column:
    """Fractional days as a double (``hours / 24``)."""
    return hours.cast("double") / float(HOURS_PER_DAY)


def delivery_status(
    delivered: str = "order_delivered_customer_at",
    estimated: str = "order_estimated_delivery_at",
    late_short_days: int = 3,
    late_medium_days: int = 7,
) -> Column:
    """Classify one order against its estimate; never NULL.

    NULL delivery is ``not_delivered``. Delivered on or before the estimate is
    ``early`` when the estimate is at least a whole day later, else
    ``on_time``. Later deliveries are bucketed by whole elapsed days past the
    estimate; a delivered order with no estimate is ``late_8_plus_days``.
    """
    dlv, est = F.col(delivered), F.col(estimated)
    delay_h = elapsed_hours(estimated, delivered)
    # For a positive delay, whole days <= n  <=>  whole hours < (n + 1) * 24.
    return (
        F.when(dlv.isNull(), F.lit("not_delivered"))
        .when(
            dlv <= est,
            F.when(delay_h <= -HOURS_PER_DAY, F.lit("early")).otherwise(F.lit("on_time")),
        )
        .when(delay_h < (late_short_days + 1) * HOURS_PER_DAY, F.lit("late_1_3_days"))
        .when(delay_h < (late_medium_days + 1) * HOURS_PER_DAY, F.lit("late_4_7_days"))
        .otherwise(F.lit("late_8_plus_days"))
    )


def is_late(status: Column | str = "delivery_status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.startswith(LATE_PREFIX)


def is_on_time(status: Column | str = "delivery_status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*ON_TIME_STATUSES)


def day_hours(days_col: str) -> Column:
    """Recover the exact whole hours behind a ``*_days`` column."""
    return F.rint(F.col(days_col) * float(HOURS_PER_DAY)).cast("long")


def mean_days(hours_sum: Column, count: Column) -> Column:
    """Mean in days from an exact sum of whole hours and a count; NULL when count is 0."""
    return F.try_divide(hours_sum.cast("double"), count.cast("double")) / float(HOURS_PER_DAY)
