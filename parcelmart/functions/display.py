"""Display helpers for reports: outcome labels, outcome order and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmart.functions.delivery import DELIVERY_STATUSES

# Readable label of each delivery outcome code, in display order.
OUTCOME_LABELS = {
    "early": "Early",
    "on_time": "On time",
    "late_1_3_days": "1–3 days late",
    "late_4_7_days": "4–7 days late",
    "late_8_plus_days": "8+ days late",
    "not_delivered": "Not delivered",
}


def _label_map() -> Column:
    pairs = []
    for code, label in OUTCOME_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def outcome_label(status: Column | str = "delivery_status", keep_code: bool = True) -> Column:
    """Label of an outcome code; an unknown code keeps itself, or gives NULL when ``keep_code`` is False."""
    col = F.col(status) if isinstance(status, str) else status
    label = F.try_element_at(_label_map(), col)
    return F.coalesce(label, col) if keep_code else label


def outcome_rank(status: Column | str = "delivery_status") -> Column:
    """1-based display position of an outcome; NULL for an unknown one so it sorts last."""
    col = F.col(status) if isinstance(status, str) else status
    order = F.array(*[F.lit(s) for s in DELIVERY_STATUSES])
    return F.nullif(F.array_position(order, col), F.lit(0))


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals as ``rint(x * 10^n) / 10^n`` (ties to even)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c.cast("double") * scale) / scale
