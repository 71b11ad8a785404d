"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from parcelmart.functions.delivery import (
    DELIVERY_STATUSES,
    LATE_PREFIX,
    ON_TIME_STATUSES,
    days_from_hours,
    delivery_status,
    elapsed_hours,
    is_late,
    is_on_time,
    mean_days,
)
from parcelmart.functions.display import (
    OUTCOME_LABELS,
    outcome_label,
    outcome_rank,
    round_half_even,
)
from parcelmart.functions.weight import WEIGHT_BANDS, billable_weight_band

__all__ = [
    "DELIVERY_STATUSES",
    "LATE_PREFIX",
    "ON_TIME_STATUSES",
    "OUTCOME_LABELS",
    "WEIGHT_BANDS",
    "billable_weight_band",
    "days_from_hours",
    "delivery_status",
    "elapsed_hours",
    "is_late",
    "is_on_time",
    "mean_days",
    "outcome_label",
    "outcome_rank",
    "round_half_even",
]
