"""Billable weight banding of products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels with their inclusive upper bounds in grams; heavier goods fall in the last band.
WEIGHT_BANDS = (
    ("1. Ultra-Light (<=250g)", 250),
    ("2. Light (251g-1kg)", 1000),
    ("3. Medium (1.01kg-5kg)", 5000),
    ("4. Heavy (5.01kg-15kg)", 15000),
)
HEAVIEST_BAND = "5. Ultra-Heavy (>15kg)"
VOLUMETRIC_DIVISOR = 5.0


def billable_weight(
    weight: str = "product_weight_g",
    length: str = "product_length_cm",
    height: str = "product_height_cm",
    width: str = "product_width_cm",
) -> Column:
    """Greater of actual and volumetric weight (L x H x W / 5); NULL if any input is NULL.

    ``greatest`` skips NULLs in Spark, so the NULL case is guarded explicitly.
    """
    w, ln, h, wd = F.col(weight), F.col(length), F.col(height), F.col(width)
    volumetric = ln * h * wd / VOLUMETRIC_DIVISOR
    any_null = w.isNull() | ln.isNull() | h.isNull() | wd.isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(F.greatest(w, volumetric))


def billable_weight_band(**columns: str) -> Column:
    """Band label of the billable weight; unknown weight or size falls in the heaviest band."""
    bw = billable_weight(**columns)
    expr = None
    for label, upper in WEIGHT_BANDS:
        expr = (F.when(bw <= upper, F.lit(label)) if expr is None
                else expr.when(bw <= upper, F.lit(label)))
    return expr.otherwise(F.lit(HEAVIEST_BAND))
