"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a table (an order landed many times, say) becomes one task doing a
third of the work. Here keys holding at least ``fraction`` of the rows are
found before the join is planned: every task keeps a bounded summary of its
frequent keys, the summaries are merged, and only the candidates are counted,
so no key but theirs is shuffled. At most ``1 / fraction`` keys can pass that
bar, so the list is small by construction.
Without hot keys the join is a plain one. Otherwise rows of those keys join the
other sides by broadcast where they already sit; all other rows take the
ordinary shuffled join. Every row goes to exactly one of
the two paths, so the result is the same as one plain join.

Finding hot keys reads the table once more, which pays where a join feeds a
stored table. Ordinary queries leave it off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with at least this share of the rows take the broadcast path (at most 1,000 keys).
DEFAULT_HOT_FRACTION = 0.001
# Session setting overriding that share; 0 turns the split off.
HOT_FRACTION_SETTING = "spark.parcelmart.hotKeyFraction"


def session_hot_fraction(spark, default: float | None = None) -> float | None:
    """The hot-key share for this session: the setting when present (0 means off), else ``default``."""
    value = spark.conf.get(HOT_FRACTION_SETTING, None)
    if value is None:
        return default
    fraction = float(value)
    return fraction if fraction > 0 else None


def hot_keys(df: DataFrame, key: str, fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Non-NULL values of ``key`` held by at least ``fraction`` of ``df``'s rows (at most ``1/fraction``).

    Frequent-item summaries may name keys that are not hot, never the reverse, so an exact count of the
    candidates settles it. A ``fraction`` below 0.0002 is beyond what the summaries can tell.
    """
    if not 0.0002 <= fraction <= 1:
        raise ValueError("fraction must be in [0.0002, 1]")
    # Half the share, so that no hot key is near the summaries' limit.
    seen = df.select(key).freqItems([key], fraction / 2).first()[0]
    candidates = [k for k in seen if k is not None]
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isin(candidates)).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= total * fraction).select(key)


def join_unique_sides(
    big: DataFrame,
    sides: Sequence[DataFrame],
    key: str,
    how: str = "left",
    fraction: float | None = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """``big`` joined on ``key`` to each of ``sides`` in turn, each side holding at most one row per key.

    With ``fraction`` None this is the plain chain of joins, and no keys are counted.
    """
    hot = [] if fraction is None else [r[0] for r in hot_keys(big, key, fraction).collect()]
    if not hot:
        out = big
        for side in sides:
            out = out.join(side, key, how)
        return out
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    cold, warm = big.where(~is_hot), big.where(is_hot)
    for side in sides:
        cold = cold.join(side, key, how)
        # A side has at most one row per key, so its hot part has at most as many rows as there are hot keys.
        warm = warm.join(F.broadcast(side.where(F.col(key).isin(hot))), key, how)
    return cold.unionByName(warm)
