"""Shared market terms as column expressions.

* *listed* is ``coalesce(listed_date, scraped_at)``;
* *active* means listed by ``as_of`` and not sold by ``as_of``;
* *days on market* counts day boundaries from listed to ``least(sold_date, as_of)``;
* a trailing window ``(as_of - n days, as_of]`` and the one before it drive
  growth figures: ``(mean recent / mean before - 1) * 100``.

``as_of`` is always an argument; no operator reads the clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value) -> Column:
    """A timestamp literal (or column) from text such as '2025-01-01 00:00:00'."""
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def listed() -> Column:
    return F.coalesce(F.col("listed_date"), F.col("scraped_at"))


def is_active(as_of) -> Column:
    t = ts(as_of)
    return (listed() <= t) & (F.col("sold_date").isNull() | (F.col("sold_date") > t))


def days_on_market(as_of) -> Column:
    return F.datediff(F.least(F.col("sold_date"), ts(as_of)), listed())


def in_window(col, as_of, start_days: int, end_days: int = 0) -> Column:
    """``col`` in (as_of - start_days, as_of - end_days]."""
    c = F.col(col) if isinstance(col, str) else col
    t = ts(as_of)
    return (c > t - F.expr(f"INTERVAL {start_days} DAYS")) & (c <= t - F.expr(f"INTERVAL {end_days} DAYS"))


def mean_if(value: Column, cond: Column) -> Column:
    return F.avg(F.when(cond, value))


def growth_pct(recent_mean: Column, prior_mean: Column) -> Column:
    """Percentage change of two means; NULL when either side is missing."""
    return (F.try_divide(recent_mean, prior_mean) - 1) * 100


def growth(value: Column, time_col: str, as_of, days: int) -> Column:
    """Aggregate: growth of the mean of ``value`` over the last ``days`` versus the ``days`` before."""
    recent = mean_if(value, in_window(time_col, as_of, days, 0))
    prior = mean_if(value, in_window(time_col, as_of, 2 * days, days))
    return growth_pct(recent, prior)
