"""Refresh of the daily rollup.

The rollup is refreshed hourly over a horizon: a run at ``as_of`` recomputes
the day buckets lying wholly in ``[as_of - lookback, as_of - lag)``; older
buckets stay frozen, so changes that arrive later than the horizon are never
reflected.  In batch form the refreshed days replace their partitions of the
rollup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.periods import ts
from estatelake.operators.marts import daily_price_stats


def refreshed_days(as_of, lookback: str = "3 days", lag: str = "1 hour") -> tuple[Column, Column]:
    """First and last day (dates) whose bucket lies wholly inside the refresh horizon."""
    t = ts(as_of)
    start = t - F.expr(f"INTERVAL {lookback}")
    end = t - F.expr(f"INTERVAL {lag}")
    first = F.when(F.to_date(start).cast("timestamp") == start, F.to_date(start)).otherwise(
        F.date_add(F.to_date(start), 1))
    last = F.date_sub(F.to_date(end), 1)
    return first, last


def refresh_daily_stats(existing: DataFrame, listings: DataFrame, as_of, lookback: str = "3 days",
                        lag: str = "1 hour", approx: bool = False) -> DataFrame:
    """The rollup after one refresh at ``as_of``: refreshed days recomputed, others unchanged.

    Refreshed days whose rows are gone vanish; the listings scan only reads the
    refreshed time range.
    """
    first, last = refreshed_days(as_of, lookback, lag)
    fresh_rows = listings.filter((F.col("scraped_at") >= first.cast("timestamp")) &
                                 (F.col("scraped_at") < F.date_add(last, 1).cast("timestamp")))
    fresh = daily_price_stats(fresh_rows, approx=approx)
    kept = existing.filter(~F.col("day").between(first, last))
    return kept.unionByName(fresh.select(*existing.columns))


def arrival_times(observations: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Add ``arrived_at``: the latest scrape time over all rows with ``seq`` up to the row's own.

    A running maximum over the whole table, computed in two levels so that no
    task holds more than one block of ``block_size`` consecutive sequence
    numbers: a window inside each block, plus the maximum of all earlier
    blocks from a table with one row per block.
    """
    rows = observations.withColumn("_block", F.floor(F.col("seq") / F.lit(block_size)))
    blocks = rows.groupBy("_block").agg(F.max("scraped_at").alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.max("_block_max").over(before).alias("_prior_max"))
    inside = Window.partitionBy("_block").orderBy("seq").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_run_max", F.max("scraped_at").over(inside))
    return (rows.join(blocks, "_block", "left")
            .withColumn("arrived_at", F.greatest("_run_max", "_prior_max"))
            .drop("_block", "_run_max", "_prior_max"))


def replay_hourly_refresh(observations: DataFrame, first_run, last_run, lookback_days: int = 3,
                          lag: str = "1 hour", approx: bool = False) -> DataFrame:
    """Final daily rollup of an hourly refresh loop from ``first_run`` to ``last_run``.

    Each day freezes at the last run that still refreshes it, namely
    ``min(day + lookback_days, last_run)``; a day counts the observations
    (replays once) of that day that had arrived by then.  Days never refreshed
    by the loop are absent.
    """
    first_day, _ = refreshed_days(first_run, f"{lookback_days} days", lag)
    _, last_day = refreshed_days(last_run, f"{lookback_days} days", lag)
    rows = arrival_times(observations.dropDuplicates())
    day = F.to_date("scraped_at")
    freeze = F.least(F.date_add(day, lookback_days).cast("timestamp"), ts(last_run))
    kept = rows.filter(day.between(first_day, last_day) & (F.col("arrived_at") <= freeze))
    return daily_price_stats(kept, approx=approx)
