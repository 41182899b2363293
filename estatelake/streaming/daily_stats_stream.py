"""Streaming daily rollup over scrape observations.

Micro-batches append their rows to an observation log laid out by calendar
month.  At the end of a run, the days with new rows are computed again from the
log and committed as a snapshot that holds these days only; the rollup takes
each day from the latest snapshot that has it.  Late rows therefore count in
their own day however late they arrive, and other days are neither read nor
written.  Replays are exact copies and are removed when a day is computed, so
neither a replayed row nor a re-run micro-batch is counted twice.  Medians stay
exact because every day is computed from its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.marts import daily_price_stats
from estatelake.sources import store
from estatelake.streaming.observations import log_to_end

DAILY_COLUMNS = ["day", "postal_code", "city", "property_type", "listing_count", "avg_price",
                 "median_price", "avg_price_per_m2", "avg_size_m2"]


def rows_of_new_days(seen: DataFrame, new: DataFrame) -> DataFrame:
    """All distinct observations ``seen`` on days with ``new`` ones; joining on the month prunes the log."""
    day = F.to_date("scraped_at").alias("_day")
    return (seen.select("*", day).join(F.broadcast(new.select("month", day).distinct()), ["month", "_day"], "left_semi")
            .drop("month", "_day").dropDuplicates())


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each day's figures from the latest snapshot that has the day."""
    versions = spark.read.parquet(*store.snapshots(spark, root))
    latest = versions.groupBy("day").agg(F.max("run").alias("run"))
    return versions.join(F.broadcast(latest), ["day", "run"], "left_semi").select(*DAILY_COLUMNS)


def daily_price_stats_stream(spark: SparkSession, observations_stream: DataFrame, state_dir: str,
                             approx: bool = False) -> DataFrame:
    """Run the rollup stream to the end of the available input; return the rollup table.

    Observations without a time belong to no day and are left out.
    """
    root = os.path.join(state_dir, "daily_price_stats")
    rows = observations_stream.filter("scraped_at IS NOT NULL").withColumn("month", F.date_format("scraped_at", "yyyy-MM"))
    seen, new = log_to_end(rows, state_dir, root, month="month")
    run = len(store.snapshots(spark, root))
    if run == 0 or not new.isEmpty():
        fresh = daily_price_stats(rows_of_new_days(seen, new), approx=approx)
        store.write_snapshot(fresh.select(*DAILY_COLUMNS, F.lit(run).alias("run")), root)
    return read_rollup(spark, root)
