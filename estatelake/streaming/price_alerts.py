"""Streaming price-change events with alerts.

A late observation can fall between two observations already seen, which
changes the events around it.  So micro-batches only append their rows to an
observation log.  At the end of a run, the events of the listings observed anew
are computed again from all their observations and committed as a snapshot with
the kept events of all other listings.  Replayed rows and micro-batches are
exact copies, which count once, so the result always equals the batch form over
everything seen so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.trends import price_changes
from estatelake.sources import store
from estatelake.streaming.observations import log_to_end

EVENT_COLUMNS = ["property_id", "source", "address", "old_price", "new_price", "change_percent",
                 "timestamp", "alert"]


def with_alert(events: DataFrame, alert_pct: float) -> DataFrame:
    """Flag events whose absolute change reaches ``alert_pct`` percent."""
    return events.withColumn("alert", F.abs(F.col("change_percent")) >= F.lit(float(alert_pct))) \
        .select(*EVENT_COLUMNS)


def updated_events(events: DataFrame, seen: DataFrame, new: DataFrame) -> DataFrame:
    """``events`` after the ``new`` ones of all observations ``seen``; only their listings are computed again."""
    anew = new.select(F.col("source").alias("_source"), F.col("source_id").alias("_id")).distinct()

    def is_anew(listing: str):
        return F.col("source").eqNullSafe(F.col("_source")) & F.col(listing).eqNullSafe(F.col("_id"))

    return (events.join(anew, is_anew("property_id"), "left_anti")
            .unionByName(price_changes(seen.join(anew, is_anew("source_id"), "left_semi"))))


def price_change_alerts(spark: SparkSession, observations_stream: DataFrame, state_dir: str,
                        alert_pct: float = 5.0) -> DataFrame:
    """Run the event stream to the end of the available input; return the event table."""
    root = os.path.join(state_dir, "events")
    seen, new = log_to_end(observations_stream.select("source", "source_id", "seq", "address", "price", "scraped_at"),
                           state_dir, root)
    current = store.current_snapshot(spark, root)
    if current is None:
        current = store.write_snapshot(price_changes(seen), root)
    elif not new.isEmpty():
        current = store.write_snapshot(updated_events(spark.read.parquet(current), seen, new), root)
    return with_alert(spark.read.parquet(current), alert_pct)
