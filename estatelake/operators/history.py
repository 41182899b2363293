"""Type 2 history of listings: every state a listing was seen in, and for how long it was valid."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.keys import LISTING_KEY
from estatelake.sources import store

STATE_COLUMNS = ["url", "address", "postal_code", "city", "price", "size_m2", "rooms", "property_type",
                 "listing_type"]


def with_adjacent(rows: DataFrame, value: Column, name: str, after: bool = False,
                  bucket: str = "day") -> DataFrame:
    """Add ``name``: ``value`` of the listing's previous row by ``scraped_at``, or of its next one.

    Rows of one listing have different times.  The neighbour is found in two
    levels, inside each (listing, ``bucket``) slice and then between slices,
    so a listing observed extremely often is spread over many tasks.
    """
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    rows = rows.withColumn("_value", value).withColumn("_slice", F.date_trunc(bucket, "scraped_at"))
    inside = Window.partitionBy(*LISTING_KEY, "_slice").orderBy("scraped_at")
    between = Window.partitionBy(*LISTING_KEY).orderBy("_slice")
    slices = (rows.groupBy(*LISTING_KEY, "_slice").agg(edge("_value", "scraped_at").alias("_edge"))
              .select(*LISTING_KEY, "_slice", step("_edge").over(between).alias("_far")))
    return (rows.withColumn("_near", step("_value").over(inside)).join(slices, [*LISTING_KEY, "_slice"])
            .withColumn(name, F.coalesce("_near", "_far")).drop("_value", "_slice", "_near", "_far"))


def listing_snapshots(observations: DataFrame) -> DataFrame:
    """One row per version of a listing: its state, ``valid_from`` and ``valid_to`` (NULL: still valid).

    A version is a longest run of consecutive observations with the same state;
    NULL equals NULL, and a state that returns is a new version.  Of several
    observations at the same time the one with the highest ``seq`` counts.
    """
    state = F.struct(*STATE_COLUMNS)
    rows = (observations.groupBy(*LISTING_KEY, "scraped_at").agg(F.max_by(state, "seq").alias("state")))
    rows = with_adjacent(rows, F.col("state"), "before")
    starts = rows.filter(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    versions = with_adjacent(starts.drop("before"), F.col("scraped_at"), "valid_to", after=True)
    return versions.select(*LISTING_KEY, "state.*", F.col("scraped_at").alias("valid_from"), "valid_to")


def update_history(observations: DataFrame, state_dir: str) -> DataFrame:
    """Add observations to the history kept in ``state_dir`` and return the whole history.

    Only listings observed anew are computed again, from all their
    observations, so late ones find their place and repeated ones change nothing.
    """
    spark = observations.sparkSession
    log, root = os.path.join(state_dir, "observation_log"), os.path.join(state_dir, "history")
    observations.select(*LISTING_KEY, "seq", "scraped_at", *STATE_COLUMNS).write.mode("append").parquet(log)
    seen, current = spark.read.parquet(log), store.current_snapshot(spark, root)
    if current is None:
        history = listing_snapshots(seen)
    else:
        touched = observations.select(*LISTING_KEY).distinct()
        history = (spark.read.parquet(current).join(touched, LISTING_KEY, "left_anti")
                   .unionByName(listing_snapshots(seen.join(touched, LISTING_KEY, "left_semi"))))
    return spark.read.parquet(store.write_snapshot(history, root))
