"""Streaming ingest into the listings store.

Each micro-batch appends only its first and last observation per listing to a
table of changes; the store is not touched.  At the end of a run the new changes
are merged into the latest store snapshot.  The snapshot remembers which ``seq``
gave a listing its attributes and which its price, so neither the order of
arrival nor a replayed row or micro-batch makes a difference, and older changes
are never read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.keys import LISTING_KEY, listing_id, order_key
from estatelake.operators.upsert import NEW_KEY_ATTRIBUTES
from estatelake.schemas import LISTING_COLUMNS, LISTINGS_SCHEMA
from estatelake.sources import store
from estatelake.streaming.observations import run_to_end

BEFORE_ALL, AFTER_ALL = -(1 << 63), (1 << 63) - 1


def append_changes(batch: DataFrame, path: str) -> None:
    """Append the first and the last observation of each listing in a micro-batch."""
    row, order = F.struct(*batch.columns), order_key("seq")
    (batch.groupBy(*LISTING_KEY)
     .agg(F.array(F.min_by(row, order), F.max_by(row, order)).alias("ends"))
     .select(F.explode("ends").alias("o")).select("o.*")
     .write.mode("append").parquet(path))


def merge_changes(current: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The store with ``first_seq`` and ``last_seq`` per listing after some more changes.

    Attributes come from a listing's lowest ``seq`` ever, price and scrape time
    from its highest.  Listings of the original store stand before all changes,
    so they keep their attributes.
    """
    new = changes.groupBy(*LISTING_KEY).agg(
        F.min_by(F.struct("seq", *NEW_KEY_ATTRIBUTES), "seq").alias("first"),
        F.max_by(F.struct("seq", "price", "scraped_at"), "seq").alias("last"))
    earlier = F.col("first.seq") < F.coalesce("first_seq", F.lit(AFTER_ALL))
    later = F.col("last.seq") > F.coalesce("last_seq", F.lit(BEFORE_ALL))
    fixed = {"id": F.coalesce("id", listing_id()),
             "price_currency": F.when(F.col("first_seq").isNull(), "EUR").otherwise(F.col("price_currency")),
             "updated_at": F.when(F.col("last").isNotNull(), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))}

    def value(name: str) -> Column:
        if name in LISTING_KEY:
            return F.col(name)
        if name in NEW_KEY_ATTRIBUTES:
            return F.when(earlier, F.col(f"first.{name}")).otherwise(F.col(name))
        if name in ("price", "scraped_at"):
            return F.when(later, F.col(f"last.{name}")).otherwise(F.col(name))
        return fixed.get(name, F.col(name))

    return current.join(new, LISTING_KEY, "full_outer").select(
        *[value(c).cast(LISTINGS_SCHEMA[c].dataType).alias(c) for c in LISTING_COLUMNS],
        F.least("first_seq", "first.seq").alias("first_seq"), F.greatest("last_seq", "last.seq").alias("last_seq"))


def stream_upsert(spark: SparkSession, listings: DataFrame, observations_stream: DataFrame,
                  store_root: str, checkpoint: str, as_of) -> DataFrame:
    """Run the ingest stream to the end of the available input and return the current store.

    ``listings`` is the store before the first run; later runs on the same
    ``store_root`` continue from the snapshot of the one before.  Changes are
    kept per snapshot they follow, so those of a run that died are merged by the next.
    """
    if store.current_snapshot(spark, store_root) is None:
        before = F.lit(BEFORE_ALL)
        store.write_snapshot(listings.select(*LISTING_COLUMNS, before.alias("first_seq"), before.alias("last_seq")),
                             store_root)
    snapshot = store.current_snapshot(spark, store_root)
    changes = os.path.join(store_root, "changes", f"after-{os.path.basename(snapshot)}")
    spark.createDataFrame([], observations_stream.schema).write.mode("append").parquet(changes)
    run_to_end(observations_stream.writeStream
               .foreachBatch(lambda df, epoch: append_changes(df, changes))
               .option("checkpointLocation", checkpoint))
    new = spark.read.schema(observations_stream.schema).parquet(changes)
    if not new.isEmpty():
        store.write_snapshot(merge_changes(spark.read.parquet(snapshot), new, as_of), store_root)
    return read_store(spark, store_root)


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest committed store snapshot with the listings columns."""
    return spark.read.parquet(store.current_snapshot(spark, store_root)).select(*LISTING_COLUMNS)
