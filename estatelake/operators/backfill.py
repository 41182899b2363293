"""Monthly backfill of the staging table from the observation history.

Store and staging table live in one table, one row per listing key: what the
store knows, and ``staged``, the row as it was last staged.  Every month writes
a new snapshot of that table, so both change together or not at all, and the
``month`` it carries tells the next run where to go on.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.keys import LISTING_KEY
from estatelake.operators.staging import price_category, size_category
from estatelake.operators.upsert import collapse_batch
from estatelake.sources import store

FIRST_SEEN = ["address", "city", "property_type", "size_m2"]
LATEST = ["price", "scraped_at"]


def advance(state: DataFrame | None, batch: DataFrame, month: datetime.date) -> DataFrame:
    """The state after one month's observations.

    A key keeps the attributes of its first row ever and takes price and scrape
    time from the month's last row, in ``seq`` order.  It is staged anew if
    price and size are positive; otherwise, and without observations in the
    month, it keeps its staged row.
    """
    new = collapse_batch(batch, FIRST_SEEN)
    if state is None:
        rows = new.select(*LISTING_KEY, *[f"first.{c}" for c in FIRST_SEEN], *[f"last.{c}" for c in LATEST],
                          F.lit(True).alias("observed"))
    else:
        known, observed = F.col("month").isNotNull(), F.col("last").isNotNull()
        rows = state.join(new, LISTING_KEY, "full_outer").select(
            *LISTING_KEY, *[F.when(known, F.col(c)).otherwise(F.col(f"first.{c}")).alias(c) for c in FIRST_SEEN],
            *[F.when(observed, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) for c in LATEST],
            observed.alias("observed"), "staged")
    staged = F.struct(*FIRST_SEEN, *LATEST,
                      F.round(F.col("price") / F.col("size_m2"), 2).cast("decimal(18,2)").alias("price_per_m2"),
                      price_category().alias("price_category"), size_category().alias("size_category"),
                      F.lit(month).alias("staged_month"))
    qualifies = F.col("observed") & (F.col("price") > 0) & (F.col("size_m2") > 0)
    staged = F.when(qualifies, staged)
    return rows.select(*LISTING_KEY, *FIRST_SEEN, *LATEST,
                       (staged if state is None else F.coalesce(staged, "staged")).alias("staged"),
                       F.lit(month).alias("month"))


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    path = store.current_snapshot(spark, root)
    return spark.read.parquet(path) if path else None


def backfill_staging(observations: DataFrame, root: str, until: datetime.date | None = None) -> DataFrame:
    """Run all months after the stored one, up to ``until``, and return the staging table.

    State is kept below ``root``.  A run that stopped goes on after the last
    month it finished; months that are done are not repeated.
    """
    spark = observations.sparkSession
    state = current_state(spark, root)
    done = state.agg(F.max("month")).first()[0] if state is not None else None
    month = F.to_date(F.date_trunc("month", "scraped_at"))
    months = sorted(r[0] for r in observations.select(month).distinct().collect() if r[0])
    for m in months:
        if (done is None or m > done) and (until is None or m <= until):
            after = (m.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
            batch = observations.filter((F.col("scraped_at") >= F.lit(m).cast("timestamp"))
                                        & (F.col("scraped_at") < F.lit(after).cast("timestamp")))
            state = spark.read.parquet(store.write_snapshot(advance(state, batch, m), root))
    if state is None:
        state = advance(None, observations.limit(0), datetime.date(1970, 1, 1))
    return state.filter("staged IS NOT NULL").select(*LISTING_KEY, "staged.*")
