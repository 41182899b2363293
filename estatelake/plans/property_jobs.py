"""Jobs about single properties: valuation with a stored model, comparables, matching, staging backfill."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import backfill, backtest, champion, comparables, matching, staging
from estatelake.plans import AS_OF
from estatelake.session import work_dir
from estatelake.sources.tables import read_named


def champion_valuation_run(spark: SparkSession, root: str, registry: str | None = None,
                           predictions_table: str | None = None, retrain: bool = True) -> DataFrame:
    """Retrain on the platform's listings, store the champion, and value all requests with it.

    With ``retrain=False`` the champion stored below ``registry`` is used as it
    is and listings are not read.  Predictions are appended to
    ``predictions_table``; invalid requests are kept with their reason.
    """
    out = work_dir(spark, "champion-valuation")
    registry = registry or os.path.join(out, "registry")
    if retrain:
        champion.train_champion(staging.stage_listings(read_named(spark, root, "listings"), AS_OF), registry)
    valued = champion.value_with_champion(read_named(spark, root, "valuation_requests"), registry)
    valued.write.parquet(os.path.join(out, "valuations"))
    valued = spark.read.parquet(os.path.join(out, "valuations"))
    valued.filter("status = 'invalid'").select("request_id", "reason").write.parquet(
        os.path.join(out, "invalid_requests"))
    valued.filter("status = 'ok'").drop("status", "reason").withColumn(
        "predicted_at", F.lit(AS_OF).cast("timestamp")).write.mode("append").parquet(
        predictions_table or os.path.join(out, "predictions"))
    return valued.drop("reason")


def model_backtest_run(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Write the errors of the valuation rule and a fitted model for each month of a year."""
    staged = staging.stage_listings(read_named(spark, root, "listings"), AS_OF)
    path = os.path.join(work_dir(spark, "backtest"), "results")
    backtest.backtest(staged, [datetime.date(year, m, 1) for m in range(1, 13)]).write.parquet(path)
    return spark.read.parquet(path)


def comparable_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return comparables.comparable_listings(read_named(spark, root, "valuation_requests"),
                                           read_named(spark, root, "listings"))


COMPARABLE_LISTINGS_SQL = """
WITH pairs AS (
  SELECT r.request_id, r.size_m2 AS wanted, l.id, l.address, l.price, l.size_m2,
         CAST(l.price AS DOUBLE) / l.size_m2 AS price_per_m2,
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY abs(l.size_m2 - r.size_m2), l.scraped_at DESC, l.id) AS rank
  FROM valuation_requests r JOIN listings l
    ON substr(l.postal_code, 1, 4) = substr(r.postal_code, 1, 4)
   AND lower(l.property_type) = lower(coalesce(r.property_type, 'apartment'))
  WHERE r.size_m2 > 0 AND l.listing_type = 'sale' AND l.price > 0 AND l.size_m2 > 0)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id AS listing_id, address, price, size_m2, price_per_m2,
       wanted * median(price_per_m2) OVER (PARTITION BY request_id) AS suggested_price
FROM (SELECT * FROM pairs WHERE rank <= 5)
"""


def property_match_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the property master table and, beside it, the offers whose address can't be matched."""
    out = work_dir(spark, "property-match")
    offers = matching.cleaned_offers([read_named(spark, root, "listings"), read_named(spark, root, "feed_listings")])
    offers.filter("not matchable").drop("matchable").write.parquet(os.path.join(out, "set_aside"))
    matching.master_records(offers).write.parquet(os.path.join(out, "properties"))
    return spark.read.parquet(os.path.join(out, "properties"))


PROPERTY_MATCH_RUN_SQL = r"""
WITH offers AS (
  SELECT source, source_id, upper(regexp_replace(postal_code, '[\s\p{Z}]+', '', 'g')) AS postal_code,
         lower(trim(regexp_replace(split_part(address, ',', 1), '[\s\p{Z}]+', ' ', 'g'))) AS address,
         CASE WHEN price > 0 AND listing_type IS DISTINCT FROM 'rent' THEN price END AS price, scraped_at
  FROM (SELECT source, source_id, postal_code, address, CAST(price AS DOUBLE) AS price, scraped_at, listing_type
        FROM listings
        UNION ALL
        SELECT source, source_id, postal_code, address, price, scraped_at, NULL FROM feed_listings))
SELECT postal_code, address, count(DISTINCT (source, source_id)) AS offers,
       list_sort(list(DISTINCT source)) AS sources, min(price) AS lowest_price, max(price) AS highest_price,
       max(scraped_at) AS last_seen
FROM offers WHERE postal_code <> '' AND address NOT IN ('', 'unknown')
GROUP BY postal_code, address
"""


def staging_backfill_run(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Backfill the staging table month by month from the observations; goes on from ``state`` if given."""
    return backfill.backfill_staging(read_named(spark, root, "observations"),
                                     state or os.path.join(work_dir(spark, "staging-backfill"), "state"))
