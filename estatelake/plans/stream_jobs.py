"""Streaming jobs over scrape observations, and the batch form of price changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import trends
from estatelake.plans import AS_OF
from estatelake.session import work_dir
from estatelake.sources.tables import read_named
from estatelake.streaming import daily_stats_stream, price_alerts, upsert_stream
from estatelake.streaming.observations import read_observation_stream


def _stream(spark: SparkSession, root: str) -> DataFrame:
    # The bracket makes this a path pattern: the file source then takes a table
    # stored as one file as well as a folder of part files.
    return read_observation_stream(spark, os.path.join(root, "observations.parque[t]"))


def price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_changes(read_named(spark, root, "observations"))


PRICE_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM observations WHERE price IS NOT NULL AND price <> 0),
l AS (SELECT *, lag(price) OVER (PARTITION BY source, source_id ORDER BY scraped_at, seq) AS old_price FROM r)
SELECT source_id AS property_id, source, address, old_price, price AS new_price,
       round((price::DOUBLE / old_price::DOUBLE - 1) * 100, 2) AS change_percent, scraped_at AS "timestamp"
FROM l WHERE old_price IS NOT NULL AND old_price <> price
"""


def stream_upsert_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                      state_dir: str | None = None) -> DataFrame:
    """Stream the observations into a copy of the listings store and return the final store.

    A run with the ``state_dir`` of an earlier one continues where that stopped.
    """
    state = state_dir or work_dir(spark, "stream-upsert")
    return upsert_stream.stream_upsert(
        spark, read_named(spark, root, "listings"), _stream(spark, root),
        os.path.join(state, "listings"), os.path.join(state, "checkpoint"), as_of)


def price_change_alerts_job(spark: SparkSession, root: str, alert_pct: float = 5.0,
                            state_dir: str | None = None) -> DataFrame:
    return price_alerts.price_change_alerts(spark, _stream(spark, root),
                                            state_dir or work_dir(spark, "price-alerts"), alert_pct)


PRICE_CHANGE_ALERTS_SQL = f"""
SELECT *, abs(change_percent) >= 5 AS alert FROM ({PRICE_CHANGES_SQL})
"""


def daily_price_stats_stream_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return daily_stats_stream.daily_price_stats_stream(spark, _stream(spark, root),
                                                       state_dir or work_dir(spark, "daily-stats-stream"))


DAILY_PRICE_STATS_STREAM_SQL = """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, postal_code, city, property_type,
       count(*) AS listing_count, avg(price::DOUBLE) AS avg_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price,
       avg(price::DOUBLE / size_m2) AS avg_price_per_m2, avg(size_m2::DOUBLE) AS avg_size_m2
FROM (SELECT DISTINCT * FROM observations) WHERE price > 0 AND size_m2 > 0
GROUP BY ALL
"""
