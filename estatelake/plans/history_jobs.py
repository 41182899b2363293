"""Jobs over the market's past: training rows as of their time, period statistics, daily stock."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import inventory, period_stats, point_in_time
from estatelake.session import work_dir
from estatelake.sources.tables import read_named

# Days of the standard stock report.
FIRST_DAY, LAST_DAY = "2023-01-01", "2025-01-01"


def _name(column: str) -> str:
    """Reference SQL for a name without surrounding white space, in lower case."""
    return rf"lower(regexp_replace({column}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))"


def point_in_time_features_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the dated market figures, and the training table that uses them."""
    out = work_dir(spark, "point-in-time")
    point_in_time.dated_market_figures(read_named(spark, root, "observations")).write.parquet(
        os.path.join(out, "market_figures"))
    figures = spark.read.parquet(os.path.join(out, "market_figures"))
    point_in_time.point_in_time_rows(read_named(spark, root, "listings"), figures).write.parquet(
        os.path.join(out, "training"))
    return spark.read.parquet(os.path.join(out, "training"))


POINT_IN_TIME_FEATURES_RUN_SQL = f"""
WITH homes AS (
  SELECT {_name('city')} AS city, date_trunc('month', scraped_at) AS month,
         arg_max(CAST(price AS DOUBLE) / size_m2, (scraped_at, seq)) AS p
  FROM observations WHERE price > 0 AND size_m2 > 0 GROUP BY 1, 2, source, source_id),
figures AS (
  SELECT city, CAST(month + INTERVAL 1 MONTH AS DATE) AS metrics_date, count(*) AS market_homes,
         median(p) AS market_price_per_m2 FROM homes GROUP BY 1, 2),
changes AS (
  SELECT *, (market_price_per_m2 / lag(market_price_per_m2) OVER (PARTITION BY city ORDER BY metrics_date) - 1) * 100
    AS market_change_pct FROM figures)
SELECT id AS property_id, CAST(price AS DOUBLE) AS label, size_m2, metrics_date, market_homes, market_price_per_m2,
       market_change_pct
FROM listings l LEFT JOIN changes c ON c.city = {_name('l.city')} AND CAST(c.metrics_date AS TIMESTAMPTZ) < l.scraped_at
WHERE listing_type = 'sale' AND price > 0 AND size_m2 > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY metrics_date DESC NULLS LAST) = 1
"""


def period_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the figures of all days of the listings and report every longer period from them."""
    listings, out = read_named(spark, root, "listings"), work_dir(spark, "period-stats")
    day = F.to_date("scraped_at")
    first, last = listings.agg(F.min(day), F.max(day)).first()
    unknown = datetime.date(1970, 1, 1)
    period_stats.run_days(listings, out, first or unknown, last or unknown)
    return period_stats.period_price_stats(spark, out)


PERIOD_PRICE_STATS_SQL = f"""
SELECT period_kind, CAST(date_trunc(period_kind, scraped_at) AS DATE) AS period_start, {_name('city')} AS city,
       {_name('property_type')} AS property_type, count(*) AS listing_count, avg(price) AS avg_price,
       median(CAST(price AS DOUBLE)) AS median_price, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price, avg(CAST(price AS DOUBLE) / size_m2) AS avg_price_per_m2
FROM listings, (VALUES ('week'), ('month'), ('quarter'), ('year')) AS kinds(period_kind)
WHERE price > 0 AND size_m2 > 0 GROUP BY 1, 2, 3, 4
"""


def inventory_history_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_history(read_named(spark, root, "listings"), FIRST_DAY, LAST_DAY)


INVENTORY_HISTORY_SQL = f"""
WITH homes AS (SELECT *, {_name('city')} AS place, coalesce(listed_date, scraped_at) AS listed FROM listings),
days AS (SELECT CAST(d AS TIMESTAMPTZ) AS t, CAST(d AS DATE) AS metric_date
         FROM generate_series(TIMESTAMP '{FIRST_DAY}', TIMESTAMP '{LAST_DAY}', INTERVAL 1 DAY) AS s(d)),
judged AS (SELECT *, listed <= t AND (sold_date IS NULL OR sold_date > t) AS active,
                  listed > t - INTERVAL 30 DAY AND listed <= t AS is_new,
                  sold_date > t - INTERVAL 30 DAY AND sold_date <= t AS is_sold FROM days, homes)
SELECT metric_date, place AS city, count(*) FILTER (active) AS total_inventory,
       count(*) FILTER (is_new) AS new_listings_count, count(*) FILTER (is_sold) AS sold_count,
       avg(metric_date - CAST(listed AS DATE)) FILTER (active) AS avg_days_on_market,
       avg(CAST(price AS DOUBLE) / size_m2) FILTER (active AND price > 0 AND size_m2 > 0) AS avg_price_per_m2,
       count(*) FILTER (active) / nullif(count(*) FILTER (is_sold), 0) AS inventory_months
FROM judged GROUP BY metric_date, place
"""
