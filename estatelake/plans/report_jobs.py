"""Search, rollup and market-report jobs over the listings store.

Each ``*_SQL`` constant states the job's result in SQL over the same tables
(DuckDB dialect, tables as views under their names); the tests compare the
two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import marts, refresh, search, trends
from estatelake.plans import AS_OF
from estatelake.session import work_dir
from estatelake.sources import store
from estatelake.sources.odata import read_odata
from estatelake.sources.tables import read_named


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "listings")


def search_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_listings(_listings(spark, root), city="amster", min_price=200000,
                                  max_price=800000, min_size=50, max_size=0,
                                  property_type="apartment", limit=100, offset=0)


SEARCH_LISTINGS_SQL = """
SELECT id, address, postal_code, city, price, size_m2, rooms, property_type, listed_date, scraped_at
FROM listings
WHERE price > 0 AND size_m2 > 0 AND city ILIKE '%amster%' AND price >= 200000 AND price <= 800000
  AND size_m2 >= 50 AND property_type = 'apartment'
ORDER BY scraped_at DESC, id ASC
LIMIT 100
"""


def search_listings_reduced_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_listings_reduced(_listings(spark, root), city="dam", min_price=0,
                                          max_price=500000, limit=20)


SEARCH_LISTINGS_REDUCED_SQL = """
SELECT id, address, postal_code, city, price, size_m2, rooms, property_type, listed_date, scraped_at
FROM listings
WHERE price > 0 AND city ILIKE '%dam%' AND price <= 500000
ORDER BY scraped_at DESC, id ASC
LIMIT 20
"""


def latest_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return search.latest_listings(_listings(spark, root), n=10)


LATEST_LISTINGS_SQL = """
SELECT id, source, source_id, address, city, price, scraped_at
FROM listings ORDER BY scraped_at DESC, id ASC LIMIT 10
"""


def market_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.market_overview(_listings(spark, root), city="amsterdam")


MARKET_OVERVIEW_SQL = """
WITH a AS (
  SELECT count(*) AS total_listings,
         round(avg(price::DOUBLE), 2) AS avg_price,
         round(avg(price::DOUBLE / nullif(size_m2, 0)), 2) AS avg_price_per_m2,
         min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price
  FROM listings WHERE price > 0 AND lower(city) = lower('amsterdam'))
SELECT total_listings, nullif(avg_price, 0) AS avg_price, nullif(avg_price_per_m2, 0) AS avg_price_per_m2,
       nullif(min_price, 0) AS min_price, nullif(max_price, 0) AS max_price FROM a
"""


def market_overview_recent_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.market_overview_recent(_listings(spark, root), AS_OF, city="Amsterdam")


MARKET_OVERVIEW_RECENT_SQL = """
WITH a AS (
  SELECT count(*) AS total_listings, avg(price::DOUBLE) AS avg_price,
         avg(price::DOUBLE / nullif(size_m2, 0)) AS avg_price_per_m2,
         min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price
  FROM listings
  WHERE scraped_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAY AND city = 'Amsterdam')
SELECT total_listings, nullif(avg_price, 0) AS avg_price, nullif(avg_price_per_m2, 0) AS avg_price_per_m2,
       nullif(min_price, 0) AS min_price, nullif(max_price, 0) AS max_price FROM a
"""


def daily_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_price_stats(_listings(spark, root))


DAILY_PRICE_STATS_SQL = """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, postal_code, city, property_type,
       count(*) AS listing_count, avg(price::DOUBLE) AS avg_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price,
       avg(price::DOUBLE / size_m2) AS avg_price_per_m2, avg(size_m2::DOUBLE) AS avg_size_m2
FROM listings WHERE price > 0 AND size_m2 > 0
GROUP BY ALL
"""


def daily_price_stats_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_price_stats(_listings(spark, root), approx=True)


def daily_price_stats_basic_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_price_stats_basic(_listings(spark, root))


DAILY_PRICE_STATS_BASIC_SQL = """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, postal_code, property_type,
       count(*) AS listing_count, avg(price::DOUBLE) AS avg_price,
       avg(price::DOUBLE / nullif(size_m2, 0)) AS avg_price_per_m2
FROM listings GROUP BY ALL
"""


def city_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.city_distribution(read_named(spark, root, "feed_listings"))


CITY_DISTRIBUTION_SQL = """
SELECT city, count(*) AS listings, avg(price) AS avg_price FROM feed_listings GROUP BY city
UNION ALL
SELECT NULL, count(*), avg(price) FROM feed_listings
"""


def market_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.market_inventory(_listings(spark, root), AS_OF)


_ACTIVE_SQL = """
  coalesce(listed_date, scraped_at) <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND (sold_date IS NULL OR sold_date > TIMESTAMPTZ '2025-01-01 00:00:00+00')"""

_T = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

MARKET_INVENTORY_SQL = f"""
WITH l AS (SELECT *, ({_ACTIVE_SQL}) AS active,
             coalesce(listed_date, scraped_at) AS listed FROM listings),
tot AS (
  SELECT count(*) FILTER (WHERE active) AS total_active,
         count(*) FILTER (WHERE listed > {_T} - INTERVAL 7 DAY AND listed <= {_T}) AS new_this_week,
         count(*) FILTER (WHERE sold_date > {_T} - INTERVAL 7 DAY AND sold_date <= {_T}) AS sold_this_week,
         avg(CASE WHEN active THEN date_diff('day', CAST(timezone('UTC', listed) AS DATE),
             CAST(timezone('UTC', least(coalesce(sold_date, {_T}), {_T})) AS DATE)) END) AS avg_days_on_market
  FROM l),
bands(band_kind, band, lo, hi) AS (VALUES
  ('price', '0-300k', 0, 300000), ('price', '300k-500k', 300000, 500000),
  ('price', '500k-750k', 500000, 750000), ('price', '750k+', 750000, NULL),
  ('size', '0-75', 0, 75), ('size', '75-120', 75, 120), ('size', '120-200', 120, 200),
  ('size', '200+', 200, NULL)),
counts AS (
  SELECT b.band_kind, b.band,
         (SELECT count(*) FROM l WHERE active AND
            CASE WHEN b.band_kind = 'price' THEN price ELSE size_m2 END >= b.lo AND
            (b.hi IS NULL OR CASE WHEN b.band_kind = 'price' THEN price ELSE size_m2 END < b.hi)) AS listings
  FROM bands b)
SELECT c.band_kind, c.band, c.listings,
       round(100.0 * c.listings / nullif(t.total_active, 0), 1) AS pct,
       t.total_active, t.new_this_week, t.sold_this_week, t.avg_days_on_market
FROM counts c, tot t
"""


def market_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.market_summary(_listings(spark, root), AS_OF)


def market_summary_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.market_summary(_listings(spark, root), AS_OF, approx=True)


MARKET_SUMMARY_SQL = f"""
WITH l AS (SELECT *, price::DOUBLE AS p, ({_ACTIVE_SQL}) AND price > 0 AS ap,
             coalesce(listed_date, scraped_at) AS listed FROM listings),
a AS (
  SELECT count(*) FILTER (WHERE ap) AS active_listings,
         avg(p) FILTER (WHERE ap) AS avg_price,
         quantile_cont(p, 0.25) FILTER (WHERE ap) AS q1_price,
         quantile_cont(p, 0.5) FILTER (WHERE ap) AS median_price,
         quantile_cont(p, 0.75) FILTER (WHERE ap) AS q3_price,
         avg(p / size_m2) FILTER (WHERE ap AND size_m2 > 0) AS avg_price_per_m2,
         avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 30 DAY AND scraped_at <= {_T}) AS m0,
         avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 60 DAY AND scraped_at <= {_T} - INTERVAL 30 DAY) AS m1,
         avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 395 DAY AND scraped_at <= {_T} - INTERVAL 365 DAY) AS my,
         count(*) FILTER (WHERE sold_date > {_T} - INTERVAL 30 DAY AND sold_date <= {_T}) AS sold_30d,
         count(*) FILTER (WHERE listed > {_T} - INTERVAL 30 DAY AND listed <= {_T}) AS n0,
         count(*) FILTER (WHERE listed > {_T} - INTERVAL 60 DAY AND listed <= {_T} - INTERVAL 30 DAY) AS n1
  FROM l),
b AS (SELECT *, active_listings::DOUBLE / nullif(sold_30d, 0) AS months FROM a)
SELECT active_listings, avg_price, q1_price, median_price, q3_price, avg_price_per_m2,
       (m0 / m1 - 1) * 100 AS change_30d, (m0 / my - 1) * 100 AS change_yoy,
       months AS months_of_inventory, 1 / months AS absorption_rate,
       CASE WHEN months < 2 THEN 'Hot' WHEN months <= 6 THEN 'Balanced' ELSE 'Cold' END AS temperature,
       CASE WHEN n0 > n1 THEN 'increasing' WHEN n0 < n1 THEN 'decreasing' ELSE 'stable' END AS new_listing_trend
FROM b
"""


def property_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.property_type_mix(_listings(spark, root), AS_OF)


PROPERTY_TYPE_MIX_SQL = f"""
WITH a AS (SELECT property_type, count(*) AS listings,
                  avg(CASE WHEN price > 0 THEN price::DOUBLE END) AS avg_price
           FROM listings WHERE {_ACTIVE_SQL} GROUP BY property_type)
SELECT property_type, listings, avg_price, 100.0 * listings / sum(listings) OVER () AS share_pct FROM a
"""


def market_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    records = read_odata(read_named(spark, root, "odata_payloads"))
    neighbourhoods = records.filter(F.col("dataset_key") == "sales_volumes")
    return marts.market_metrics(_listings(spark, root), neighbourhoods, AS_OF).drop("income")


def market_metrics_history_job(spark: SparkSession, root: str, first: str = "2024-12-02 00:00:00",
                               last: str = AS_OF, table: str | None = None) -> DataFrame:
    """Write one market-metrics snapshot per day and return those of this run.

    Give the table's location to keep a history over many runs: a date that
    runs again replaces its own snapshot and leaves the others.
    """
    records = read_odata(read_named(spark, root, "odata_payloads"))
    history = marts.market_metrics_history(
        _listings(spark, root), records.filter(F.col("dataset_key") == "sales_volumes"), first, last).drop("income")
    path = table or os.path.join(work_dir(spark, "market-metrics"), "market_metrics")
    (history.repartition("metric_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric_date").parquet(path))
    return spark.read.parquet(path).select(history.columns).filter(
        F.col("metric_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def price_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_forecast(_listings(spark, root), AS_OF)


PRICE_FORECAST_SQL = """
WITH w AS (
  SELECT lower(trim(city)) AS city, CAST(date_trunc('week', timezone('UTC', scraped_at)) AS DATE) AS week,
         avg(price::DOUBLE / size_m2) AS y
  FROM listings WHERE listing_type = 'sale' AND price > 0 AND size_m2 > 0 GROUP BY ALL),
h AS (SELECT city, y, date_diff('day', DATE '2024-12-30', week) / 7.0 AS x FROM w
      WHERE week BETWEEN DATE '2024-01-01' AND DATE '2024-12-23'),
f AS (SELECT city, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, count(*) AS n FROM h
      GROUP BY city HAVING count(*) >= 3),
e AS (SELECT city, sqrt(avg((y - a - b * x) * (y - a - b * x))) AS rmse FROM h JOIN f USING (city) GROUP BY city)
SELECT city, DATE '2024-12-30' + CAST(7 * k AS INTEGER) AS week, round(a + b * k, 2) AS forecast,
       round(b, 2) AS weekly_change, round(rmse, 2) AS fit_rmse, n AS weeks_used
FROM f JOIN e USING (city), range(12) r(k)
"""


def weekly_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_trends(_listings(spark, root))


WEEKLY_TRENDS_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', timezone('UTC', scraped_at)) AS DATE) AS week, postal_code,
         count(*) AS new_listings, avg(price::DOUBLE) AS avg_price
  FROM listings WHERE price > 0 GROUP BY ALL)
SELECT week, postal_code, new_listings, avg_price,
       lag(avg_price) OVER (PARTITION BY postal_code ORDER BY week) AS prev_week_price,
       (avg_price / lag(avg_price) OVER (PARTITION BY postal_code ORDER BY week) - 1) * 100 AS price_change_pct
FROM w
"""


def price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_trend(_listings(spark, root), AS_OF, days=30)


PRICE_TREND_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-02', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, avg(price::DOUBLE) AS avg_price
          FROM listings WHERE price > 0 GROUP BY 1),
s AS (SELECT cal.day, daily.avg_price FROM cal LEFT JOIN daily USING (day)),
e AS (SELECT (SELECT avg_price FROM s WHERE avg_price IS NOT NULL ORDER BY day LIMIT 1) AS start_price,
             (SELECT avg_price FROM s WHERE avg_price IS NOT NULL ORDER BY day DESC LIMIT 1) AS end_price)
SELECT s.day, s.avg_price, e.start_price, e.end_price, e.end_price - e.start_price AS change,
       round((e.end_price / e.start_price - 1) * 100, 2) AS change_pct
FROM s, e
"""


def neighborhood_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.neighborhood_ranking(_listings(spark, root), AS_OF, limit=10)


NEIGHBORHOOD_RANKING_SQL = f"""
WITH g AS (
  SELECT city, substr(postal_code, 1, 4) AS name,
         (avg(price::DOUBLE) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 90 DAY AND scraped_at <= {_T}) /
          avg(price::DOUBLE) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 180 DAY AND scraped_at <= {_T} - INTERVAL 90 DAY)
          - 1) * 100 AS value
  FROM listings WHERE postal_code IS NOT NULL GROUP BY ALL),
r AS (SELECT city, name, value, row_number() OVER (PARTITION BY city ORDER BY value DESC, name ASC) AS rank
      FROM g WHERE value IS NOT NULL)
SELECT city, name, value, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""


def refresh_daily_stats_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                            existing_before: str = "2024-12-20 00:00:00") -> DataFrame:
    """Build the rollup up to a date, store it by day, then run one refresh at ``as_of``.

    Only the refreshed day folders are replaced; a refreshed day left without
    rows loses its folder.
    """
    listings = _listings(spark, root)
    path = os.path.join(work_dir(spark, "daily-price-stats"), "daily_price_stats")
    existing = marts.daily_price_stats(
        listings.filter(F.col("scraped_at") < F.lit(existing_before).cast("timestamp")))
    existing.repartitionByRange("day").write.mode("errorifexists").partitionBy("day").parquet(path)
    first, last = refresh.refreshed_days(as_of)
    bounds = spark.range(1).select(first.alias("f"), last.alias("l")).first()
    fresh_rows = listings.filter(
        (F.col("scraped_at") >= F.lit(bounds["f"]).cast("timestamp")) &
        (F.col("scraped_at") < F.date_add(F.lit(bounds["l"]), 1).cast("timestamp")))
    store.replace_day_partitions(spark, marts.daily_price_stats(fresh_rows), path,
                                 bounds["f"], bounds["l"])
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


DAILY_COLUMNS = ["day", "postal_code", "city", "property_type", "listing_count", "avg_price",
                 "median_price", "avg_price_per_m2", "avg_size_m2"]


REFRESH_DAILY_STATS_SQL = """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, postal_code, city, property_type,
       count(*) AS listing_count, avg(price::DOUBLE) AS avg_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price,
       avg(price::DOUBLE / size_m2) AS avg_price_per_m2, avg(size_m2::DOUBLE) AS avg_size_m2
FROM listings
WHERE price > 0 AND size_m2 > 0 AND (
  scraped_at < TIMESTAMPTZ '2024-12-20 00:00:00+00' AND CAST(timezone('UTC', scraped_at) AS DATE) NOT IN (DATE '2024-12-29', DATE '2024-12-30')
  OR CAST(timezone('UTC', scraped_at) AS DATE) IN (DATE '2024-12-29', DATE '2024-12-30'))
GROUP BY ALL
"""


def refresh_daily_stats_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh.replay_hourly_refresh(read_named(spark, root, "observations"),
                                         "2024-12-01 00:00:00", "2025-01-01 00:00:00")


REFRESH_DAILY_STATS_REPLAY_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations),
a AS (SELECT *, max(scraped_at) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrived
      FROM o),
k AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS d FROM a)
SELECT d AS day, postal_code, city, property_type,
       count(*) AS listing_count, avg(price::DOUBLE) AS avg_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price,
       avg(price::DOUBLE / size_m2) AS avg_price_per_m2, avg(size_m2::DOUBLE) AS avg_size_m2
FROM k
WHERE price > 0 AND size_m2 > 0 AND d BETWEEN DATE '2024-11-28' AND DATE '2024-12-30'
  AND timezone('UTC', arrived) <= least(d + INTERVAL 3 DAY, TIMESTAMP '2025-01-01 00:00:00')
GROUP BY ALL
"""

MARKET_METRICS_SQL = f"""
WITH l AS (SELECT *, price::DOUBLE AS p, coalesce(listed_date, scraped_at) AS listed,
                  ({_ACTIVE_SQL}) AS active FROM listings WHERE postal_code IS NOT NULL),
r AS (
  SELECT dataset_key, unnest(json_extract(b, '$.value[*]')) AS rec
  FROM (SELECT dataset_key, regexp_replace(body, '(:\\s*)NaN(\\s*[,}}\\]])', '\\1null\\2', 'g') AS b
        FROM odata_payloads WHERE body IS NOT NULL)
  WHERE json_valid(b) AND json_type(b, '$.value') = 'ARRAY'),
inc AS (
  SELECT lower(trim(json_extract_string(rec, '$.Gemeentenaam_1'))) AS k,
         avg(TRY_CAST(trim(json_extract_string(rec, '$.GemiddeldInkomenPerInwoner_66')) AS DOUBLE)) AS income
  FROM r WHERE dataset_key = 'sales_volumes' AND trim(json_extract_string(rec, '$.SoortRegio_2')) = 'Gemeente'
  GROUP BY 1),
a AS (
  SELECT postal_code, min(city) AS city,
         avg(p / size_m2) FILTER (WHERE active AND price > 0 AND size_m2 > 0) AS avg_price_per_m2,
         quantile_cont(p, 0.5) FILTER (WHERE active AND price > 0) AS median_price,
         min(p) FILTER (WHERE active AND price > 0) AS min_price,
         max(p) FILTER (WHERE active AND price > 0) AS max_price,
         (avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 30 DAY AND scraped_at <= {_T}) /
          avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 60 DAY AND scraped_at <= {_T} - INTERVAL 30 DAY)
          - 1) * 100 AS price_trend_30d,
         (avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 90 DAY AND scraped_at <= {_T}) /
          avg(p) FILTER (WHERE price > 0 AND scraped_at > {_T} - INTERVAL 180 DAY AND scraped_at <= {_T} - INTERVAL 90 DAY)
          - 1) * 100 AS price_trend_90d,
         count(*) FILTER (WHERE listed > {_T} - INTERVAL 30 DAY AND listed <= {_T}) AS new_listings_count,
         count(*) FILTER (WHERE sold_date > {_T} - INTERVAL 30 DAY AND sold_date <= {_T}) AS sold_count,
         count(*) FILTER (WHERE active) AS total_inventory,
         avg(date_diff('day', CAST(timezone('UTC', listed) AS DATE),
             CAST(timezone('UTC', least(coalesce(sold_date, {_T}), {_T})) AS DATE))) FILTER (WHERE active)
           AS avg_days_on_market
  FROM l GROUP BY postal_code)
SELECT a.postal_code, a.city, DATE '2025-01-01' AS metric_date, avg_price_per_m2, median_price, min_price,
       max_price, price_trend_30d, price_trend_90d, new_listings_count, sold_count, total_inventory,
       avg_days_on_market, median_price / (inc.income * 1000) AS price_to_income_ratio,
       total_inventory::DOUBLE / nullif(sold_count, 0) AS inventory_months, {_T} AS calculated_at
FROM a LEFT JOIN inc ON lower(trim(a.city)) = inc.k
"""


def city_market_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.city_market_overview(_listings(spark, root))


CITY_MARKET_OVERVIEW_SQL = """
WITH a AS (
  SELECT lower(city) AS city, count(*) AS total_listings,
         round(avg(price::DOUBLE), 2) AS avg_price,
         round(avg(price::DOUBLE / nullif(size_m2, 0)), 2) AS avg_price_per_m2,
         min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price
  FROM listings WHERE price > 0 GROUP BY lower(city))
SELECT city, total_listings, nullif(avg_price, 0) AS avg_price, nullif(avg_price_per_m2, 0) AS avg_price_per_m2,
       nullif(min_price, 0) AS min_price, nullif(max_price, 0) AS max_price FROM a
"""
