"""Jobs that read, load, stage and lay out the listings store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import history, staging, upsert
from estatelake.operators.quality import find_orphans
from estatelake.plans import AS_OF
from estatelake.schemas import LISTINGS_DDL, LISTINGS_SCHEMA
from estatelake.session import work_dir
from estatelake.sources import store
from estatelake.sources.tables import read_named, read_table, table_path


def scan_listings(spark: SparkSession, location: str, since: str | None = None) -> DataFrame:
    """Read the listings store with its fixed schema, optionally only rows scraped since ``since``.

    A store written in the weekly layout also gets the matching predicate on
    its partition column, so older week folders are never read.
    """
    df = spark.read.parquet(location)
    weekly = "scraped_week" in df.columns
    checked = read_table(spark, location, LISTINGS_DDL + (", scraped_week date" if weekly else ""),
                         "listings")
    if since is not None:
        t = F.lit(since).cast("timestamp")
        checked = checked.filter(F.col("scraped_at") >= t)
        if weekly:
            checked = checked.filter(F.col("scraped_week") >= store.week_start(t))
    return checked.select(*LISTINGS_SCHEMA.fieldNames())


def scan_listings_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
                       lower_bound, upper_bound, num_partitions: int, properties: dict | None = None,
                       since: str | None = None) -> DataFrame:
    """Read the listings table of a database in ``num_partitions`` parallel range queries.

    ``partition_column`` must be numeric, date or timestamp (``scraped_at``
    works); the time filter is pushed into the database queries.  The result
    is checked against the fixed listings schema like the Parquet store.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in LISTINGS_SCHEMA.fields])
    if since is not None:
        df = df.filter(F.col("scraped_at") >= F.lit(since).cast("timestamp"))
    return df


def scan_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_listings(spark, table_path(root, "listings"), since="2024-12-01 00:00:00")


def upsert_listings_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Apply the observation batches to the store and commit the result as a new snapshot."""
    current = read_named(spark, root, "listings")
    batch = read_named(spark, root, "observations")
    out_root = work_dir(spark, "listings-store")
    path = store.write_snapshot(upsert.upsert_listings(current, batch, as_of), out_root)
    return spark.read.parquet(path)


def upsert_listings_basic_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    current = read_named(spark, root, "listings")
    batch = read_named(spark, root, "observations")
    out_root = work_dir(spark, "listings-store")
    path = store.write_snapshot(upsert.upsert_listings_basic(current, batch, as_of), out_root)
    return spark.read.parquet(path)


def insert_missing_job(spark: SparkSession, root: str) -> DataFrame:
    current = read_named(spark, root, "listings")
    batch = read_named(spark, root, "feed_listings", file_order="_file_order")
    return upsert.insert_missing(current, batch)


def current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert.current_state(read_named(spark, root, "observations"))


def listing_snapshots_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Write the type 2 history of all listings; the ``state_dir`` of an earlier run continues its history."""
    return history.update_history(read_named(spark, root, "observations"),
                                  state_dir or work_dir(spark, "listing-snapshots"))


LISTING_SNAPSHOTS_SQL = """
WITH o AS (
  SELECT *, {'a': url, 'b': address, 'c': postal_code, 'd': city, 'e': price, 'f': size_m2, 'g': rooms,
             'h': property_type, 'i': listing_type} AS state
  FROM observations
  QUALIFY row_number() OVER (PARTITION BY source, source_id, scraped_at ORDER BY seq DESC) = 1),
c AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS k FROM o
      WINDOW w AS (PARTITION BY source, source_id ORDER BY scraped_at))
SELECT source, source_id, url, address, postal_code, city, price, size_m2, rooms, property_type, listing_type,
       scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY source, source_id ORDER BY scraped_at) AS valid_to
FROM c WHERE k = 1 OR state IS DISTINCT FROM before
"""


def load_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert.load_stats(read_named(spark, root, "listings"),
                             read_named(spark, root, "observations"))


def validate_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return staging.validate_listings(read_named(spark, root, "observations"))


def stage_listings_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Full staging build, written as a new snapshot of the staging table."""
    staged = staging.stage_listings(read_named(spark, root, "listings"), as_of)
    path = store.write_snapshot(staged, work_dir(spark, "staged-listings"))
    return spark.read.parquet(path)


def stage_incremental_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                          target_before: str = "2024-07-01 00:00:00") -> DataFrame:
    """Stage the first half of the data, then apply one incremental run over the whole store.

    Each version of the staging table is a committed snapshot, so a run that
    stops half-way leaves the previous version in place and a rerun gives the
    same table.
    """
    listings = read_named(spark, root, "listings")
    table_root = work_dir(spark, "staged-listings")
    first = staging.stage_listings(
        listings.filter(F.col("scraped_at") < F.lit(target_before).cast("timestamp")), as_of)
    target = spark.read.parquet(store.write_snapshot(first, table_root))
    nxt = staging.stage_incremental(listings, target, as_of)
    return spark.read.parquet(store.write_snapshot(nxt, table_root))


def write_weekly_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the store in the weekly layout and report rows per week folder."""
    path = os.path.join(work_dir(spark, "weekly-store"), "listings")
    store.write_weekly_partitions(read_named(spark, root, "listings"), path)
    return spark.read.parquet(path).groupBy("scraped_week").agg(F.count(F.lit(1)).alias("rows"))


def apply_retention_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                        keep: str = "1 year") -> DataFrame:
    """Lay the store out by week, remove the expired week folders, and return what remains."""
    path = os.path.join(work_dir(spark, "weekly-store"), "listings")
    store.write_weekly_partitions(read_named(spark, root, "listings"), path)
    store.remove_own_folders(spark, store.expired_weeks(spark, path, as_of, keep))
    kept = store.apply_retention(spark.read.parquet(path), as_of, keep)
    return kept.select(*LISTINGS_SCHEMA.fieldNames())


def find_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return find_orphans(read_named(spark, root, "observations"), read_named(spark, root, "listings"))


_LISTING_COLS = ", ".join(LISTINGS_SCHEMA.fieldNames())

SCAN_LISTINGS_SQL = f"""
SELECT {_LISTING_COLS} FROM listings WHERE scraped_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""

APPLY_RETENTION_SQL = f"""
SELECT {_LISTING_COLS} FROM listings
WHERE CAST(date_trunc('week', timezone('UTC', scraped_at)) AS DATE) + INTERVAL 7 DAY
      > TIMESTAMP '2024-01-01 00:00:00'
"""

WRITE_WEEKLY_PARTITIONS_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', scraped_at)) AS DATE) AS scraped_week, count(*) AS rows
FROM listings GROUP BY 1
"""

CURRENT_STATE_SQL = """
SELECT source, source_id, f.address, f.city, f.postal_code, l.price, l.scraped_at, first_seen, observations
FROM (SELECT source, source_id,
             arg_min(struct_pack(address := address, city := city, postal_code := postal_code), seq) AS f,
             arg_max(struct_pack(price := price, scraped_at := scraped_at), seq) AS l,
             min(scraped_at) AS first_seen, count(DISTINCT seq) AS observations
      FROM observations GROUP BY source, source_id)
"""

VALIDATE_LISTINGS_SQL = """
SELECT seq, source, source_id, r IS NULL AS valid, r AS reject_reason FROM (
  SELECT *, CASE
    WHEN source_id IS NULL OR source_id = '' THEN 'missing_source_id'
    WHEN address IS NULL OR address = '' THEN 'missing_address'
    WHEN city IS NULL OR city = '' THEN 'missing_city'
    WHEN price <> 0 AND price < 50000 THEN 'price_below_min'
    WHEN price <> 0 AND price > 5000000 THEN 'price_above_max' END AS r
  FROM observations)
"""

STAGE_LISTINGS_SQL = """
SELECT id AS listing_id, source, source_id, address, postal_code, city, province, latitude, longitude,
       property_type, listing_type, price, size_m2, rooms, bedrooms, bathrooms, build_year, energy_label,
       has_garden, has_parking, scraped_at,
       CAST(CAST((CAST(price * 100 AS BIGINT) * 2 + size_m2) // (2 * size_m2) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(18, 2)) AS price_per_m2,
       CAST(2025 - build_year AS INTEGER) AS property_age,
       CASE WHEN price < 200000 THEN 'budget' WHEN price < 400000 THEN 'mid-range'
            WHEN price < 750000 THEN 'premium' ELSE 'luxury' END AS price_category,
       CASE WHEN size_m2 < 75 THEN 'small' WHEN size_m2 < 120 THEN 'medium'
            WHEN size_m2 < 200 THEN 'large' ELSE 'extra-large' END AS size_category
FROM listings WHERE price > 0 AND size_m2 > 0
"""

STAGE_INCREMENTAL_SQL = f"""
WITH s AS ({STAGE_LISTINGS_SQL}),
t AS (SELECT * FROM s WHERE scraped_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
n AS (SELECT * FROM s WHERE scraped_at > (SELECT max(scraped_at) FROM t))
SELECT * FROM t WHERE listing_id NOT IN (SELECT listing_id FROM n)
UNION ALL SELECT * FROM n
"""

FIND_ORPHANS_SQL = """
SELECT o.source, o.source_id, count(*) AS rows FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.source = o.source AND l.source_id = o.source_id)
GROUP BY o.source, o.source_id
"""

LOAD_STATS_SQL = """
WITH r AS (
  SELECT *, (source_id IS NULL OR address IS NULL OR city IS NULL OR length(source) > 50
             OR length(source_id) > 255 OR length(postal_code) > 10 OR length(city) > 100
             OR length(property_type) > 50 OR length(listing_type) > 20) IS TRUE AS failed
  FROM observations),
firsts AS (
  SELECT source, source_id, arg_min(struct_pack(c := city), seq).c AS city
  FROM r WHERE NOT failed GROUP BY 1, 2),
ins AS (
  SELECT city, count(*) AS n FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.source = f.source AND l.source_id = f.source_id)
  GROUP BY city),
per AS (SELECT city, count(*) FILTER (WHERE NOT failed) AS ok, count(*) FILTER (WHERE failed) AS bad
        FROM r GROUP BY city)
SELECT per.city, coalesce(ins.n, 0) AS inserted, per.ok - coalesce(ins.n, 0) AS updated, per.bad AS failed
FROM per LEFT JOIN ins ON per.city IS NOT DISTINCT FROM ins.city
UNION ALL
SELECT NULL, (SELECT coalesce(sum(n), 0) FROM ins),
       (SELECT count(*) FILTER (WHERE NOT failed) FROM r) - (SELECT coalesce(sum(n), 0) FROM ins),
       (SELECT count(*) FILTER (WHERE failed) FROM r)
"""


def rejection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return staging.rejection_summary(read_named(spark, root, "observations"))


REJECTION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_LISTINGS_SQL}),
c AS (SELECT source, reject_reason, count(*) AS rows FROM v GROUP BY ALL)
SELECT source, reject_reason, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY source) AS share_pct FROM c
"""
