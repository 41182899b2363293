"""Store jobs on the sample tables: upserts against SQL (ids are free), schema drift, approximations."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from estatelake.plans import report_jobs, store_jobs
from estatelake.schemas import LISTINGS_SCHEMA
from estatelake.sources.tables import SchemaDriftError
from oracle import duckdb_rows, normalise

COLS = [c for c in LISTINGS_SCHEMA.fieldNames() if c != "id"]

# The upsert rules in SQL: first batch row gives a new key's attributes, the last
# row gives price and scrape time; known keys change only price and times.
UPSERT_SQL = """
WITH b AS (
  SELECT source, source_id,
         arg_min(struct_pack(url := url, address := address, postal_code := postal_code, city := city,
                             size_m2 := size_m2, rooms := rooms, property_type := property_type,
                             listing_type := listing_type), seq) AS f,
         arg_max(struct_pack(price := price, scraped_at := scraped_at), seq) AS l
  FROM observations GROUP BY 1, 2)
SELECT l.source, l.source_id, l.url, l.address, l.postal_code, l.city, l.province, l.latitude, l.longitude,
       l.property_type, l.listing_type,
       CASE WHEN b.source IS NULL THEN l.price ELSE b.l.price END AS price,
       l.price_currency, l.size_m2, l.plot_size_m2, l.rooms, l.bedrooms, l.bathrooms, l.build_year,
       l.energy_label, l.has_garden, l.has_balcony, l.has_parking, l.has_elevator, l.listed_date, l.sold_date,
       CASE WHEN b.source IS NULL THEN l.scraped_at ELSE b.l.scraped_at END AS scraped_at,
       CASE WHEN b.source IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS updated_at,
       l.raw_data
FROM listings l LEFT JOIN b ON l.source = b.source AND l.source_id = b.source_id
UNION ALL
SELECT b.source, b.source_id, b.f.url, b.f.address, b.f.postal_code, b.f.city, NULL, NULL, NULL,
       b.f.property_type, b.f.listing_type, b.l.price, 'EUR', b.f.size_m2, NULL, b.f.rooms, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, b.l.scraped_at, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL
FROM b WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.source = b.source AND l.source_id = b.source_id)
"""

INSERT_MISSING_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS pos FROM feed_listings),
firsts AS (SELECT * FROM f WHERE pos = (SELECT min(pos) FROM f g WHERE g.source = f.source
                                          AND g.source_id = f.source_id))
SELECT source, source_id, url, address, postal_code, city, province, latitude, longitude, property_type,
       listing_type, price, price_currency, size_m2, plot_size_m2, rooms, bedrooms, bathrooms, build_year,
       energy_label, has_garden, has_balcony, has_parking, has_elevator, listed_date, sold_date, scraped_at,
       updated_at, raw_data FROM listings
UNION ALL
SELECT source, source_id, NULL, address, postal_code, city, NULL, CAST(latitude AS DECIMAL(10, 8)),
       CAST(longitude AS DECIMAL(11, 8)), property_type, NULL, CAST(price AS DECIMAL(12, 2)), 'EUR', size_m2,
       NULL, rooms, NULL, NULL, build_year, NULL, has_garden, NULL, has_parking, NULL, NULL, NULL, scraped_at,
       NULL, NULL
FROM firsts WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.source = firsts.source
                              AND l.source_id = firsts.source_id)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sql_apart_from_ids(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = store_jobs.upsert_listings_job(spark, root)
    assert got.select("id").distinct().count() == got.count()
    _, want = duckdb_rows(UPSERT_SQL, root)
    assert normalise([tuple(r) for r in got.select(*COLS).collect()]) == normalise(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_insert_missing_matches_sql_apart_from_ids(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = store_jobs.insert_missing_job(spark, root)
    _, want = duckdb_rows(INSERT_MISSING_SQL, root)
    assert normalise([tuple(r) for r in got.select(*COLS).collect()]) == normalise(want)


def test_scan_rejects_schema_drift(spark, sf001):
    folder = tempfile.mkdtemp(prefix="drift-")
    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    listings.withColumn("price", F.col("price").cast("double")).write.parquet(
        os.path.join(folder, "listings.parquet"))
    with pytest.raises(SchemaDriftError):
        store_jobs.scan_listings_job(spark, folder)


def _exact_percentiles(df, keys, ps):
    return df.groupBy(*keys).agg(*[F.percentile(F.col("price").cast("double"), F.lit(p)).alias(f"p{i}")
                                   for i, p in enumerate(ps)])


def test_approximate_daily_median_within_band(spark, sf001):
    approx = report_jobs.daily_price_stats_approx_job(spark, sf001)
    exact = report_jobs.daily_price_stats_job(spark, sf001)
    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet")).filter(
        (F.col("price") > 0) & (F.col("size_m2") > 0)).withColumn("day", F.to_date("scraped_at"))
    keys = ["day", "postal_code", "city", "property_type"]
    band = _exact_percentiles(listings, keys, [0.49, 0.51])
    j = approx.join(band, [approx[k].eqNullSafe(band[k]) for k in keys])
    assert j.count() == approx.count() == exact.count()
    assert j.filter((F.col("median_price") < F.col("p0") - 1e-6) |
                    (F.col("median_price") > F.col("p1") + 1e-6)).count() == 0
    other = [c for c in exact.columns if c != "median_price"]
    assert approx.select(*other).exceptAll(exact.select(*other)).count() == 0


def test_approximate_summary_within_band(spark, sf001):
    approx = report_jobs.market_summary_approx_job(spark, sf001).first()
    exact = report_jobs.market_summary_job(spark, sf001).first()
    for col in exact.asDict():
        if col not in ("q1_price", "median_price", "q3_price"):
            assert approx[col] == exact[col]
    from estatelake.functions.periods import is_active
    active = spark.read.parquet(os.path.join(sf001, "listings.parquet")).filter(
        is_active("2025-01-01 00:00:00") & (F.col("price") > 0))
    q = active.agg(F.percentile(F.col("price").cast("double"),
                                F.array(*[F.lit(x) for x in (0.24, 0.26, 0.49, 0.51, 0.74, 0.76)]))
                   .alias("q")).first()["q"]
    assert q[0] <= approx["q1_price"] <= q[1]
    assert q[2] <= approx["median_price"] <= q[3]
    assert q[4] <= approx["q3_price"] <= q[5]


def test_approximate_median_of_large_and_small_groups(spark):
    from estatelake.operators import marts
    rows = spark.range(5000).select(
        F.lit("1000AB").alias("postal_code"), F.lit("X").alias("city"), F.lit("house").alias("property_type"),
        ((F.col("id") * 7919) % 5000 * 100 + 50000).cast("decimal(12,2)").alias("price"),
        F.lit(80).alias("size_m2"), F.lit("2024-05-01 10:00:00").cast("timestamp").alias("scraped_at"))
    small = spark.createDataFrame([("1000AC", "X", "house", 100000, 80), ("1000AC", "X", "house", 200000, 80)],
                                  "postal_code string, city string, property_type string, price int, size_m2 int") \
        .select("postal_code", "city", "property_type", F.col("price").cast("decimal(12,2)"), "size_m2",
                F.lit("2024-05-01 10:00:00").cast("timestamp").alias("scraped_at"))
    got = {r["postal_code"]: r["median_price"] for r in
           marts.daily_price_stats(rows.unionByName(small), approx=True).collect()}
    q = rows.agg(F.percentile(F.col("price").cast("double"), F.array(F.lit(0.49), F.lit(0.51)))).first()[0]
    assert q[0] <= got["1000AB"] <= q[1]
    assert got["1000AC"] == 150000.0
