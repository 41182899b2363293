"""Jobs that extract listings from landed pages and load them into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.keys import LISTING_KEY
from estatelake.operators import extract, staging, upsert
from estatelake.plans import AS_OF
from estatelake.session import work_dir
from estatelake.sources import store
from estatelake.sources.tables import read_named

# Source label of listings loaded from the portal's search pages.
PORTAL_SOURCE = "portal_a"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "search_pages")


def extract_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_cards(_pages(spark, root))


def parse_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.parse_cards(extract.extract_cards(_pages(spark, root)))


def extract_cards_basic_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_cards_basic(_pages(spark, root))


def extract_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_coordinates(read_named(spark, root, "detail_pages"))


def cut_pagination_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.cut_pagination(_pages(spark, root), max_pages=5)


def enrich_listing_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    coords = extract.extract_coordinates(read_named(spark, root, "detail_pages"))
    return extract.enrich_listing_coordinates(read_named(spark, root, "listings"), coords)


def _count_per_city(valid_keys: DataFrame, listings: DataFrame) -> DataFrame:
    known = listings.select(*LISTING_KEY).withColumn("_known", F.lit(True))
    keyed = valid_keys.join(known, LISTING_KEY, "left")
    return keyed.groupBy("city").agg(
        F.count_if(F.col("_known").isNull()).alias("inserted"),
        F.count_if(F.col("_known").isNotNull()).alias("updated"))


def scrape_ingest_run(spark: SparkSession, root: str, as_of: str = AS_OF,
                      max_pages: int = 5) -> DataFrame:
    """Enhanced scrape load: paginate, extract, parse, validate, upsert, report per city.

    Rejected cards are kept with their reason; valid cards (ordered by fetch
    time, page and position) are applied to the store, which is committed as
    a new snapshot.  A rerun with the same pages and ``as_of`` changes nothing.
    """
    report, _ = scrape_ingest(spark, root, as_of, max_pages)
    return report


def scrape_ingest(spark: SparkSession, root: str, as_of: str = AS_OF,
                  max_pages: int = 5) -> tuple[DataFrame, str]:
    """The scrape load; returns the per-city report and the new store snapshot's path."""
    out = work_dir(spark, "scrape-ingest")
    cards, _ = extract.paginated_cards(_pages(spark, root), max_pages)
    cards = cards.withColumn("source", F.lit(PORTAL_SOURCE)).withColumn("scraped_at", F.col("fetched_at"))
    checked = cards.withColumn("reject_reason", staging.reject_reason())
    checked.filter(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(
        f"{out}/rejected_cards")
    valid = checked.filter(F.col("reject_reason").isNull())
    listings = read_named(spark, root, "listings")
    updated = upsert.upsert_listings(listings, valid, as_of, order_by=["fetched_at", "page", "position"])
    snapshot = store.write_snapshot(updated, f"{out}/listings")
    per_city_cards = checked.groupBy("city").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    valid_keys = valid.select("city", *LISTING_KEY).distinct()
    flows = _count_per_city(valid_keys, listings)
    report = per_city_cards.join(flows, "city", "left").select(
        "city", F.col("cards").cast("bigint"), F.col("rejected").cast("bigint"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"))
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report"), snapshot


def basic_scrape_ingest(spark: SparkSession, root: str, as_of: str = AS_OF,
                        max_pages: int = 10) -> DataFrame:
    """Older scheduled scrape load: older card layout, no validation, basic upsert.

    A failed page fetch is skipped; every extracted card is loaded.
    """
    out = work_dir(spark, "basic-scrape-ingest")
    cards, pages = extract.paginated_cards(_pages(spark, root), max_pages, basic=True)
    cards = cards.withColumn("source", F.lit(PORTAL_SOURCE)).withColumn("fetched_at", F.col("scraped_at"))
    listings = read_named(spark, root, "listings")
    updated = upsert.upsert_listings_basic(listings, cards, as_of,
                                           order_by=["fetched_at", "page", "position"])
    store.write_snapshot(updated, f"{out}/listings")
    per_city = cards.groupBy("city").agg(F.count(F.lit(1)).alias("cards"))
    flows = _count_per_city(cards.select("city", *LISTING_KEY).distinct(), listings)
    report = pages.select("city").distinct().join(per_city, "city", "left").join(flows, "city", "left").select(
        "city", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"))
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# The map-configuration attribute as a SQL string literal body (quotes doubled).
_MAP_CONFIG_SQL = (r"""<[A-Za-z][^>]*?\sdata-map-config(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?"""
                   .replace("'", "''"))

EXTRACT_COORDINATES_SQL = f"""
WITH a AS (
  SELECT url, fetched_at,
         CASE WHEN regexp_matches(html, '<[A-Za-z][^>]*?\\sdata-map-config') THEN
           replace(replace(replace(replace(replace(replace(replace(replace(replace(
             regexp_extract(html, '{_MAP_CONFIG_SQL}', 1) || regexp_extract(html, '{_MAP_CONFIG_SQL}', 2)
             || regexp_extract(html, '{_MAP_CONFIG_SQL}', 3),
             '&quot;', '"'), '&#34;', '"'), '&#x22;', '"'), '&apos;', ''''), '&#39;', ''''),
             '&#x27;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') END AS v
  FROM detail_pages)
SELECT url, fetched_at, CASE WHEN lng IS NOT NULL THEN lat END AS latitude,
       CASE WHEN lat IS NOT NULL THEN lng END AS longitude
FROM (SELECT url, fetched_at,
       CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(v, '$.lat') AS DOUBLE) END AS lat,
       CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.lng') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(v, '$.lng') AS DOUBLE) END AS lng
FROM a)
"""

ENRICH_LISTING_COORDINATES_SQL = f"""
WITH c AS ({EXTRACT_COORDINATES_SQL}),
p AS (SELECT url, arg_max(latitude, (fetched_at, latitude)) AS lat, arg_max(longitude, (fetched_at, latitude)) AS lng
      FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY url)
SELECT l.id,
       CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN l.latitude
            ELSE CAST(p.lat AS DECIMAL(10, 8)) END AS latitude,
       CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN l.longitude
            ELSE CAST(p.lng AS DECIMAL(11, 8)) END AS longitude,
       CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL THEN 'store'
            WHEN p.url IS NOT NULL THEN 'detail_page' END AS coordinates_source
FROM listings l LEFT JOIN p ON l.url = p.url
"""
