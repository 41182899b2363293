"""Data-quality jobs over the listings store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import quality
from estatelake.plans import AS_OF
from estatelake.session import work_dir
from estatelake.sources.tables import read_named

LOOKBACK = "6 hours"


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "listings")


def check_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_completeness(_listings(spark, root), AS_OF, LOOKBACK)


_RECENT = "scraped_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 6 HOUR"

CHECK_COMPLETENESS_SQL = f"""
SELECT count(*) AS total, count(price) AS with_price, count(size_m2) AS with_size,
       count(postal_code) AS with_postal
FROM listings WHERE {_RECENT}
"""


def check_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicates(_listings(spark, root))


CHECK_DUPLICATES_SQL = """
SELECT count(*) AS duplicates FROM (SELECT source_id FROM listings GROUP BY source_id HAVING count(*) > 1)
"""


def check_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_outliers(_listings(spark, root), AS_OF, LOOKBACK)


CHECK_OUTLIERS_SQL = f"""
SELECT count(*) AS outliers FROM listings
WHERE {_RECENT} AND (price < 50000 OR price > 5000000 OR size_m2 < 20 OR size_m2 > 1000)
"""


def freshness_metric_job(spark: SparkSession, root: str, metrics_table: str | None = None) -> DataFrame:
    """Append the freshness metric to a metrics table and return the appended row.

    Give the table's location to collect the rows of many runs in it.
    """
    metric = quality.freshness_metric(_listings(spark, root), AS_OF, LOOKBACK)
    quality.append_metric(metric, metrics_table or os.path.join(work_dir(spark, "metrics"), "listing_metrics"))
    return metric


FRESHNESS_METRIC_SQL = f"""
SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS check_time, 'listings_count' AS metric_name,
       count(*) AS metric_value
FROM listings WHERE {_RECENT}
"""


def check_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_schema(spark.read.parquet(os.path.join(root, "listings.parquet")))


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_listings(spark, root), AS_OF, LOOKBACK)


def quality_gate_run(spark: SparkSession, root: str, enforce: bool = False,
                     metrics_table: str | None = None) -> DataFrame:
    """The scheduled quality task: one summary row, the freshness metric appended.

    The summary is written to the run folder first; then, with ``enforce``,
    the run fails (``QualityGateError``) when the duplicate gate did not pass,
    so a failing run still leaves its figures behind.
    """
    listings = _listings(spark, root)
    out = work_dir(spark, "quality-gate")
    quality.append_metric(quality.freshness_metric(listings, AS_OF, LOOKBACK),
                          metrics_table or os.path.join(out, "listing_metrics"))
    path = os.path.join(out, "summary")
    quality.quality_summary(listings, AS_OF, LOOKBACK).write.mode("errorifexists").parquet(path)
    summary = spark.read.parquet(path)
    if enforce and summary.filter(~F.col("passed")).limit(1).count():
        raise quality.QualityGateError(f"data-quality gate failed; figures in {path}")
    return summary


QUALITY_GATE_RUN_SQL = f"""
SELECT r.total, r.with_price, r.with_size, r.with_postal, d.duplicates, r.outliers,
       d.duplicates <= 100 AS passed
FROM (SELECT count(*) AS total, count(price) AS with_price, count(size_m2) AS with_size,
             count(postal_code) AS with_postal,
             count(*) FILTER (WHERE price < 50000 OR price > 5000000 OR size_m2 < 20 OR size_m2 > 1000) AS outliers
      FROM listings WHERE {_RECENT}) r,
     ({CHECK_DUPLICATES_SQL}) d
"""


QUALITY_REPORT_SQL = f"""
WITH s AS ({QUALITY_GATE_RUN_SQL}),
u AS (
  SELECT 'total_recent' AS check_name, total AS v, passed FROM s UNION ALL
  SELECT 'with_price', with_price, passed FROM s UNION ALL
  SELECT 'with_size', with_size, passed FROM s UNION ALL
  SELECT 'with_postal', with_postal, passed FROM s UNION ALL
  SELECT 'duplicates', duplicates, passed FROM s UNION ALL
  SELECT 'outliers', outliers, passed FROM s)
SELECT 'listings' AS table_name, check_name, CASE WHEN passed THEN 'pass' ELSE 'fail' END AS check_result,
       v::DOUBLE AS metric_value, CASE WHEN check_name = 'duplicates' THEN 100.0 END AS threshold_value,
       NULL::VARCHAR AS details, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS checked_at
FROM u
"""


def _duck_type(spark_type: str) -> str:
    return {"string": "VARCHAR", "int": "INTEGER", "boolean": "BOOLEAN", "bigint": "BIGINT",
            "double": "DOUBLE", "timestamp": "TIMESTAMP WITH TIME ZONE"}.get(
        spark_type, spark_type.upper())


def _check_schema_sql() -> str:
    from estatelake.schemas import LISTING_LENGTH_LIMITS, LISTING_NOT_NULL, LISTINGS_SCHEMA
    expected = ", ".join(f"('{f.name}', '{_duck_type(f.dataType.simpleString())}', {i})"
                         for i, f in enumerate(LISTINGS_SCHEMA.fields))
    parts = [f"""
SELECT e.name AS column_name, 'present' AS check_name,
       CASE WHEN c.column_name IS NULL THEN 1 ELSE 0 END AS violations
FROM (VALUES {expected}) e(name, typ, pos)
LEFT JOIN (SELECT column_name, column_type FROM (DESCRIBE listings)) c ON c.column_name = e.name
UNION ALL
SELECT e.name, 'type', CASE WHEN c.column_type = e.typ THEN 0 ELSE 1 END
FROM (VALUES {expected}) e(name, typ, pos)
LEFT JOIN (SELECT column_name, column_type FROM (DESCRIBE listings)) c ON c.column_name = e.name"""]
    for c in LISTING_NOT_NULL:
        parts.append(f"SELECT '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM listings")
    for c, w in LISTING_LENGTH_LIMITS.items():
        parts.append(f"SELECT '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {w}) FROM listings")
    parts.append("SELECT 'id', 'unique', coalesce(sum(n - 1), 0) FROM "
                 "(SELECT count(*) AS n FROM listings GROUP BY id)")
    parts.append("SELECT 'source,source_id', 'unique', coalesce(sum(n - 1), 0) FROM "
                 "(SELECT count(*) AS n FROM listings GROUP BY source, source_id)")
    return "\nUNION ALL\n".join(parts)


CHECK_SCHEMA_SQL = _check_schema_sql()
