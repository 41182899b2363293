"""Data-quality checks over the listings store.

Completeness, outliers and the freshness metric share one filter ("recent":
``scraped_at >= as_of - lookback``, no upper bound) and are computed in one
aggregation pass.  The duplicate check is a two-level aggregation over the
whole table.  ``quality_report`` returns rows shaped like the data-quality
table; ``enforce_gate`` is the separate call that fails a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.periods import ts
from estatelake.schemas import (LISTING_LENGTH_LIMITS, LISTING_NOT_NULL, LISTINGS_SCHEMA)

# Plausible ranges of the outlier check.
OUTLIER_PRICE = (50_000, 5_000_000)
OUTLIER_SIZE = (20, 1_000)

# The run fails when more source ids than this occur more than once.
MAX_DUPLICATES = 100


class QualityGateError(RuntimeError):
    """Raised by ``enforce_gate`` when a gating check failed."""


def recent(as_of, lookback: str = "6 hours") -> Column:
    return F.col("scraped_at") >= ts(as_of) - F.expr(f"INTERVAL {lookback}")


def _outlier() -> Column:
    p, s = F.col("price"), F.col("size_m2")
    cond = ((p < OUTLIER_PRICE[0]) | (p > OUTLIER_PRICE[1]) |
            (s < OUTLIER_SIZE[0]) | (s > OUTLIER_SIZE[1]))
    return F.coalesce(cond, F.lit(False))


def recent_counts(df: DataFrame, as_of, lookback: str = "6 hours") -> DataFrame:
    """One pass over recent rows: total, with price/size/postal code, outliers."""
    r = df.filter(recent(as_of, lookback))
    return r.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("price").alias("with_price"),
        F.count("size_m2").alias("with_size"),
        F.count("postal_code").alias("with_postal"),
        F.count_if(_outlier()).alias("outliers"))


def check_completeness(df: DataFrame, as_of, lookback: str = "6 hours") -> DataFrame:
    return recent_counts(df, as_of, lookback).select("total", "with_price", "with_size",
                                                     "with_postal")


def check_outliers(df: DataFrame, as_of, lookback: str = "6 hours") -> DataFrame:
    return recent_counts(df, as_of, lookback).select("outliers")


def check_duplicates(df: DataFrame) -> DataFrame:
    """Number of distinct ``source_id`` values occurring in more than one row, any source."""
    return (df.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("duplicates")))


def freshness_metric(df: DataFrame, as_of, lookback: str = "6 hours") -> DataFrame:
    """One metric row: the number of recently scraped listings."""
    return df.filter(recent(as_of, lookback)).agg(F.count(F.lit(1)).alias("metric_value")).select(
        ts(as_of).alias("check_time"), F.lit("listings_count").alias("metric_name"),
        F.col("metric_value").cast("bigint"))


def append_metric(metric: DataFrame, path: str) -> None:
    """Append metric rows to the metrics table at ``path``."""
    metric.write.mode("append").parquet(path)


def quality_summary(df: DataFrame, as_of, lookback: str = "6 hours",
                    max_duplicates: int = MAX_DUPLICATES) -> DataFrame:
    """One row with every check and ``passed`` (duplicates at most the limit)."""
    counts = recent_counts(df, as_of, lookback).withColumn("duplicates", F.lit(None).cast("bigint"))
    dups = check_duplicates(df)
    names = ["total", "with_price", "with_size", "with_postal", "outliers", "duplicates"]
    # Two one-row results side by side: stack them and take each column's value.
    one = counts.unionByName(dups, allowMissingColumns=True).agg(
        *[F.max(c).cast("bigint").alias(c) for c in names])
    return one.select("total", "with_price", "with_size", "with_postal", "duplicates", "outliers",
                      (F.col("duplicates") <= max_duplicates).alias("passed"))


def quality_report(df: DataFrame, as_of, lookback: str = "6 hours",
                   max_duplicates: int = MAX_DUPLICATES, table_name: str = "listings") -> DataFrame:
    """Rows of the data-quality table, one per check; the duplicate check gates the run."""
    s = quality_summary(df, as_of, lookback, max_duplicates)
    checks = ["total_recent", "with_price", "with_size", "with_postal", "duplicates", "outliers"]
    cols = ["total", "with_price", "with_size", "with_postal", "duplicates", "outliers"]
    stack = ", ".join(f"'{c}', cast({v} as double)" for c, v in zip(checks, cols))
    rows = s.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, metric_value)", "passed")
    return rows.select(
        F.lit(table_name).alias("table_name"), "check_name",
        F.when(F.col("passed"), "pass").otherwise("fail").alias("check_result"),
        F.col("metric_value").cast("double"),
        F.when(F.col("check_name") == "duplicates", F.lit(float(max_duplicates)))
        .cast("double").alias("threshold_value"),
        F.lit(None).cast("string").alias("details"),
        ts(as_of).alias("checked_at"))


def enforce_gate(report: DataFrame) -> None:
    """Fail the run when any row of a quality report failed."""
    failed = report.filter(F.col("check_result") == "fail").limit(1).count()
    if failed:
        raise QualityGateError("data-quality gate failed: too many duplicate source ids")


def check_schema(df: DataFrame, declared=LISTINGS_SCHEMA, not_null=LISTING_NOT_NULL,
                 limits=LISTING_LENGTH_LIMITS,
                 unique=(("id",), ("source", "source_id"))) -> DataFrame:
    """Violations of the declared schema, one row per check, in one pass over the data.

    ``present`` / ``type`` come from the stored schema; NOT NULL and length
    violations are counted in one aggregation; uniqueness counts rows beyond
    the first per value, from one aggregation per unique key.
    """
    spark: SparkSession = df.sparkSession
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    static = []
    for f in declared.fields:
        present = f.name in have
        static.append((f.name, "present", 0 if present else 1))
        static.append((f.name, "type", 0 if present and have[f.name] == f.dataType.simpleString()
                       else 1))
    meta = spark.createDataFrame(static, "column_name string, check_name string, violations bigint")
    aggs, labels = [], []
    for c in not_null:
        if c in have:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
            labels.append((c, "not_null", f"nn_{c}"))
    for c, width in limits.items():
        if c in have:
            aggs.append(F.count_if(F.coalesce(F.length(c) > width, F.lit(False))).alias(f"len_{c}"))
            labels.append((c, "max_length", f"len_{c}"))
    parts = [meta]
    if aggs:
        stack = ", ".join(f"'{c}', '{k}', {n}" for c, k, n in labels)
        parts.append(df.agg(*aggs).selectExpr(
            f"stack({len(labels)}, {stack}) as (column_name, check_name, violations)"))
    for key in unique:
        if all(k in have for k in key):
            parts.append(df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                         .agg(F.sum(F.col("n") - 1).alias("violations"))
                         .select(F.lit(",".join(key)).alias("column_name"),
                                 F.lit("unique").alias("check_name"),
                                 F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
                                 .alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select("column_name", "check_name",
                                       F.col("violations").cast("bigint")))
    return out


def find_orphans(child: DataFrame, parent: DataFrame, key=("source", "source_id")) -> DataFrame:
    """Distinct child keys with no parent row, with their child row counts.

    Written as count-then-anti-join; Catalyst may push the anti join below
    the count (it only reads the key), which drops matched rows before they
    are counted.  Either way the count combines map-side, and a key holding a
    large share of the child is split by adaptive execution's skew-join
    handling rather than landing in one task.
    """
    key = list(key)
    counts = child.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(parent.select(*key), key, "left_anti")
