"""Price statistics of weeks, months, quarters and years from stored daily figures.

The daily table holds a count per price, so medians of any period are exact and
listings are never read again.  Every run adds its figures under a new number
and then lists the days it covers; of a day that was run again, the latest run
counts.  Nothing is rewritten, and a run that dies half-way covers no day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.text import clean_name

GROUP = ["city", "property_type"]
PERIODS = ["week", "month", "quarter", "year"]


def daily_figures(listings: DataFrame) -> DataFrame:
    """Count and summed price per square metre for each day, city, type and price."""
    return listings.filter("price > 0 AND size_m2 > 0").groupBy(
        F.to_date("scraped_at").alias("day"), clean_name("city").alias("city"),
        clean_name("property_type").alias("property_type"), F.col("price").cast("double").alias("price")).agg(
        F.count("*").alias("n"), F.sum(F.col("price").cast("double") / F.col("size_m2")).alias("per_m2"))


def run_days(listings: DataFrame, root: str, first: datetime.date, last: datetime.date) -> None:
    """Store the figures of all days from ``first`` to ``last``, in place of earlier ones of these days."""
    spark = listings.sparkSession
    covered = _covered(spark, root)
    run = (covered.agg(F.max("run")).first()[0] or 0) + 1
    day = F.to_date("scraped_at")
    daily_figures(listings.filter((day >= F.lit(first)) & (day <= F.lit(last)))).withColumn(
        "run", F.lit(run)).write.mode("append").parquet(f"{root}/figures")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.lit(run).alias("run"))
    days.coalesce(1).write.mode("append").parquet(f"{root}/days")


def _covered(spark: SparkSession, root: str) -> DataFrame:
    """Days and the runs that cover them; the first use creates the empty table."""
    spark.createDataFrame([], "day date, run int").write.mode("ignore").parquet(f"{root}/days")
    return spark.read.schema("day date, run int").parquet(f"{root}/days")


def period_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per period, city and property type from the stored daily figures."""
    latest = _covered(spark, root).groupBy("day").agg(F.max("run").alias("run"))
    periods = F.array(*[F.struct(F.lit(p).alias("period_kind"), F.to_date(F.date_trunc(p, "day")).alias("period_start"))
                        for p in PERIODS])
    n = F.sum("n")
    return (spark.read.parquet(f"{root}/figures").join(latest, ["day", "run"])
            .select(F.inline(periods), *GROUP, "price", "n", "per_m2")
            .groupBy("period_kind", "period_start", *GROUP).agg(
                n.alias("listing_count"), (F.sum(F.col("price") * F.col("n")) / n).alias("avg_price"),
                F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"), F.min("price").alias("min_price"),
                F.max("price").alias("max_price"), (F.sum("per_m2") / n).alias("avg_price_per_m2")))
