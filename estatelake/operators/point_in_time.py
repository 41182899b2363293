"""Training rows with the market as it was when each home was scraped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.text import clean_name

MARKET = ["metrics_date", "market_homes", "market_price_per_m2", "market_change_pct"]


def dated_market_figures(observations: DataFrame) -> DataFrame:
    """Homes and median price per square metre per city and month, dated the first day after the month.

    A home counts once a month, with its latest observation.  The change is
    taken from the city's next older figures.
    """
    month = F.to_date(F.date_trunc("month", "scraped_at"))
    homes = (observations.filter("price > 0 AND size_m2 > 0")
             .groupBy(clean_name("city").alias("city"), month.alias("month"), "source", "source_id")
             .agg(F.max_by(F.col("price").cast("double") / F.col("size_m2"), F.struct("scraped_at", "seq")).alias("p")))
    figures = homes.groupBy("city", F.add_months("month", 1).alias("metrics_date")).agg(
        F.count("*").alias("market_homes"), F.median("p").alias("market_price_per_m2"))
    older = F.lag("market_price_per_m2").over(Window.partitionBy("city").orderBy("metrics_date"))
    return figures.withColumn("market_change_pct", (F.col("market_price_per_m2") / older - 1) * 100)


def point_in_time_rows(listings: DataFrame, figures: DataFrame) -> DataFrame:
    """Sale listings with their city's latest figures dated strictly before their own ``scraped_at``.

    Figures hold until the city's next ones.  They are spread over the months in
    which they hold, so listings find theirs by equal keys, and a city with very
    many listings needs no sorted pass over them.
    """
    homes = listings.filter("listing_type = 'sale' AND price > 0 AND size_m2 > 0")
    last = homes.agg(F.max(F.to_date("scraped_at"))).first()[0]
    until = F.coalesce(F.add_months(F.lead("metrics_date").over(Window.partitionBy("city").orderBy("metrics_date")), -1),
                       F.greatest(F.lit(last).cast("date"), "metrics_date"))
    holding = figures.withColumn("until", until).select(
        F.col("city").alias("of_city"), *MARKET,
        F.explode(F.sequence("metrics_date", "until", F.expr("INTERVAL 1 MONTH"))).alias("valid_from"))
    # Figures dated at the very moment of the scrape are not known yet.
    known = F.to_date(F.date_trunc("month", F.col("scraped_at") - F.expr("INTERVAL 1 MICROSECOND")))
    rows = homes.select(F.col("id").alias("property_id"), F.col("price").cast("double").alias("label"), "size_m2",
                        clean_name("city").alias("of_city"), known.alias("valid_from"))
    return rows.join(holding, ["of_city", "valid_from"], "left").select("property_id", "label", "size_m2", *MARKET)
