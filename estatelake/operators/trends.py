"""Time-series views: weekly trends, daily price series, neighbourhood growth, price changes.

Windows run over already aggregated rows (weeks per postal code, days of a
series, neighbourhoods per city), whose size per window partition is bounded
by the calendar, not by the data volume.  Price changes need the previous
observation of every listing; that is computed in two levels so that a listing
observed extremely often is split by day instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.periods import growth, ts
from estatelake.sources.store import week_start



def _price() -> Column:
    return F.col("price").cast("double")


def weekly_trends(df: DataFrame) -> DataFrame:
    """Per Monday-starting week and postal code: rows, mean price, previous active week's mean."""
    weekly = (df.filter(F.col("price") > 0)
              .groupBy(week_start("scraped_at").alias("week"), "postal_code")
              .agg(F.count(F.lit(1)).alias("new_listings"), F.avg(_price()).alias("avg_price")))
    w = Window.partitionBy("postal_code").orderBy("week")
    prev = F.lag("avg_price").over(w)
    return weekly.select("week", "postal_code", "new_listings", "avg_price",
                         prev.alias("prev_week_price")).withColumn(
        "price_change_pct", (F.try_divide(F.col("avg_price"), F.col("prev_week_price")) - 1) * 100)


def _area_filter(df: DataFrame, city=None, postal_code=None) -> DataFrame:
    if city:
        return df.filter(F.lower(F.col("city")) == F.lower(F.lit(city)))
    if postal_code:
        return df.filter(F.col("postal_code") == F.lit(postal_code))
    return df


def price_trend(df: DataFrame, as_of, days: int = 30, city=None, postal_code=None) -> DataFrame:
    """Daily mean price for the ``days`` calendar days before ``as_of``, with a summary.

    Days without rows stay in the series with a NULL mean; the summary uses the
    earliest and latest days that have a value.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    spark = df.sparkSession
    end = F.to_date(ts(as_of))
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.date_sub(end, days), F.date_sub(end, 1))).alias("day"))
    rows = _area_filter(df, city, postal_code).filter(
        (F.col("price") > 0) & (F.to_date("scraped_at") >= F.date_sub(end, days)) &
        (F.to_date("scraped_at") <= F.date_sub(end, 1)))
    daily = rows.groupBy(F.to_date("scraped_at").alias("day")).agg(F.avg(_price()).alias("avg_price"))
    series = calendar.join(daily, "day", "left")
    whole = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    start = F.first("avg_price", ignorenulls=True).over(whole)
    stop = F.last("avg_price", ignorenulls=True).over(whole)
    return series.select("day", "avg_price", start.alias("start_price"), stop.alias("end_price")) \
        .withColumn("change", F.col("end_price") - F.col("start_price")) \
        .withColumn("change_pct", F.round(
            (F.try_divide(F.col("end_price"), F.col("start_price")) - 1) * 100, 2))


def neighborhood_ranking(df: DataFrame, as_of, city=None, limit: int = 10,
                         days: int = 90) -> DataFrame:
    """Top neighbourhoods (four postal digits) per city by price growth over ``days``.

    Ranks are by growth descending, ties by name; ``row_number`` with a limit
    filter lets Spark keep only the top rows per city before the final sort.
    """
    # Growth compares two periods of ``days``, so older rows need not be read.
    rows = _area_filter(df, city).filter(
        F.col("postal_code").isNotNull() & (F.col("price") > 0)
        & (F.col("scraped_at") >= ts(as_of) - F.expr(f"INTERVAL {2 * days} DAYS")))
    per = rows.groupBy("city", F.substring("postal_code", 1, 4).alias("name")).agg(
        growth(_price(), "scraped_at", as_of, days).alias("value"))
    per = per.filter(F.col("value").isNotNull())
    w = Window.partitionBy("city").orderBy(F.desc("value"), F.asc("name"))
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


def price_forecast(df: DataFrame, as_of, history_weeks: int = 52, weeks: int = 12) -> DataFrame:
    """Price per m² per city for the coming weeks, from the straight line through the past ones.

    Only listings for sale with a positive price and size count.  Every week
    with listings weighs the same; cities with fewer than three such weeks
    are left out.  ``fit_rmse`` tells how far the past weeks lie from the line.
    """
    this_week = week_start(ts(as_of))
    week = week_start("scraped_at")
    weekly = (df.filter((F.col("listing_type") == "sale") & (F.col("price") > 0) & (F.col("size_m2") > 0)
                        & (F.col("scraped_at") >= F.date_sub(this_week, 7 * history_weeks).cast("timestamp"))
                        & (F.col("scraped_at") < this_week.cast("timestamp")))
              .groupBy(F.lower(F.trim("city")).alias("city"), (F.datediff(week, this_week) / 7).alias("x"))
              .agg(F.avg(_price() / F.col("size_m2")).alias("y")))
    lines = weekly.groupBy("city").agg(
        F.count("*").alias("weeks_used"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("level"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy")).filter("weeks_used >= 3")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    squares = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return lines.withColumn("x", ahead).select(
        "city", F.date_add(this_week, F.col("x") * 7).alias("week"),
        F.round(F.col("level") + F.col("slope") * F.col("x"), 2).alias("forecast"),
        F.round("slope", 2).alias("weekly_change"),
        F.round(F.sqrt(squares / F.col("weeks_used")), 2).alias("fit_rmse"), "weeks_used")


def price_changes(observations: DataFrame, key=("source", "source_id"),
                  bucket: str = "hour") -> DataFrame:
    """One event per observation whose price differs from the listing's previous observation.

    Rows with NULL or 0 price are skipped and exact copies count once.  Within
    a listing, rows are ordered by ``scraped_at`` then ``seq``.  The previous
    row is found in two levels: inside each (listing, ``bucket``) slice by a
    window, and for the first row of a slice from the last row of the
    listing's previous non-empty slice (a table with one row per slice).
    A listing observed a third of the time is thus spread over one task per
    hour of its history.
    """
    key = list(key)
    rows = (observations.filter(F.col("price").isNotNull() & (F.col("price") != 0))
            .select(*key, "seq", "address", "price", "scraped_at").dropDuplicates())
    rows = rows.withColumn("_slice", F.date_trunc(bucket, "scraped_at"))
    order = F.struct("scraped_at", "seq")
    in_slice = Window.partitionBy(*key, "_slice").orderBy("scraped_at", "seq")
    rows = rows.withColumn("_prev_price", F.lag("price").over(in_slice))
    slices = rows.groupBy(*key, "_slice").agg(F.max_by("price", order).alias("_last_price"))
    across = Window.partitionBy(*key).orderBy("_slice")
    slices = slices.select(*key, "_slice",
                           F.lag("_last_price").over(across).alias("_slice_prev_price"))
    joined = rows.join(slices, key + ["_slice"], "left")
    old = F.coalesce(F.col("_prev_price"), F.col("_slice_prev_price"))
    changed = joined.withColumn("old_price", old).filter(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    return changed.select(
        F.col("source_id").alias("property_id"), "source", "address",
        F.col("old_price").cast("decimal(12,2)").alias("old_price"),
        F.col("price").cast("decimal(12,2)").alias("new_price"),
        F.round((F.col("price").cast("double") / F.col("old_price").cast("double") - 1) * 100, 2)
        .alias("change_percent"),
        F.col("scraped_at").alias("timestamp"))
