"""Market rollups and reports over the listings store.

Every report is one declarative aggregation: Spark computes partial aggregates
per partition (map-side combine) and merges them after one shuffle keyed on
the grouping columns, or with no shuffle at all for whole-market figures.
Exact medians use ``percentile``, whose buffer holds one counter per distinct
value of a group; the ``approx`` variants bound memory per group with
``percentile_approx`` for markets where that is too much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.periods import (days_on_market, growth, in_window, is_active,
                                          listed, mean_if, ts)



def _price() -> Column:
    return F.col("price").cast("double")


def _price_per_m2() -> Column:
    return F.try_divide(F.col("price"), F.nullif(F.col("size_m2"), F.lit(0))).cast("double")


def _null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def market_overview(df: DataFrame, city=None, postal_code=None) -> DataFrame:
    """Count, mean price, mean price per m², lowest and highest price for a city or postal code.

    Rows have ``price > 0``; the city matches case-insensitively (blanks kept)
    and wins over the postal code.  Means are rounded half-up to cents; a 0 or
    NULL figure is reported as NULL, except the count.
    """
    cond = F.col("price") > 0
    if city:
        cond = cond & (F.lower(F.col("city")) == F.lower(F.lit(city)))
    elif postal_code:
        cond = cond & (F.col("postal_code") == F.lit(postal_code))
    agg = df.filter(cond).agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.round(F.avg("price"), 2).cast("double").alias("avg_price"),
        F.round(F.avg(F.try_divide(F.col("price"), F.nullif(F.col("size_m2"), F.lit(0)))), 2)
        .cast("double").alias("avg_price_per_m2"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
    )
    return agg.select("total_listings", *[_null_if_zero(F.col(c)).alias(c) for c in
                                          ["avg_price", "avg_price_per_m2", "min_price", "max_price"]])


def market_overview_recent(df: DataFrame, as_of, city=None, days: int = 7) -> DataFrame:
    """The five overview figures over listings scraped in the last ``days`` days.

    The city must match exactly; there is no price filter and no rounding.
    """
    cond = F.col("scraped_at") >= ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
    if city:
        cond = cond & (F.col("city") == F.lit(city))
    agg = df.filter(cond).agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg(_price()).alias("avg_price"),
        F.avg(_price_per_m2()).alias("avg_price_per_m2"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
    )
    return agg.select("total_listings", *[_null_if_zero(F.col(c)).alias(c) for c in
                                          ["avg_price", "avg_price_per_m2", "min_price", "max_price"]])


DAILY_KEYS = ["day", "postal_code", "city", "property_type"]


def daily_price_stats(df: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Daily rollup per postal code, city and type over rows with positive price and size.

    ``median_price`` is the linearly interpolated 0.5 percentile.  With
    ``approx`` it is halfway between the sketched lower and upper median, which
    needs bounded memory per group and is exact for small groups.
    """
    rows = (df.filter((F.col("price") > 0) & (F.col("size_m2") > 0))
            .withColumn("day", F.to_date("scraped_at")))
    if approx:
        median = (F.percentile_approx(_price(), 0.5, accuracy)
                  - F.percentile_approx(-_price(), 0.5, accuracy)) / 2
    else:
        median = F.percentile(_price(), F.lit(0.5))
    return rows.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg(_price()).alias("avg_price"),
        median.cast("double").alias("median_price"),
        F.avg(_price_per_m2()).alias("avg_price_per_m2"),
        F.avg(F.col("size_m2").cast("double")).alias("avg_size_m2"))


def daily_price_stats_basic(df: DataFrame) -> DataFrame:
    """Simpler daily rollup per postal code and type over all rows."""
    return (df.withColumn("day", F.to_date("scraped_at"))
            .groupBy("day", "postal_code", "property_type").agg(
                F.count(F.lit(1)).alias("listing_count"),
                F.avg(_price()).alias("avg_price"),
                F.avg(_price_per_m2()).alias("avg_price_per_m2")))


def city_distribution(df: DataFrame) -> DataFrame:
    """Listing count and mean price per city as stored, plus a total row (city NULL)."""
    return df.rollup("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("price").cast("double")).alias("avg_price"))


# Price bands of the inventory report: (label, lower bound, upper bound or None).
PRICE_BANDS = [("0-300k", 0, 300_000), ("300k-500k", 300_000, 500_000),
               ("500k-750k", 500_000, 750_000), ("750k+", 750_000, None)]

# Size bands of the inventory report, in m².
SIZE_BANDS = [("0-75", 0, 75), ("75-120", 75, 120), ("120-200", 120, 200), ("200+", 200, None)]


def _band(col: str, lo, hi) -> Column:
    c = F.col(col)
    cond = c >= lo
    return cond if hi is None else cond & (c < hi)


def _filtered(df: DataFrame, city=None, property_type=None) -> DataFrame:
    if city:
        df = df.filter(F.lower(F.col("city")) == F.lower(F.lit(city)))
    if property_type:
        df = df.filter(F.col("property_type") == F.lit(property_type))
    return df


def market_inventory(df: DataFrame, as_of, city=None, property_type=None) -> DataFrame:
    """Inventory report: one row per price band and size band of the active market.

    A single pass computes every band count and the totals; the one-row result
    is then unpivoted, so empty bands are kept with 0.
    """
    df = _filtered(df, city, property_type)
    active = is_active(as_of)
    aggs = [F.count_if(active).alias("total_active"),
            F.count_if(in_window(listed(), as_of, 7)).alias("new_this_week"),
            F.count_if(in_window("sold_date", as_of, 7)).alias("sold_this_week"),
            F.avg(F.when(active, days_on_market(as_of))).alias("avg_days_on_market")]
    bands = []
    for kind, col, table in (("price", "price", PRICE_BANDS), ("size", "size_m2", SIZE_BANDS)):
        for i, (label, lo, hi) in enumerate(table):
            name = f"{kind}_{i}"
            aggs.append(F.count_if(active & F.coalesce(_band(col, lo, hi), F.lit(False))).alias(name))
            bands.append((kind, label, name))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{k}', '{lbl}', {n}" for k, lbl, n in bands)
    rows = one.selectExpr(f"stack({len(bands)}, {stack}) as (band_kind, band, listings)",
                          "total_active", "new_this_week", "sold_this_week", "avg_days_on_market")
    return rows.select(
        "band_kind", "band", F.col("listings").cast("bigint").alias("listings"),
        F.round(F.try_divide(100 * F.col("listings"), F.col("total_active")), 1)
        .cast("double").alias("pct"),
        F.col("total_active").cast("bigint"), F.col("new_this_week").cast("bigint"),
        F.col("sold_this_week").cast("bigint"), F.col("avg_days_on_market").cast("double"))


def market_summary(df: DataFrame, as_of, city=None, approx: bool = False) -> DataFrame:
    """Market summary of the active market.

    Quartiles are interpolated percentiles.  With ``approx`` listings are first
    counted per price, so that the final task holds prices, not listings.
    Monthly change compares the last 30 days with the 30 before;
    yearly change compares the last 30 days with the same 30 days a year
    earlier.  Months of inventory is active listings over listings sold in the
    last 30 days; absorption is its inverse.
    """
    df = _filtered(df, city)
    active = is_active(as_of) & (F.col("price") > 0)
    positive = F.col("price") > 0
    price = F.when(active, _price())
    shares = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if approx:
        counted = df.filter(active).groupBy(_price().alias("p")).count()
        found = counted.agg(F.percentile("p", shares, F.col("count"))).first()[0] or [None] * 3
        quartiles = F.first(F.array(*[F.lit(q).cast("double") for q in found]))
    else:
        quartiles = F.percentile(price, shares)
    one = df.agg(
        F.count_if(active).alias("active_listings"),
        F.avg(price).alias("avg_price"),
        quartiles.alias("q"),
        F.avg(F.when(active & (F.col("size_m2") > 0), _price_per_m2())).alias("avg_price_per_m2"),
        growth(F.when(positive, _price()), "scraped_at", as_of, 30).alias("change_30d"),
        (F.try_divide(mean_if(_price(), positive & in_window("scraped_at", as_of, 30)),
                      mean_if(_price(), positive & in_window("scraped_at", as_of, 395, 365))) - 1)
        .__mul__(100).alias("change_yoy"),
        F.count_if(in_window("sold_date", as_of, 30)).alias("sold_30d"),
        F.count_if(in_window(listed(), as_of, 30)).alias("new_recent"),
        F.count_if(in_window(listed(), as_of, 60, 30)).alias("new_prior"),
    )
    months = F.try_divide(F.col("active_listings").cast("double"), F.nullif(F.col("sold_30d"), F.lit(0)))
    return one.select(
        F.col("active_listings").cast("bigint"),
        F.col("avg_price").cast("double"),
        F.col("q")[0].cast("double").alias("q1_price"),
        F.col("q")[1].cast("double").alias("median_price"),
        F.col("q")[2].cast("double").alias("q3_price"),
        F.col("avg_price_per_m2").cast("double"),
        F.col("change_30d").cast("double"),
        F.col("change_yoy").cast("double"),
        months.alias("months_of_inventory"),
        F.try_divide(F.lit(1.0), months).alias("absorption_rate"),
        F.when(months < 2, "Hot").when(months <= 6, "Balanced").otherwise("Cold").alias("temperature"),
        F.when(F.col("new_recent") > F.col("new_prior"), "increasing")
        .when(F.col("new_recent") < F.col("new_prior"), "decreasing")
        .otherwise("stable").alias("new_listing_trend"),
    )


def property_type_mix(df: DataFrame, as_of, city=None) -> DataFrame:
    """Count, mean positive price and share of the active market per property type."""
    from pyspark.sql import Window
    df = _filtered(df, city).filter(is_active(as_of))
    per_type = df.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.when(F.col("price") > 0, _price())).alias("avg_price"))
    total = F.sum("listings").over(Window.partitionBy())
    return per_type.select("property_type", "listings", "avg_price",
                           (100.0 * F.col("listings") / total).alias("share_pct"))


def municipal_income(neighbourhood_records: DataFrame) -> DataFrame:
    """Mean income per inhabitant (thousand EUR) per municipality name key.

    Uses the municipality-level records of the neighbourhood statistics; the
    key is the trimmed, lower-cased municipality name.
    """
    rec = F.col("record")
    income = F.trim(rec["GemiddeldInkomenPerInwoner_66"]).try_cast("double")
    return (neighbourhood_records
            .filter(F.trim(rec["SoortRegio_2"]) == "Gemeente")
            .select(F.lower(F.trim(rec["Gemeentenaam_1"])).alias("city_key"),
                    F.when(~F.isnan(income), income).alias("income"))
            .groupBy("city_key").agg(F.avg("income").alias("income")))


def market_metrics(listings: DataFrame, neighbourhood_records: DataFrame, as_of) -> DataFrame:
    """Daily market-metrics snapshot per postal code for ``as_of``."""
    return _metrics_per_date(listings.withColumn("as_of", ts(as_of)), neighbourhood_records)


def market_metrics_history(listings: DataFrame, neighbourhood_records: DataFrame, first, last) -> DataFrame:
    """Market-metrics snapshots for every day from ``first`` to ``last``, in one pass over the listings.

    The rows of each date equal ``market_metrics`` for that date, so a longer
    series changes none of them.
    """
    needed = listings.select("postal_code", "city", "price", "size_m2", "scraped_at", "listed_date", "sold_date")
    dates = F.sequence(ts(first), ts(last), F.expr("INTERVAL 1 DAY"))
    return _metrics_per_date(needed.withColumn("as_of", F.explode(dates)), neighbourhood_records)


def _metrics_per_date(listings: DataFrame, neighbourhood_records: DataFrame) -> DataFrame:
    """Market metrics of listings that carry the date to judge them by in ``as_of``.

    One aggregation per postal code and date computes prices of the active
    market, 30/90-day trends, flow counts and days on market; municipal income
    is joined on the city (a small table: one row per municipality).
    """
    as_of = F.col("as_of")
    active = is_active(as_of)
    active_priced = active & (F.col("price") > 0)
    positive = F.col("price") > 0
    per_pc = listings.filter(F.col("postal_code").isNotNull()).groupBy("postal_code", "as_of").agg(
        F.min("city").alias("city"),
        F.avg(F.when(active_priced & (F.col("size_m2") > 0), _price_per_m2())).alias("avg_price_per_m2"),
        F.percentile(F.when(active_priced, _price()), F.lit(0.5)).alias("median_price"),
        F.min(F.when(active_priced, _price())).alias("min_price"),
        F.max(F.when(active_priced, _price())).alias("max_price"),
        growth(F.when(positive, _price()), "scraped_at", as_of, 30).alias("price_trend_30d"),
        growth(F.when(positive, _price()), "scraped_at", as_of, 90).alias("price_trend_90d"),
        F.count_if(in_window(listed(), as_of, 30)).alias("new_listings_count"),
        F.count_if(in_window("sold_date", as_of, 30)).alias("sold_count"),
        F.count_if(active).alias("total_inventory"),
        F.avg(F.when(active, days_on_market(as_of))).alias("avg_days_on_market"),
    )
    income = municipal_income(neighbourhood_records)
    joined = per_pc.withColumn("city_key", F.lower(F.trim("city"))).join(income, "city_key", "left")
    return joined.select(
        "postal_code", "city",
        F.to_date(as_of).alias("metric_date"),
        F.col("avg_price_per_m2").cast("double"),
        F.col("median_price").cast("double"),
        F.col("min_price").cast("double"), F.col("max_price").cast("double"),
        F.col("price_trend_30d").cast("double"), F.col("price_trend_90d").cast("double"),
        F.col("new_listings_count").cast("bigint"), F.col("sold_count").cast("bigint"),
        F.col("total_inventory").cast("bigint"),
        F.col("avg_days_on_market").cast("double"),
        F.try_divide(F.col("median_price"), F.col("income") * 1000).alias("price_to_income_ratio"),
        F.try_divide(F.col("total_inventory").cast("double"),
                     F.nullif(F.col("sold_count"), F.lit(0))).alias("inventory_months"),
        as_of.alias("calculated_at"),
        F.col("income").alias("income"),
    )


def city_market_overview(df: DataFrame) -> DataFrame:
    """The market overview for every city at once, one row per lower-cased city.

    Same figures and rules as ``market_overview`` (positive prices, means
    rounded half-up to cents, 0 or NULL reported as NULL except the count),
    computed in one grouped aggregation instead of one query per city.
    """
    agg = df.filter(F.col("price") > 0).groupBy(F.lower(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.round(F.avg("price"), 2).cast("double").alias("avg_price"),
        F.round(F.avg(F.try_divide(F.col("price"), F.nullif(F.col("size_m2"), F.lit(0)))), 2)
        .cast("double").alias("avg_price_per_m2"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"))
    return agg.select("city", "total_listings",
                      *[_null_if_zero(F.col(c)).alias(c) for c in
                        ["avg_price", "avg_price_per_m2", "min_price", "max_price"]])
