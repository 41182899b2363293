"""Market stock per city for every day of a long period, from one sweep over listing and sale dates.

A listing changes the stock on a few days only: when it comes on offer, when it
is sold, and when either leaves the window of recent events.  These changes are
summed per city and day, and running sums give every day's figures, so the cost
does not grow with listings times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.text import clean_name

RECENT_DAYS = 30
# Exact sums: floating-point errors would pile up along the series.
EXACT = "decimal(38,12)"


def _midnight_from(time: Column) -> Column:
    """The first midnight at or after a time."""
    return F.to_date(time + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))


def inventory_history(listings: DataFrame, first: str, last: str) -> DataFrame:
    """Stock, recent listings and sales, days on market and months of inventory per day and city.

    Figures are taken at each midnight from ``first`` to ``last``.  A listing is
    on offer from its listing date (or, without one, its scrape) until it is
    sold.  Every city of the listings has a row for every day.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    listed = F.coalesce("listed_date", "scraped_at")
    on, off = _midnight_from(listed), _midnight_from(F.col("sold_date"))
    usable = (F.col("price") > 0) & (F.col("size_m2") > 0)
    per_m2 = F.when(usable, F.col("price").cast("double") / F.col("size_m2")).cast(EXACT)
    zero, one = F.lit(0), F.lit(1)

    def change(day: Column, stock: Column = zero, new: Column = zero, sold: Column = zero) -> Column:
        return F.struct(day.alias("day"), stock.alias("stock"), new.alias("new"), sold.alias("sold"))

    ever_active = off.isNull() | (on < off)
    changes = F.array(
        change(on, stock=F.when(ever_active, one).otherwise(zero), new=one), change(F.date_add(on, RECENT_DAYS), new=-one),
        change(F.when(ever_active, off), stock=-one), change(off, sold=one), change(F.date_add(off, RECENT_DAYS), sold=-one))
    daily = (listings.select(clean_name("city").alias("city"), F.unix_date(F.to_date(listed)).cast("long").alias("listed_day"),
                             usable.alias("usable"), per_m2.alias("per_m2"), F.explode(changes).alias("c"))
             .filter(F.col("c.day") <= last)
             .groupBy("city", F.greatest("c.day", first).alias("metric_date")).agg(
                 F.sum("c.stock").alias("stock"), F.sum("c.new").alias("new"), F.sum("c.sold").alias("sold"),
                 F.sum(F.col("c.stock") * F.col("listed_day")).alias("listed_days"),
                 F.sum(F.when(F.col("usable"), F.col("c.stock"))).alias("priced"),
                 F.sum((F.col("c.stock") * F.col("per_m2")).cast(EXACT)).alias("per_m2")))
    grid = listings.select(clean_name("city").alias("city")).distinct().select(
        "city", F.explode(F.sequence(first, last)).alias("metric_date"))
    so_far = Window.partitionBy("city").orderBy("metric_date")
    sums = grid.join(daily, ["city", "metric_date"], "left").select("city", "metric_date", *[
        F.sum(F.coalesce(c, zero)).over(so_far).alias(c) for c in ("stock", "new", "sold", "listed_days", "priced", "per_m2")])
    stock = F.nullif("stock", zero)
    return sums.select(
        "metric_date", "city", F.col("stock").alias("total_inventory"), F.col("new").alias("new_listings_count"),
        F.col("sold").alias("sold_count"),
        (F.unix_date("metric_date") - F.col("listed_days").cast("double") / stock).alias("avg_days_on_market"),
        (F.col("per_m2").cast("double") / F.nullif("priced", zero)).alias("avg_price_per_m2"),
        (F.col("stock").cast("double") / F.nullif("sold", zero)).alias("inventory_months"))
