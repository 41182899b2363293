"""Laws of the jobs over the market's past, on the sample tables."""

import datetime

from pyspark.sql import functions as F

from estatelake.operators import inventory, period_stats, point_in_time


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_later_observations_change_no_earlier_training_row(spark, odd):
    observations, listings = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("observations", "listings"))
    moment = "2024-03-10 12:00:00"
    early = listings.filter(F.col("scraped_at") <= F.lit(moment).cast("timestamp"))
    known = observations.filter(F.col("scraped_at") < F.lit(moment).cast("timestamp"))
    rows = [point_in_time.point_in_time_rows(early, point_in_time.dated_market_figures(o)) for o in (known, observations)]
    assert rows[0].filter("market_homes > 0").count() > 0 and same(*rows)


def test_figures_dated_at_the_moment_of_the_scrape_are_not_used(spark):
    # Made-up figures and homes.
    figures = spark.createDataFrame([("a", datetime.date(2024, 2, 1), 1, 10.0, None), ("a", datetime.date(2024, 5, 1), 2, 20.0, 100.0)],
                                    "city string, metrics_date date, market_homes long, market_price_per_m2 double, market_change_pct double")
    times = ["2024-02-01 00:00:00", "2024-02-01 00:00:01", "2024-05-01 00:00:00", "2024-05-01 00:00:01", "2024-09-09 00:00:00"]
    homes = spark.createDataFrame([(t, " A\t", t, 1.0, 1, "sale") for t in times],
                                  "id string, city string, at string, price double, size_m2 int, listing_type string")
    rows = point_in_time.point_in_time_rows(homes.withColumn("scraped_at", F.col("at").cast("timestamp")), figures)
    assert {r["property_id"]: r["market_homes"] for r in rows.collect()} == dict(zip(times, [None, 1, 1, 2, 2]))


def test_running_days_again_replaces_only_their_figures(spark, odd, tmp_path):
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    first, last = datetime.date(2022, 12, 1), datetime.date(2025, 1, 31)
    again, expected = str(tmp_path / "again"), str(tmp_path / "expected")
    period_stats.run_days(listings, again, first, last)
    # One day gets other prices, another loses its listings.
    days = [r[0] for r in listings.filter("price > 0 AND size_m2 > 0").select(F.to_date("scraped_at")).distinct().take(2)]
    day = F.to_date("scraped_at")
    changed = listings.filter(day != F.lit(days[1])).withColumn(
        "price", F.when(day == F.lit(days[0]), F.col("price") * 2).otherwise(F.col("price")))
    for d in days:
        period_stats.run_days(changed, again, d, d)
    # A run that died before it listed its days counts for nothing.
    period_stats.daily_figures(listings).withColumn("run", F.lit(9)).write.mode("append").parquet(f"{again}/figures")
    period_stats.run_days(changed, expected, first, last)
    rounded = [F.round(c, 4).alias(c) for c in ("avg_price", "avg_price_per_m2")]
    tables = [period_stats.period_price_stats(spark, root) for root in (again, expected)]
    assert same(*[t.select(*[c for c in t.columns if not c.startswith("avg")], *rounded) for t in tables])


def test_a_longer_series_changes_no_row_of_the_stock(spark, odd):
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    short = inventory.inventory_history(listings, "2024-01-10", "2024-02-10")
    longer = inventory.inventory_history(listings, "2023-06-01", "2024-06-01").filter(
        "metric_date BETWEEN '2024-01-10' AND '2024-02-10'")
    assert short.count() > 0 and same(short, longer)
