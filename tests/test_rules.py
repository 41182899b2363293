"""Small hand-made cases with hand-derived expected values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatelake.operators import marts, quality, refresh, trends, valuation
from estatelake.sources import odata

AS_OF = "2025-01-01 00:00:00"


def test_seed_listings_overview_and_price_per_m2(spark):
    df = spark.createDataFrame(
        [("Amsterdam", Decimal(450000), 85), ("Rotterdam", Decimal(320000), 75),
         ("Utrecht", Decimal(580000), 120)], "city string, price decimal(12,2), size_m2 int")
    row = marts.market_overview(df).first()
    assert row["total_listings"] == 3 and row["avg_price"] == 450000.0
    assert row["avg_price_per_m2"] == 4798.04
    assert (row["min_price"], row["max_price"]) == (320000.0, 580000.0)
    ppm = [r[0] for r in df.select(F.round(F.col("price") / F.col("size_m2"), 2)).collect()]
    assert [float(x) for x in ppm] == [5294.12, 4266.67, 4833.33]


def test_median_interpolates(spark):
    ts = dt.datetime(2024, 5, 1, 10)
    df = spark.createDataFrame([("1000AB", "X", "house", Decimal(100000), 80, ts),
                                ("1000AB", "X", "house", Decimal(200000), 90, ts)],
                               "postal_code string, city string, property_type string, "
                               "price decimal(12,2), size_m2 int, scraped_at timestamp")
    assert marts.daily_price_stats(df).first()["median_price"] == 150000.0


def test_weekly_trend_uses_previous_active_week(spark):
    df = spark.createDataFrame([("1000AB", Decimal(400000), dt.datetime(2024, 1, 3)),
                                ("1000AB", Decimal(440000), dt.datetime(2024, 1, 16))],
                               "postal_code string, price decimal(12,2), scraped_at timestamp")
    rows = trends.weekly_trends(df).orderBy("week").collect()
    assert rows[0]["week"] == dt.date(2024, 1, 1) and rows[0]["price_change_pct"] is None
    assert rows[1]["week"] == dt.date(2024, 1, 15)
    assert rows[1]["price_change_pct"] == pytest.approx(10.0)


def test_duplicates_ignore_source_and_gate(spark):
    df = spark.createDataFrame([(s, "1", dt.datetime(2024, 12, 31, 23)) for s in ("a", "b", "c")],
                               "source string, source_id string, scraped_at timestamp")
    assert quality.check_duplicates(df).first()["duplicates"] == 1
    full = df.withColumn("price", F.lit(None).cast("decimal(12,2)")).withColumn(
        "size_m2", F.lit(None).cast("int")).withColumn("postal_code", F.lit(None).cast("string"))
    assert quality.quality_summary(full, AS_OF, max_duplicates=1).first()["passed"]
    report = quality.quality_report(full, AS_OF, max_duplicates=0)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(report)


def test_rule_valuation_examples(spark):
    req = spark.createDataFrame(
        [(1, 85, True, True, 2005, "Amsterdam"), (2, 100, None, None, 2000, "Utrecht "),
         (3, 0, False, False, None, "x"), (4, None, True, True, 2020, "x")],
        "request_id bigint, size_m2 int, has_garden boolean, has_parking boolean, "
        "build_year int, city string")
    plain = {r["request_id"]: r for r in valuation.heuristic_price(req).collect()}
    assert plain[1]["predicted_price"] == pytest.approx(395154.375)
    assert plain[2]["predicted_price"] == 350000.0 and plain[3]["predicted_price"] == 0.0
    assert 4 not in plain
    city = {r["request_id"]: r for r in valuation.heuristic_price_by_city(req).collect()}
    assert city[1]["predicted_price"] == pytest.approx(513700.69, abs=0.011)
    assert city[1]["confidence_lower"] == pytest.approx(462330.62, abs=0.011)
    assert city[1]["confidence_upper"] == pytest.approx(565070.76, abs=0.011)
    assert city[2]["predicted_price"] == 350000.0


def test_flat_values_are_stripped_text(spark):
    records = spark.createDataFrame(
        [("house_prices", "d", {"RegioS": "NL01  ", "P": "         .", "Q": None, "R": "13396700.0",
                                 "S": "9.8", "T": "nan", "U": ""})],
        "dataset_key string, cbs_dataset_id string, record map<string,string>") \
        .withColumn("source", F.lit("cbs_official")).withColumn("collected_at", F.current_timestamp())
    row = odata.flatten_stats(records).first()
    assert row["cbs_RegioS"] == "NL01" and row["cbs_P"] == "." and row["cbs_Q"] is None
    assert row["cbs_R"] == "13396700" and row["cbs_S"] == "9.8"
    assert row["cbs_T"] is None and row["cbs_U"] is None


def test_odata_records_from_odd_payloads(spark):
    payloads = spark.createDataFrame(
        [("house_prices", "1", '{"value": [{"RegioS": "GM01  ", "Perioden": "2024MM07", '
          '"GemiddeldeVerkoopprijs_1": NaN}, {"RegioS": "GM02", "Perioden": "2023JJ00", '
          '"GemiddeldeVerkoopprijs_1": 13396700.0}]}'),
         ("house_prices", "1", None), ("house_prices", "1", '{"error": "x"}'),
         ("house_prices", "1", "not json"), ("house_prices", "1", '{"value": []}')],
        "dataset_key string, dataset_id string, body string") \
        .withColumn("collected_at", F.current_timestamp())
    recs = odata.read_odata(payloads)
    assert recs.count() == 2
    rows = odata.regional_price_stats(recs).orderBy("region").collect()
    assert rows[0]["region"] == "GM01" and rows[0]["month"] == 7 and rows[0]["avg_sale_price"] is None
    assert rows[1]["year"] == 2023 and rows[1]["month"] is None
    assert rows[1]["avg_sale_price"] == 13396700
    assert recs.orderBy("position").collect()[1]["record"]["GemiddeldeVerkoopprijs_1"] == "13396700.0"


def test_refresh_horizon_days(spark):
    first, last = refresh.refreshed_days(AS_OF)
    row = spark.range(1).select(first.alias("f"), last.alias("l")).first()
    assert (row["f"], row["l"]) == (dt.date(2024, 12, 29), dt.date(2024, 12, 30))
    first, last = refresh.refreshed_days("2024-01-31 00:00:00")
    row = spark.range(1).select(first.alias("f"), last.alias("l")).first()
    assert (row["f"], row["l"]) == (dt.date(2024, 1, 28), dt.date(2024, 1, 29))


def test_price_change_percent_and_skips(spark):
    t = dt.datetime(2024, 3, 1)
    obs = spark.createDataFrame(
        [(1, "a", "1", "X", Decimal(450000), t), (2, "a", "1", "X", None, t + dt.timedelta(hours=1)),
         (3, "a", "1", "X", Decimal(465000), t + dt.timedelta(days=2)),
         (3, "a", "1", "X", Decimal(465000), t + dt.timedelta(days=2)),
         (4, "a", "1", "X", Decimal(465000), t + dt.timedelta(days=3)),
         (5, "a", "1", "X", Decimal(460000), t + dt.timedelta(days=1))],
        "seq bigint, source string, source_id string, address string, price decimal(12,2), "
        "scraped_at timestamp")
    rows = trends.price_changes(obs).orderBy("timestamp").collect()
    assert [(float(r["old_price"]), float(r["new_price"])) for r in rows] == [
        (450000.0, 460000.0), (460000.0, 465000.0)]
    assert rows[0]["change_percent"] == 2.22 and rows[1]["change_percent"] == 1.09
    one = obs.filter(F.col("seq").isin(1, 3))
    assert trends.price_changes(one).first()["change_percent"] == 3.33


def test_price_trend_rejects_empty_window(spark):
    df = spark.createDataFrame([], "price decimal(12,2), scraped_at timestamp, city string")
    with pytest.raises(ValueError):
        trends.price_trend(df, AS_OF, days=0)
    rows = trends.price_trend(df, AS_OF, days=3).collect()
    assert len(rows) == 3 and all(r["start_price"] is None for r in rows)


def test_odata_top_and_two_column_view(spark):
    payloads = spark.createDataFrame(
        [("house_prices", "1", '{"value": [{"RegioS": "A", "GemiddeldeVerkoopprijs_1": 1}, '
          '{"RegioS": "B"}, {"GemiddeldeVerkoopprijs_1": 3}]}')],
        "dataset_key string, dataset_id string, body string").withColumn("collected_at", F.current_timestamp())
    assert odata.read_odata(payloads, top=2).count() == 2
    picked = odata.read_odata(payloads, select=["RegioS"]).orderBy("position").collect()
    assert [r["record"] for r in picked] == [{"RegioS": "A"}, {"RegioS": "B"}, {}]
    pairs = sorted(tuple(r) for r in odata.regional_price_pairs(odata.read_odata(payloads)).collect())
    assert pairs == [("A", "1"), ("B", "Unknown"), ("Unknown", "3")]
    assert odata.regional_price_stats(odata.read_odata(payloads), regions=["A"]).count() == 1
