"""Valuation with a stored model, property matching and the staging backfill, on sample tables and made-up rows."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatelake.operators import backfill, backtest, matching


def test_spelling_and_repeated_rows_do_not_change_properties(spark):
    columns = "source string, source_id string, postal_code string, address string, price double, scraped_at timestamp"
    seen = datetime.datetime(2024, 5, 1)
    listings = spark.createDataFrame([
        ("a", "1", "1234 ab", " Kade\u00a0 1 , Stad", 100.0, None, "sale"), ("a", "2", "1234AB", "kade 1", 5.0, seen, "rent"),
        ("a", "3", "1234AB", "Unknown", 5.0, seen, "sale"), ("a", "4", None, "kade 1", 5.0, seen, "sale"),
        ("a", "5", "1234AB", " ,x", 5.0, seen, "sale"), ("a", "6", "9999ZZ", "één 2", 0.0, None, "sale")],
        columns + ", listing_type string")
    feed = spark.createDataFrame([("b", "1", "12 34\tAB", "KADE 1", 300.0, None)] * 2, columns)
    expected = {("1234AB", "kade 1", 3, ("a", "b"), 100.0, 300.0, seen), ("9999ZZ", "één 2", 1, ("a",), None, None, None)}
    for sources in ([listings, feed], [feed.union(feed), listings.union(listings).orderBy(F.desc("source_id"))]):
        offers = matching.cleaned_offers(sources)
        got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in matching.master_records(offers).collect()}
        assert got == expected
        assert offers.filter("not matchable").select("source_id").distinct().count() == 3


def brute_backfill(rows):
    store, staged = {}, {}
    months = sorted({r["scraped_at"].strftime("%Y-%m-01") for r in rows})
    for month in months:
        touched = set()
        own = {r["seq"]: r for r in rows if r["scraped_at"].strftime("%Y-%m-01") == month}
        for _, r in sorted(own.items()):
            key = (r["source"], r["source_id"])
            home = store.setdefault(key, {c: r[c] for c in backfill.FIRST_SEEN})
            home |= {"price": r["price"], "scraped_at": r["scraped_at"]}
            touched.add(key)
        for key in touched:
            home = store[key]
            if (home["price"] or 0) > 0 and (home["size_m2"] or 0) > 0:
                staged[key] = (*home.values(), month)
    return staged


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_resumes_and_matches_brute_force(spark, data_root, tmp_path, scale):
    observations = spark.read.parquet(f"{data_root}/{scale}/observations.parquet")
    root, stop = str(tmp_path / "state"), datetime.date(2023, 7, 1)
    backfill.backfill_staging(observations, root, until=stop)
    # A run that died while writing leaves a folder without Spark's success marker.
    (tmp_path / "state" / "v00000099").mkdir()
    got = backfill.backfill_staging(observations, root)
    expected = brute_backfill(observations.collect())
    rows = {(r["source"], r["source_id"]): r for r in got.collect()}
    assert {k: (*(r[c] for c in [*backfill.FIRST_SEEN, *backfill.LATEST]), str(r["staged_month"]))
            for k, r in rows.items()} == expected
    for r in rows.values():
        assert abs(r["price_per_m2"] - r["price"] / r["size_m2"]) <= Decimal("0.005")
    again = backfill.backfill_staging(observations, root)
    assert again.exceptAll(got).isEmpty() and got.exceptAll(again).isEmpty()
    # Repeating the last month changes nothing.
    state = backfill.current_state(spark, root)
    month = state.first()["month"]
    batch = observations.filter(F.date_trunc("month", "scraped_at") == F.lit(month).cast("timestamp"))
    repeated = backfill.advance(state, batch, month)
    assert repeated.exceptAll(state).isEmpty() and repeated.count() == state.count()
