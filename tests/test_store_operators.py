"""Upserts, inserts and load statistics on small hand-made batches."""

import datetime as dt
from decimal import Decimal


from estatelake.operators import upsert
from estatelake.schemas import LISTINGS_SCHEMA, OBSERVATIONS_DDL, struct

AS_OF = "2025-01-01 00:00:00"
T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def listing(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in LISTINGS_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in LISTINGS_SCHEMA.fields))
    return spark.createDataFrame(full, LISTINGS_SCHEMA)


def batch(spark, rows):
    cols = [f.name for f in struct(OBSERVATIONS_DDL).fields]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, struct(OBSERVATIONS_DDL))


def store_row(**kw):
    row = dict(id="id-1", source="portal_a", source_id="1", url="/1/", address="Damrak 1",
               city="Amsterdam", price=Decimal("450000.00"), scraped_at=T0, updated_at=T0,
               build_year=1990, price_currency="EUR")
    row.update(kw)
    return row


def obs(seq, **kw):
    row = dict(seq=seq, source="portal_a", source_id="1", url="/1/", address="Damrak 1",
               city="Amsterdam", price=Decimal("460000.00"), size_m2=85, rooms=3,
               property_type="apartment", listing_type="sale",
               scraped_at=T0 + dt.timedelta(days=seq))
    row.update(kw)
    return row


def by_key(df):
    return {(r["source"], r["source_id"]): r for r in df.collect()}


def test_new_key_takes_first_attributes_and_last_price(spark):
    cur = listing(spark, [store_row()])
    b = batch(spark, [obs(1, source_id="2", address="A", price=Decimal("300000")),
                      obs(2, source_id="2", address="B", price=Decimal("310000"))])
    out = by_key(upsert.upsert_listings(cur, b, AS_OF))
    new = out[("portal_a", "2")]
    assert new["address"] == "A" and new["price"] == Decimal("310000.00")
    assert new["price_currency"] == "EUR" and new["updated_at"] == dt.datetime(2025, 1, 1)
    assert new["id"] and new["build_year"] is None


def test_known_key_changes_only_price_and_times(spark):
    cur = listing(spark, [store_row()])
    b = batch(spark, [obs(5, address="Other", price=None, scraped_at=T0 - dt.timedelta(days=3))])
    row = by_key(upsert.upsert_listings(cur, b, AS_OF))[("portal_a", "1")]
    assert row["address"] == "Damrak 1" and row["build_year"] == 1990
    assert row["price"] is None
    assert row["scraped_at"] == T0 - dt.timedelta(days=3)
    assert row["updated_at"] == dt.datetime(2025, 1, 1)


def test_untouched_keys_and_basic_variant(spark):
    cur = listing(spark, [store_row(), store_row(id="id-9", source_id="9")])
    b = batch(spark, [obs(1), obs(2, source_id="3", property_type="house")])
    out = by_key(upsert.upsert_listings_basic(cur, b, AS_OF))
    assert out[("portal_a", "9")]["updated_at"] == T0
    assert out[("portal_a", "1")]["updated_at"] == T0
    new = out[("portal_a", "3")]
    assert new["property_type"] is None and new["updated_at"] is None
    assert new["listed_date"] == new["scraped_at"]


def test_upsert_twice_equals_once(spark):
    cur = listing(spark, [store_row()])
    b = batch(spark, [obs(1), obs(2, source_id="2"), obs(2, source_id="2"), obs(3, price=None)])
    once = upsert.upsert_listings(cur, b, AS_OF)
    twice = upsert.upsert_listings(once, b, AS_OF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_key_comparison_is_exact(spark):
    cur = listing(spark, [store_row()])
    b = batch(spark, [obs(1, source="portal_b"), obs(2, source_id="1 ")])
    assert upsert.upsert_listings(cur, b, AS_OF).count() == 3


def test_insert_missing_is_idempotent(spark):
    cur = listing(spark, [store_row()])
    feed = spark.createDataFrame(
        [("portal_a", "1", "X", 1.0, 0), ("portal_a", "2", "First", 250000.0, 1),
         ("portal_a", "2", "Second", 1.0, 2)],
        "source string, source_id string, address string, price double, _file_order int")
    once = upsert.insert_missing(cur, feed)
    rows = by_key(once)
    assert rows[("portal_a", "1")]["address"] == "Damrak 1"
    assert rows[("portal_a", "2")]["address"] == "First"
    assert rows[("portal_a", "2")]["price"] == Decimal("250000.00")
    assert upsert.insert_missing(once, feed).count() == once.count() == 2


def test_load_stats_counts_every_row(spark):
    cur = listing(spark, [store_row()])
    b = batch(spark, [obs(1), obs(2, source_id="2"), obs(3, source_id="2", city="Utrecht"),
                      obs(3, source_id="2", city="Utrecht"), obs(4, source_id="3", city="x" * 101)])
    rows = {r["city"]: r for r in upsert.load_stats(cur, b).collect()}
    assert (rows["Amsterdam"]["inserted"], rows["Amsterdam"]["updated"]) == (1, 1)
    assert (rows["Utrecht"]["inserted"], rows["Utrecht"]["updated"]) == (0, 2)
    total = rows[None]
    assert total["inserted"] + total["updated"] + total["failed"] == 5
    assert total["failed"] == 1


def test_current_state(spark):
    b = batch(spark, [obs(1, address="A"), obs(2, address="B", price=Decimal("1")), obs(2, address="B",
                                                                                     price=Decimal("1"))])
    row = upsert.current_state(b).first()
    assert row["address"] == "A" and row["price"] == Decimal("1.00") and row["observations"] == 2
    assert row["first_seen"] == T0 + dt.timedelta(days=1)


def test_hot_key_is_collapsed_before_the_join(spark):
    cur = listing(spark, [store_row()])
    b = batch(spark, [obs(i) for i in range(1, 400)])
    plan = upsert.upsert_listings(cur, b, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan or "partial_max_by" in plan
    assert by_key(upsert.upsert_listings(cur, b, AS_OF))[("portal_a", "1")]["price"] == Decimal("460000.00")
