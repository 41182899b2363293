"""Spark jobs against plain-Python brute-force versions of the same rules, on the sample tables."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from estatelake.functions import html as H
from estatelake.operators import comparables
from estatelake.plans import extraction_jobs, store_jobs, stream_jobs

AS_OF = dt.datetime(2025, 1, 1)


def rows_of(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagination_by_brute_force(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    crawls = collections.defaultdict(list)
    for r in rows_of(root, "search_pages"):
        if r["page"] <= 5:
            crawls[r["crawl_id"]].append(r)
    want = set()
    for cid, pages in crawls.items():
        counts = {p["page"]: (None if p["html"] is None else len(H.search_cards(p["html"]))) for p in pages}
        stops = [pg for pg, n in counts.items() if n == 0]
        stop = min(stops) if stops else None
        for p in pages:
            if p["html"] is not None and (stop is None or p["page"] < stop):
                want.add((cid, p["city"], p["page"], counts[p["page"]]))
    got = {tuple(r) for r in extraction_jobs.cut_pagination_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_by_brute_force(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    store = {(r["source"], r["source_id"]): dict(r) for r in rows_of(root, "listings")}
    columns = list(next(iter(store.values())))
    for r in sorted(rows_of(root, "observations"), key=lambda r: r["seq"]):
        key = (r["source"], r["source_id"])
        if key not in store:
            new = {c: None for c in columns}
            new.update({c: r[c] for c in ["source", "source_id", "url", "address", "postal_code", "city",
                                          "size_m2", "rooms", "property_type", "listing_type"]})
            new["price_currency"] = "EUR"
            store[key] = new
        store[key].update(price=r["price"], scraped_at=r["scraped_at"], updated_at=AS_OF)
    got = {(r["source"], r["source_id"]): r.asDict() for r in store_jobs.upsert_listings_job(spark, root).collect()}
    assert set(got) == set(store)
    for key, want in store.items():
        for col in ("url", "address", "city", "postal_code", "price", "size_m2", "property_type",
                    "price_currency", "build_year"):
            assert got[key][col] == want[col], (key, col)
        assert got[key]["scraped_at"] == naive(want["scraped_at"])
        assert got[key]["updated_at"] == naive(want["updated_at"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_changes_by_brute_force(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    per_key = collections.defaultdict(set)
    for r in rows_of(root, "observations"):
        if r["price"] is not None and r["price"] != 0:
            per_key[(r["source"], r["source_id"])].add(
                (r["scraped_at"], r["seq"], r["price"], r["address"]))
    want = collections.Counter()
    for (source, sid), rows in per_key.items():
        prev = None
        for ts, seq, price, address in sorted(rows, key=lambda x: (x[0], x[1])):
            if prev is not None and price != prev:
                want[(sid, source, address, prev, price, naive(ts))] += 1
            prev = price
    got = collections.Counter(
        (r["property_id"], r["source"], r["address"], r["old_price"], r["new_price"], r["timestamp"])
        for r in stream_jobs.price_changes_job(spark, root).collect())
    assert got == want
    assert all(isinstance(k[3], Decimal) for k in got)


def test_comparables_match_brute_force_without_pairing_an_area(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    homes = [(f"{rng.choice(['1012', '3511'])} AB", rng.choice(["House", "apartment", None]), rng.choice([20, 21, 22, 40, 41, 90]),
              start + dt.timedelta(days=rng.randrange(4))) for _ in range(300)]
    listings = spark.createDataFrame(
        [(f"l{k:03}", f"Street {k}", p, t, "sale", Decimal(1000 * k + 1000), m, at) for k, (p, t, m, at) in enumerate(homes[:250])],
        "id string, address string, postal_code string, property_type string, listing_type string, price decimal(12,2), "
        "size_m2 int, scraped_at timestamp")
    wanted = [(k, p, t, m + k % 35) for k, (p, t, m, _) in enumerate(homes[200:])]
    requests = spark.createDataFrame(wanted, "request_id long, postal_code string, property_type string, size_m2 int")
    for n in (5, 2):
        expected = []
        for request, postal_code, kind, m2 in wanted:
            alike = [(abs(m - m2), -at.timestamp(), f"l{k:03}") for k, (p, t, m, at) in enumerate(homes[:250])
                     if p == postal_code and t and t.lower() == (kind or "apartment").lower()]
            expected += [(request, rank, offer[2]) for rank, offer in enumerate(sorted(alike)[:n], start=1)]
        got = comparables.comparable_listings(requests, listings, n)
        assert sorted(tuple(r) for r in got.select("request_id", "rank", "listing_id").collect()) == expected
        joins = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "Join [" in line]
        assert joins and all("_m2" in line for line in joins)
