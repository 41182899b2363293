"""Comparable listings of a home: the ones closest in size, in its neighbourhood and of its type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _alike(property_type: Column) -> list[Column]:
    """What a request and its comparables have in common."""
    return [F.substring("postal_code", 1, 4).alias("area"), F.lower(property_type).alias("kind")]


def _by_likeness(offer: Column, wanted_m2: Column) -> Column:
    """An offer whose first fields sort it by difference in size, latest ``scraped_at``, then id."""
    return F.struct(F.abs(offer["size_m2"] - wanted_m2).alias("gap"),
                    F.coalesce(-F.unix_micros(offer["scraped_at"]), F.lit(2**63 - 1)).alias("age"),
                    *[offer[c].alias(c) for c in ("id", "address", "price", "size_m2")])


def comparable_listings(requests: DataFrame, listings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sale listings most like each requested home, and the price they suggest.

    Listings compare when the first four characters of the postal code and the
    type (ignoring case; a request without one is an apartment) are equal.  They
    are ranked by difference in size, then latest ``scraped_at``, then id.

    Only the ``n`` best listings of each area, type and whole square metre can
    be among the comparables, and of those only the ones of the ``n`` nearest
    sizes on either side.  Listings are therefore kept as one short list per
    size, and a home takes the lists next to its own size instead of meeting all
    listings of its area; requests for equal homes are ranked once.
    """
    place, home = ["area", "kind", "size_m2"], ["area", "kind", "wanted_m2"]
    best = Window.partitionBy(*place).orderBy(F.desc("scraped_at"), "id")
    # Dealt out before they are sorted, so that no task sorts a whole input file.
    offers = (listings.filter("listing_type = 'sale' AND price > 0 AND size_m2 > 0")
              .select(*_alike(F.col("property_type")), "id", "address", "price", "size_m2", "scraped_at")
              .dropna(subset=["area", "kind"]).repartition(*place)
              .withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= n)
              .groupBy(*place).agg(F.collect_list(F.struct("size_m2", "scraped_at", "id", "address", "price")).alias("offers")))
    wanted = requests.filter("size_m2 > 0").select(
        "request_id", *_alike(F.coalesce("property_type", F.lit("apartment"))), F.col("size_m2").alias("wanted_m2"))
    homes = wanted.dropna(subset=["area", "kind"]).select(
        "area", "kind", F.col("wanted_m2").alias("size_m2"), "wanted_m2").distinct()
    by_size = Window.partitionBy("area", "kind").orderBy("size_m2")
    nearby = [F.expr(f"{side}(offers, {k}) IGNORE NULLS").over(by_size) for side in ("lag", "lead") for k in range(1, n + 1)]
    ranked = (offers.join(homes, place, "full").withColumn("near", F.array("offers", *nearby))
              .filter("wanted_m2 IS NOT NULL")
              .select(*home, F.posexplode(F.slice(F.sort_array(F.transform(
                  F.flatten(F.array_compact("near")), lambda o: _by_likeness(o, F.col("wanted_m2")))), 1, n)))
              .select(*home, (F.col("pos") + 1).alias("rank"), "col.*")
              .withColumn("price_per_m2", F.col("price").cast("double") / F.col("size_m2")))
    suggested = F.col("wanted_m2") * F.median("price_per_m2").over(Window.partitionBy(*home))
    return wanted.join(ranked.withColumn("suggested_price", suggested), home).select(
        "request_id", "rank", F.col("id").alias("listing_id"), "address", "price", "size_m2", "price_per_m2",
        "suggested_price")
