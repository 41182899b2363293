"""One master record per property, matched across portals and partner feeds by its cleaned address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of any kind, non-breaking blanks included.
BLANKS = r"[\s\p{Z}]+"

UNKNOWN_ADDRESS = "unknown"


def clean_postal_code(c: Column) -> Column:
    """Without white space, in upper case."""
    return F.upper(F.regexp_replace(c, BLANKS, ""))


def clean_address(c: Column) -> Column:
    """The part before the first comma with single blanks, in lower case."""
    return F.lower(F.trim(F.regexp_replace(F.substring_index(c, ",", 1), BLANKS, " ")))


def cleaned_offers(sources: list[DataFrame]) -> DataFrame:
    """Offers of all sources with cleaned postal code and address, and whether they can be matched.

    A source without ``listing_type`` offers homes for sale.
    """
    def conformed(df: DataFrame) -> DataFrame:
        kind = F.col("listing_type") if "listing_type" in df.columns else F.lit(None).cast("string")
        return df.select("source", "source_id", clean_postal_code(F.col("postal_code")).alias("postal_code"),
                         clean_address(F.col("address")).alias("address"), F.col("price").cast("double").alias("price"),
                         "scraped_at", kind.alias("listing_type"))

    rows = reduce(DataFrame.unionByName, map(conformed, sources))
    known = (F.col("postal_code") != "") & ~F.col("address").isin("", UNKNOWN_ADDRESS)
    return rows.withColumn("matchable", F.coalesce(known, F.lit(False)))


def master_records(offers: DataFrame) -> DataFrame:
    """One row per property: its offers, sources, sale price range and when it was last seen."""
    sale_price = F.when((F.col("price") > 0) & ~F.col("listing_type").eqNullSafe("rent"), F.col("price"))
    # Offers are folded first: one that was scraped very often reaches the second step as one row.
    each = offers.filter("matchable").groupBy("postal_code", "address", "source", "source_id").agg(
        F.min(sale_price).alias("lowest"), F.max(sale_price).alias("highest"), F.max("scraped_at").alias("seen"))
    return each.groupBy("postal_code", "address").agg(
        F.count("*").alias("offers"), F.sort_array(F.collect_set("source")).alias("sources"),
        F.min("lowest").alias("lowest_price"), F.max("highest").alias("highest_price"), F.max("seen").alias("last_seen"))
