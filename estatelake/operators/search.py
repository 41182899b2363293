"""Search and listing lookups.

Arguments of 0 or '' are ignored, as in the search form.  Ordering is newest
first with the id as tie-breaker, so pages are stable; Catalyst turns the
ordered limit into a top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCH_COLUMNS = ["id", "address", "postal_code", "city", "price", "size_m2", "rooms",
                  "property_type", "listed_date", "scraped_at"]


def _given(v) -> bool:
    return v is not None and v != 0 and v != ""


def city_matches(city: str):
    """Case-insensitive substring match; % and _ in the argument stay wildcards."""
    return F.col("city").ilike(f"%{city}%")


def search_listings(df: DataFrame, city=None, min_price=None, max_price=None, min_size=None,
                    max_size=None, property_type=None, limit=100, offset=0) -> DataFrame:
    """Property search: positive price and size, optional filters, newest first, one page."""
    cond = (F.col("price") > 0) & (F.col("size_m2") > 0)
    if _given(city):
        cond = cond & city_matches(city)
    if _given(min_price):
        cond = cond & (F.col("price") >= min_price)
    if _given(max_price):
        cond = cond & (F.col("price") <= max_price)
    if _given(min_size):
        cond = cond & (F.col("size_m2") >= min_size)
    if _given(max_size):
        cond = cond & (F.col("size_m2") <= max_size)
    if _given(property_type):
        cond = cond & (F.col("property_type") == property_type)
    ordered = df.filter(cond).select(*SEARCH_COLUMNS).orderBy(F.desc("scraped_at"), F.asc("id"))
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def search_listings_reduced(df: DataFrame, city=None, min_price=None, max_price=None,
                            limit=20) -> DataFrame:
    """Reduced search: positive price, optional city substring and price range."""
    cond = F.col("price") > 0
    if _given(city):
        cond = cond & city_matches(city)
    if _given(min_price):
        cond = cond & (F.col("price") >= min_price)
    if _given(max_price):
        cond = cond & (F.col("price") <= max_price)
    return (df.filter(cond).select(*SEARCH_COLUMNS)
            .orderBy(F.desc("scraped_at"), F.asc("id")).limit(limit))


def latest_listings(df: DataFrame, n: int = 10,
                    columns=("id", "source", "source_id", "address", "city", "price",
                             "scraped_at")) -> DataFrame:
    """The ``n`` most recently scraped listings, unfiltered, ties by id."""
    return df.select(*columns).orderBy(F.desc("scraped_at"), F.asc("id")).limit(n)
