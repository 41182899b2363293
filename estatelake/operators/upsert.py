"""Keeping the listings store current.

A scrape batch is applied to the store by its business key
``(source, source_id)``.  Batch rows apply in arrival order: the first row of a
new key gives its attributes, the last row gives price and scrape time, and a
known key changes only price, scrape time and update time.

The batch is collapsed per key with ``min_by`` / ``max_by`` before it meets the
store.  Both are partial aggregates, so a key that holds a large share of the
batch (a promoted listing) is folded map-side and never lands whole in one
task; the join then sees at most one batch row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.keys import LISTING_KEY, listing_id, order_key
from estatelake.schemas import LISTING_COLUMNS, LISTINGS_SCHEMA, LISTING_LENGTH_LIMITS

# Attributes a new listing takes from its first batch row.
NEW_KEY_ATTRIBUTES = ["url", "address", "postal_code", "city", "size_m2", "rooms",
                      "property_type", "listing_type"]

# Attributes the older loader writes for a new listing.
BASIC_NEW_KEY_ATTRIBUTES = ["url", "address", "postal_code", "city", "size_m2", "rooms"]


def _typed(name: str, value: Column) -> Column:
    return value.cast(LISTINGS_SCHEMA[name].dataType).alias(name)


def collapse_batch(batch: DataFrame, attributes: list[str], order_by="seq") -> DataFrame:
    """One row per key: first-row attributes and last-row price and scrape time."""
    order = order_key(order_by)
    return batch.groupBy(*LISTING_KEY).agg(
        F.min_by(F.struct(*attributes), order).alias("first"),
        F.max_by(F.struct("price", "scraped_at"), order).alias("last"),
    )


def _apply(current: DataFrame, batch: DataFrame, as_of, order_by, basic: bool) -> DataFrame:
    attributes = BASIC_NEW_KEY_ATTRIBUTES if basic else NEW_KEY_ATTRIBUTES
    collapsed = collapse_batch(batch, attributes, order_by).withColumn("_in_batch", F.lit(True))
    cur = current.select(*LISTING_COLUMNS).withColumn("_in_store", F.lit(True))
    joined = cur.join(collapsed, LISTING_KEY, "full_outer")
    as_of_ts = F.lit(as_of).cast("timestamp")
    known = F.col("_in_store").isNotNull()
    matched = F.col("_in_batch").isNotNull()

    out = []
    for name in LISTING_COLUMNS:
        if name in LISTING_KEY:
            out.append(F.col(name))
            continue
        if name in ("price", "scraped_at"):
            new_value = F.col(f"last.{name}")
            value = F.when(known & matched, new_value).when(known, F.col(name)).otherwise(new_value)
        elif name == "updated_at":
            new_value = F.lit(None) if basic else as_of_ts
            keep = F.col(name) if basic else F.when(matched, as_of_ts).otherwise(F.col(name))
            value = F.when(known, keep).otherwise(new_value)
        elif name == "id":
            value = F.when(known, F.col("id")).otherwise(listing_id())
        elif name == "price_currency":
            value = F.when(known, F.col(name)).otherwise(F.lit("EUR"))
        elif name == "listed_date" and basic:
            value = F.when(known, F.col(name)).otherwise(F.col("last.scraped_at"))
        elif name in attributes:
            value = F.when(known, F.col(name)).otherwise(F.col(f"first.{name}"))
        else:
            value = F.when(known, F.col(name))
        out.append(_typed(name, value))
    return joined.select(*out)


def upsert_listings(current: DataFrame, batch: DataFrame, as_of, order_by="seq") -> DataFrame:
    """Apply a scrape batch to the store.

    New keys are inserted with their first row's attributes and their last
    row's price and scrape time; known keys change only ``price`` and
    ``scraped_at`` (from their last batch row, even a NULL price or an older
    time) and get ``updated_at = as_of``.  Keys only in the store are unchanged.
    Applying the same batch twice with one ``as_of`` equals applying it once.
    """
    return _apply(current, batch, as_of, order_by, basic=False)


def upsert_listings_basic(current: DataFrame, batch: DataFrame, as_of, order_by="seq") -> DataFrame:
    """The older loader's upsert.

    Known keys change only price and scrape time and keep ``updated_at``; new
    keys get ten fields, ``listed_date`` equal to their scrape time and NULL
    type, listing type and update time.
    """
    return _apply(current, batch, as_of, order_by, basic=True)


def insert_missing(current: DataFrame, batch: DataFrame, order_by="_file_order") -> DataFrame:
    """Idempotent load: add the first batch row of every key the store lacks.

    Existing keys stay untouched.  Batch columns map onto the store by name and
    are cast to the store's types; columns the batch lacks are NULL and
    ``price_currency`` is 'EUR'.
    """
    batch_cols = [c for c in batch.columns if c in LISTING_COLUMNS and c not in LISTING_KEY]
    firsts = batch.groupBy(*LISTING_KEY).agg(
        F.min_by(F.struct(*batch_cols), order_key(order_by)).alias("row"))
    missing = firsts.join(current.select(*LISTING_KEY), LISTING_KEY, "left_anti")
    cols = []
    for name in LISTING_COLUMNS:
        if name in LISTING_KEY:
            cols.append(F.col(name))
        elif name == "id":
            cols.append(listing_id().alias("id"))
        elif name == "price_currency":
            cols.append(F.lit("EUR").alias(name))
        elif name in batch_cols:
            cols.append(F.col(f"row.{name}").try_cast(LISTINGS_SCHEMA[name].dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(LISTINGS_SCHEMA[name].dataType).alias(name))
    return current.select(*LISTING_COLUMNS).unionByName(missing.select(*cols))


def current_state(observations: DataFrame) -> DataFrame:
    """Current state of every observed listing, derived from its observation history.

    Attributes come from the first observation (lowest ``seq``), price and scrape
    time from the last; ``first_seen`` is the earliest scrape time and
    ``observations`` the number of distinct arrivals.
    """
    return observations.groupBy(*LISTING_KEY).agg(
        F.min_by(F.struct("address", "city", "postal_code"), "seq").alias("first"),
        F.max_by(F.struct("price", "scraped_at"), "seq").alias("last"),
        F.min("scraped_at").alias("first_seen"),
        F.count_distinct("seq").alias("observations"),
    ).select(
        *LISTING_KEY, "first.address", "first.city", "first.postal_code",
        "last.price", "last.scraped_at", "first_seen", "observations",
    )


# Store widths checked by the loader; a longer value fails the row.
LOAD_LENGTH_LIMITS = {k: LISTING_LENGTH_LIMITS[k] for k in
                      ["source", "source_id", "postal_code", "city", "property_type",
                       "listing_type"]}


def load_failure(required=("source_id", "address", "city"), limits=None) -> Column:
    """True for a batch row the store would refuse: a required field NULL or a value too long."""
    limits = LOAD_LENGTH_LIMITS if limits is None else limits
    cond = F.lit(False)
    for name in required:
        cond = cond | F.col(name).isNull()
    for name, width in limits.items():
        cond = cond | F.coalesce(F.length(name) > width, F.lit(False))
    return cond


def load_stats(current: DataFrame, batch: DataFrame, order_by="seq") -> DataFrame:
    """Rows inserted, updated and failed per batch city, plus a total row (city NULL).

    A failed row does not stop the batch.  Every non-failed row counts: the
    first row of a key absent from the store is an insert, every other row
    (replays included) an update, so inserted + updated + failed = rows.
    """
    rows = batch.withColumn("_failed", load_failure())
    ok = rows.filter(~F.col("_failed"))
    firsts = ok.groupBy(*LISTING_KEY).agg(F.min_by("city", order_key(order_by)).alias("city"))
    inserted = firsts.join(current.select(*LISTING_KEY), LISTING_KEY, "left_anti").select(
        "city", F.lit(0).alias("_ok"), F.lit(0).alias("_fail"), F.lit(1).alias("_ins"))
    per_row = rows.select(
        "city",
        F.when(F.col("_failed"), 0).otherwise(1).alias("_ok"),
        F.when(F.col("_failed"), 1).otherwise(0).alias("_fail"),
        F.lit(0).alias("_ins"))
    both = per_row.unionByName(inserted)
    return both.rollup("city").agg(
        F.sum("_ins").cast("bigint").alias("inserted"),
        (F.sum("_ok") - F.sum("_ins")).cast("bigint").alias("updated"),
        F.sum("_fail").cast("bigint").alias("failed"),
    )
