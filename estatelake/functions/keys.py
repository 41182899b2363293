"""Keys, identifiers and ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTING_KEY = ["source", "source_id"]


def listing_id(source="source", source_id="source_id") -> Column:
    """Deterministic id of a listing from its business key, so retries agree."""
    return F.sha2(F.to_json(F.struct(F.col(source).alias("s"), F.col(source_id).alias("i"))), 256)


def order_key(cols) -> Column:
    """A single orderable column from one or several ordering columns."""
    cols = [cols] if isinstance(cols, (str, Column)) else list(cols)
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return cols[0] if len(cols) == 1 else F.struct(*cols)

