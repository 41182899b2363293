"""Fixed schemas of the platform's tables.

The listings store is the canonical record of the portal listings; the length
limits are the column widths of the store.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

LISTINGS_DDL = (
    "id string, source string, source_id string, url string, address string, "
    "postal_code string, city string, province string, latitude decimal(10,8), "
    "longitude decimal(11,8), property_type string, listing_type string, "
    "price decimal(12,2), price_currency string, size_m2 int, plot_size_m2 int, "
    "rooms int, bedrooms int, bathrooms int, build_year int, energy_label string, "
    "has_garden boolean, has_balcony boolean, has_parking boolean, has_elevator boolean, "
    "listed_date timestamp, sold_date timestamp, scraped_at timestamp, "
    "updated_at timestamp, raw_data string"
)

OBSERVATIONS_DDL = (
    "seq bigint, source string, source_id string, url string, address string, "
    "postal_code string, city string, price decimal(12,2), size_m2 int, rooms int, "
    "property_type string, listing_type string, scraped_at timestamp"
)

SEARCH_PAGES_DDL = (
    "crawl_id bigint, city string, page int, url string, html string, fetched_at timestamp"
)

DETAIL_PAGES_DDL = "url string, html string, fetched_at timestamp"

ODATA_PAYLOADS_DDL = (
    "dataset_key string, dataset_id string, body string, collected_at timestamp"
)

DATASET_CATALOG_DDL = (
    "name string, title string, description string, Modified string, url string"
)

VALUATION_REQUESTS_DDL = (
    "request_id bigint, requested_at timestamp, address string, postal_code string, "
    "city string, size_m2 int, rooms int, bedrooms int, bathrooms int, build_year int, "
    "property_type string, has_garden boolean, has_balcony boolean, has_parking boolean"
)

FEED_LISTINGS_DDL = (
    "source string, source_id string, address string, postal_code string, city string, "
    "price double, size_m2 int, rooms int, property_type string, build_year int, "
    "has_garden boolean, has_parking boolean, latitude double, longitude double, "
    "scraped_at timestamp"
)

CITY_CENTERS_DDL = "city string, province string, latitude double, longitude double"

TABLE_DDL = {
    "listings": LISTINGS_DDL,
    "observations": OBSERVATIONS_DDL,
    "search_pages": SEARCH_PAGES_DDL,
    "detail_pages": DETAIL_PAGES_DDL,
    "odata_payloads": ODATA_PAYLOADS_DDL,
    "dataset_catalog": DATASET_CATALOG_DDL,
    "valuation_requests": VALUATION_REQUESTS_DDL,
    "feed_listings": FEED_LISTINGS_DDL,
    "city_centers": CITY_CENTERS_DDL,
}


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def struct(ddl: str) -> T.StructType:
    """A StructType from a flat column list such as ``"id string, price decimal(12,2)"``.

    Works without a running session, so schemas can be module constants.
    """
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, typ = part.strip().split(None, 1)
        typ = typ.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", typ)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


LISTINGS_SCHEMA = struct(LISTINGS_DDL)
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# Column widths of the listings store, in characters.
LISTING_LENGTH_LIMITS = {
    "source": 50,
    "source_id": 255,
    "postal_code": 10,
    "city": 100,
    "province": 100,
    "property_type": 50,
    "listing_type": 20,
    "price_currency": 3,
    "energy_label": 10,
}

# Columns of the listings store that may never be NULL.
LISTING_NOT_NULL = ["id", "source", "source_id", "address", "city", "scraped_at"]

# Staged listing record: the columns kept by staging, in order.
STAGED_COLUMNS = [
    "listing_id", "source", "source_id", "address", "postal_code", "city", "province",
    "latitude", "longitude", "property_type", "listing_type", "price", "size_m2", "rooms",
    "bedrooms", "bathrooms", "build_year", "energy_label", "has_garden", "has_parking",
    "scraped_at", "price_per_m2", "property_age", "price_category", "size_category",
]

# The common fifteen-field listing record that partner feeds are conformed to.
FEED_RECORD_DDL = FEED_LISTINGS_DDL
FEED_RECORD_SCHEMA = struct(FEED_RECORD_DDL)
