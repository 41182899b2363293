"""Extraction of listings from landed web pages.

Search pages are split into cards by ``mapInPandas`` around the element-tree
helper: one page in, many card rows out, one task per partition of pages.
Only the columns the parser needs cross into Python; the typed fields of a
card (price, size, rooms, type, postal code) are then parsed by JVM-side
column expressions.  Map positions on detail pages are plain attribute text
and are read without Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions import html as H
from estatelake.session import ship_package, work_dir
from estatelake.functions.text import (parse_price, parse_rooms, parse_size, postal_code_from_address,
                                       property_type_from_text)

_CARD_SCHEMA = ("crawl_id bigint, page int, city string, fetched_at timestamp, position int, "
                "source_id string, url string, address string, price_texts array<string>, "
                "card_text string, raw_html string")

_BASIC_FIELDS = ("position int, source_id string, url string, address string, location string, "
                 "price_text string, size_text string, rooms_text string, card_text string")
_BASIC_SCHEMA = f"crawl_id bigint, page int, city string, fetched_at timestamp, {_BASIC_FIELDS}"
_BOTH_SCHEMA = ("crawl_id bigint, page int, city string, fetched_at timestamp, counted int, "
                f"basic array<struct<{_BASIC_FIELDS.replace(' ', ': ').replace(',: ', ', ')}>>")


_OF_PAGE = ["crawl_id", "page", "city", "fetched_at"]

# Rows that a Python worker holds before it hands them on.  The cards of all pages
# of a batch can need many times the memory of the pages.
HELD_ROWS = 500

# Pages whose markup a Python worker holds as text at a time.
DECODED_PAGES = 20


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages in small frames, their markup turned from UTF-8 into text.

    One sign outside Latin-1, such as a euro sign, doubles the memory of a page's
    text, and an emoji makes it four times as large.
    """
    for pdf in batches:
        for start in range(0, len(pdf), DECODED_PAGES):
            few = pdf.iloc[start:start + DECODED_PAGES].copy()
            few["html"] = few["html"].str.decode("utf-8")
            yield few
        # Spark refers to a batch until it has read the next one.
        pdf.loc[:, "html"] = None


def _split_pages(pages: DataFrame, split: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 schema: str) -> DataFrame:
    """The rows that ``split`` makes of all fetched pages in Python workers."""
    ship_package(pages.sparkSession)
    fetched = pages.filter(F.col("html").isNotNull()).select(
        "crawl_id", "page", "city", F.col("html").cast("binary").alias("html"), "fetched_at")
    return fetched.mapInPandas(lambda batches: split(_decoded(batches)), schema)


def _frames(rows: Iterator, columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of at most ``HELD_ROWS``, each made only when the one before is handed on."""
    while held := list(islice(rows, HELD_ROWS)):
        yield pd.DataFrame(held, columns=columns)


def _cards(batches: Iterator[pd.DataFrame], cards_of: Callable[[str], list[dict]]) -> Iterator[dict]:
    """Cards of all fetched pages with the columns of their page."""
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            if row.html is None:
                continue
            for card in cards_of(row.html):
                card.update(crawl_id=row.crawl_id, page=row.page, city=row.city,
                            fetched_at=row.fetched_at)
                yield card


def _cards_of_pages(batches):
    return _frames(_cards(batches, H.search_cards), _OF_PAGE + H.CARD_FIELDS)


def _basic_cards_of_pages(batches):
    return _frames(_cards(batches, H.basic_cards), _OF_PAGE + H.BASIC_CARD_FIELDS)


def _both_layouts_of_pages(batches):
    """Per page, from one parse: how many cards ``extract_cards`` finds, and the cards of the older layout."""
    def parsed():
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                root = H.parse_html(row.html)
                yield (row.crawl_id, row.page, row.city, row.fetched_at, len(H.search_cards(row.html, root)),
                       H.basic_cards(row.html, root))
    return _frames(parsed(), _OF_PAGE + ["counted", "basic"])


def first_nonzero_price(texts: Column) -> Column:
    """The first candidate text whose parsed price is non-zero, as decimal(12,2)."""
    prices = F.transform(texts, lambda t: parse_price(t))
    return F.get(F.filter(prices, lambda p: p.isNotNull() & (p != 0)), 0)


def extract_cards(pages: DataFrame) -> DataFrame:
    """Listing cards of search pages: id, link, address, price, text and a markup sample.

    A failed fetch (NULL html) gives no rows; a card without an id is skipped,
    not the page.
    """
    cards = _split_pages(pages, _cards_of_pages, _CARD_SCHEMA)
    return cards.select(
        "crawl_id", "page", "position", "city", "source_id", "url", "address",
        first_nonzero_price(F.col("price_texts")).alias("price"),
        "card_text", "raw_html", "fetched_at")


def parse_cards(cards: DataFrame) -> DataFrame:
    """Typed size, rooms, type and postal code of extracted cards; listing type 'sale'."""
    return cards.select(
        "crawl_id", "page", "position",
        parse_size("card_text").alias("size_m2"),
        parse_rooms("card_text").alias("rooms"),
        property_type_from_text("card_text", "address").alias("property_type"),
        postal_code_from_address("address").alias("postal_code"),
        F.lit("sale").alias("listing_type"))


def parsed_cards(pages: DataFrame) -> DataFrame:
    """Cards with their parsed fields in one frame (extraction then parsing)."""
    cards = extract_cards(pages)
    return cards.select(
        "*",
        parse_size("card_text").alias("size_m2"),
        parse_rooms("card_text").alias("rooms"),
        property_type_from_text("card_text", "address").alias("property_type"),
        postal_code_from_address("address").alias("postal_code"),
        F.lit("sale").alias("listing_type"))


def extract_cards_basic(pages: DataFrame) -> DataFrame:
    """Cards of the older layout, with size and rooms from titled elements.

    The page's fetch time is both the listing date and the scrape time.
    """
    return _typed_basic_cards(_split_pages(pages, _basic_cards_of_pages, _BASIC_SCHEMA))


def _typed_basic_cards(cards: DataFrame) -> DataFrame:
    return cards.select(
        "crawl_id", "page", "position", "city", "source_id", "url",
        F.trim("address").alias("address"), F.trim("location").alias("location"),
        parse_price("price_text").alias("price"),
        F.nullif(F.regexp_extract(F.trim("size_text"), r"^(\d+)", 1), F.lit(""))
        .try_cast("int").alias("size_m2"),
        F.get(F.split(F.trim("rooms_text"), r"\s+"), 0).try_cast("int").alias("rooms"),
        postal_code_from_address(F.trim("address")).alias("postal_code"),
        property_type_from_text("card_text", "address").alias("property_type"),
        F.col("fetched_at").alias("listed_date"),
        F.col("fetched_at").alias("scraped_at"))


def _paginate(counts: DataFrame) -> DataFrame:
    """Pages kept per crawl from (crawl_id, page, city, has_html, cards) counts."""
    w = Window.partitionBy("crawl_id")
    stop = F.min(F.when(F.col("has_html") & (F.col("cards") == 0), F.col("page"))).over(w)
    return (counts.withColumn("_stop", stop)
            .filter(F.col("has_html") & (F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))))
            .select("crawl_id", "city", "page", F.col("cards").cast("bigint")))


def _with_counts(pages: DataFrame, counted: DataFrame) -> DataFrame:
    """Pages with the sum of ``counted`` over the rows of each page."""
    per_page = counted.groupBy("crawl_id", "page").agg(F.sum("counted").alias("cards"))
    return (pages.select("crawl_id", "page", "city", F.col("html").isNotNull().alias("has_html"))
            .join(per_page, ["crawl_id", "page"], "left")
            .withColumn("cards", F.coalesce("cards", F.lit(0)).cast("bigint")))


def cut_pagination(pages: DataFrame, max_pages: int = 5) -> DataFrame:
    """Pages a paging scraper would have used, per crawl, with their card counts.

    A crawl stops before its first fetched page without cards; failed fetches
    are skipped and do not end the crawl.  The window covers at most
    ``max_pages`` rows per crawl.
    """
    pages = pages.filter(F.col("page") <= max_pages)
    return _paginate(_with_counts(pages, extract_cards(pages).withColumn("counted", F.lit(1))))


def paginated_cards(pages: DataFrame, max_pages: int, basic: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cards of the pages that pagination keeps, and those pages (crawl_id, city, page, cards).

    Every page up to ``max_pages`` is parsed once and its cards are written to
    the work folder; pages are cut by the number of cards that ``extract_cards``
    finds on them, and only cards of kept pages are returned.
    """
    spark = pages.sparkSession
    pages, path = pages.filter(F.col("page") <= max_pages), work_dir(spark, "page-cards")
    if basic:
        _split_pages(pages, _both_layouts_of_pages, _BOTH_SCHEMA).write.parquet(path)
        counted = spark.read.parquet(path)
        cards = _typed_basic_cards(counted.select("crawl_id", "page", "city", "fetched_at", F.inline("basic")))
    else:
        parsed_cards(pages).write.parquet(path)
        cards = spark.read.parquet(path)
        counted = cards.withColumn("counted", F.lit(1))
    kept = _paginate(_with_counts(pages, counted))
    return cards.join(kept.select("crawl_id", "page"), ["crawl_id", "page"], "left_semi"), kept


# The first element with a data-map-config attribute, whose value is JSON.  Other
# attributes are read whole, so that neither a ">" in their values nor a longer
# name such as data-map-config-old misleads.
_ATTRIBUTE_VALUE = r"""(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?"""
MAP_CONFIG_PATTERN = (
    r"""(?i)<[A-Za-z][^\s>]*+(?:\s+(?!data-map-config[\s=/>])[^\s=>"']+""" + _ATTRIBUTE_VALUE + r""")*+"""
    r"""\s+data-map-config(?=[\s=/>])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

# Named entities of attribute values, decoded in this order (&amp; last).
_ENTITIES = [("&quot;", '"'), ("&apos;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]


def decode_entities(c: Column) -> Column:
    """Decode the entities that JSON in an attribute can need: ASCII by number, and named ones."""
    numbers = F.array_distinct(F.regexp_extract_all(c, F.lit(r"&#([0-9]+|[xX][0-9A-Fa-f]+);"), F.lit(1)))
    c = F.aggregate(numbers, c, lambda text, n: F.replace(
        text, F.concat(F.lit("&#"), n, F.lit(";")),
        F.char(F.when(F.lower(n).startswith("x"), F.conv(F.substr(n, F.lit(2)), 16, 10)).otherwise(n).cast("int"))))
    for ent, ch in _ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def map_config(html: Column) -> Column:
    """Raw value of the first element's data-map-config attribute ('' if valueless or absent)."""
    # Comments and the contents of scripts hold no elements.
    shown = F.regexp_replace(F.regexp_replace(html, r"(?s)<!--.*?-->", ""), r"(?is)(<script\b[^>]*>).*?(?=</script)", "$1")
    return decode_entities(F.concat(*[F.regexp_extract(shown, MAP_CONFIG_PATTERN, i) for i in (1, 2, 3)]))


def extract_coordinates(detail_pages: DataFrame) -> DataFrame:
    """Latitude and longitude from the first map configuration of each detail page.

    Both are NULL when the page failed, has no such element, or its value is
    not JSON with numeric ``lat`` and ``lng`` (a quoted number is not a
    number).  Later elements are never consulted.
    """
    # Read as the only element of an array, so that text after the value is an error.
    values = F.from_json(F.concat(F.lit("["), map_config(F.col("html")), F.lit("]")),
                         "array<struct<lat: double, lng: double>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = F.when(F.size(values) == 1, values[0])
    both = parsed["lat"].isNotNull() & parsed["lng"].isNotNull()
    return detail_pages.select("url", "fetched_at", F.when(both, parsed["lat"]).alias("latitude"),
                               F.when(both, parsed["lng"]).alias("longitude"))


def enrich_listing_coordinates(listings: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Fill missing listing coordinates from detail pages matched on the URL.

    Per URL the page value is the latest fetch with both values (ties: larger
    latitude), found with a partial ``max_by`` aggregate; then one left join.
    """
    both = coordinates.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    per_url = both.groupBy("url").agg(F.max_by(F.struct("latitude", "longitude"),
                                               F.struct("fetched_at", "latitude")).alias("p"))
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    j = listings.select("id", "url", "latitude", "longitude").join(per_url, "url", "left")
    return j.select(
        "id",
        F.when(has, F.col("latitude")).otherwise(F.col("p.latitude").try_cast("decimal(10,8)"))
        .alias("latitude"),
        F.when(has, F.col("longitude")).otherwise(F.col("p.longitude").try_cast("decimal(11,8)"))
        .alias("longitude"),
        F.when(has, "store").when(F.col("p").isNotNull(), "detail_page").alias("coordinates_source"))
