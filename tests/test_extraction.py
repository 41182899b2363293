"""Card extraction, pagination and map positions on hand-made pages."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from estatelake.operators import extract

T = dt.datetime(2024, 5, 1, 12)

# Made-up search page in the current layout: an id attribute card, a card whose
# id is only in its link, an advert without id or link, and nested markup.
PAGE = """<html><body><main>
<div data-test-id="search-result-item" data-object-id="111">
  <a href="https://portal.example/koop/x/appartement-111-damrak/"><img src="a.jpg"></a>
  <h2>Damrak 1, 1012 JS Amsterdam</h2>
  <span class="search-result-price">Prijs op aanvraag</span>
  <div data-test-id="price-label">&euro; 425.000 k.k.</div>
  <ul><li>85&nbsp;m²</li><li>3 slaapkamers, 4 kamers</li></ul><p>Appartement</p>
</div>
<div data-test-id="search-result-item">
  <a href="https://portal.example/koop/x/huis-222-kade/">link</a>
  <span data-test-id="street-name-house-number">Kade 2</span>
  <span title="Vraagprijs">€ 1.250,50</span>
  <p>Vrijstaande woning 120 vierkante meter</p>
</div>
<div data-test-id="search-result-item"><span>Advertentie</span></div>
</main></body></html>"""

# Made-up page of the older layout; the second card lacks its price element.
OLD_PAGE = """<html><body>
<div class="search-result">
  <a href="/koop/y/huis-333-laan/"><h2> Laan 3 </h2></a>
  <div class="search-result__location"> 3512 AB Utrecht </div>
  <span class="search-result__price">€ 395.000</span>
  <span title="Oppervlakte 85 m²">85 m²</span>
  <li title="Aantal kamers">5 kamers</li><small>Hoekwoning</small>
</div>
<div class="search-result">
  <a href="/koop/y/huis-444-laan/"><h2>Laan 4</h2></a>
  <div class="search-result__location">Utrecht</div>
</div>
</body></html>"""

EMPTY = "<html><body><p>Geen resultaten</p></body></html>"


def pages(spark, rows):
    return spark.createDataFrame(
        [(c, "Amsterdam", p, f"/p{p}", h, T) for c, p, h in rows],
        "crawl_id bigint, city string, page int, url string, html string, fetched_at timestamp")


def test_cards_are_handed_on_before_all_pages_are_read():
    """A worker's memory doesn't grow with the pages of its task."""
    for split, html in ((extract._cards_of_pages, PAGE), (extract._basic_cards_of_pages, OLD_PAGE),
                        (extract._both_layouts_of_pages, OLD_PAGE)):
        batch = pd.DataFrame({"crawl_id": range(1200), "page": 1, "city": "Amsterdam", "html": html, "fetched_at": T})
        sizes = [len(frame) for frame in split(iter([batch]))]
        assert max(sizes) <= 500 and sum(sizes) == (2400 if html is PAGE else 1200)


def test_markup_becomes_text_for_few_pages_at_a_time():
    """Text of Python can take four times the memory of UTF-8, and Spark refers to a batch until it has read the next."""
    markup = PAGE + "\N{HOUSE BUILDING}"

    def batches():
        for _ in range(2):
            batch = pd.DataFrame({"crawl_id": range(50), "page": 1, "city": "Amsterdam",
                                  "html": markup.encode("utf-8"), "fetched_at": T})
            yield batch
            assert batch["html"].isna().all()

    frames = list(extract._decoded(batches()))
    assert [len(frame) for frame in frames] == [20, 20, 10] * 2
    assert [i for frame in frames for i in frame["crawl_id"]] == list(range(50)) * 2
    assert all((frame["html"] == markup).all() for frame in frames)


def test_cards_of_current_layout(spark):
    cards = {r["position"]: r for r in extract.extract_cards(pages(spark, [(1, 1, PAGE)])).collect()}
    assert sorted(cards) == [1, 2]
    one, two = cards[1], cards[2]
    assert one["source_id"] == "111" and one["address"] == "Damrak 1, 1012 JS Amsterdam"
    assert one["price"] == Decimal("425000.00")
    assert one["url"].endswith("appartement-111-damrak/")
    assert one["raw_html"].startswith('<div data-test-id="search-result-item" data-object-id="111">')
    assert "85 m²" in one["card_text"] and "  " not in one["card_text"]
    assert two["source_id"] == "222" and two["address"] == "Kade 2"
    assert two["price"] == Decimal("1250.50")
    parsed = {r["position"]: r for r in extract.parse_cards(
        extract.extract_cards(pages(spark, [(1, 1, PAGE)]))).collect()}
    assert (parsed[1]["size_m2"], parsed[1]["rooms"], parsed[1]["property_type"],
            parsed[1]["postal_code"]) == (85, 4, "apartment", "1012JS")
    assert (parsed[2]["size_m2"], parsed[2]["rooms"], parsed[2]["property_type"]) == (120, None, "house")


def test_failed_and_empty_pages_give_no_cards(spark):
    df = pages(spark, [(1, 1, None), (1, 2, EMPTY), (1, 3, "<<<not html")])
    assert extract.extract_cards(df).count() == 0


def test_older_layout_cards(spark):
    rows = extract.extract_cards_basic(pages(spark, [(1, 1, OLD_PAGE)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["source_id"], r["address"], r["location"]) == ("333", "Laan 3", "3512 AB Utrecht")
    assert (r["price"], r["size_m2"], r["rooms"]) == (Decimal("395000.00"), 85, 5)
    assert r["property_type"] == "house" and r["listed_date"] == T


def test_pagination_stops_before_first_empty_page(spark):
    three = PAGE.replace("</main>", "") + "</main>"
    rows = [(7, 1, three), (7, 2, None), (7, 3, PAGE), (7, 4, EMPTY), (7, 5, PAGE), (7, 6, PAGE),
            (8, 1, PAGE), (8, 2, PAGE)]
    got = sorted((r["crawl_id"], r["page"], r["cards"]) for r in
                 extract.cut_pagination(pages(spark, rows), max_pages=5).collect())
    assert got == [(7, 1, 2), (7, 3, 2), (8, 1, 2), (8, 2, 2)]
    capped = extract.cut_pagination(pages(spark, rows), max_pages=1).collect()
    assert sorted(r["page"] for r in capped) == [1, 1]


def test_map_position_rules(spark):
    rows = [
        ("a", '<div class="m" data-map-config="{&quot;lat&quot;: 52.1, &quot;lng&quot;: 4.9}"></div>'),
        ("b", "<div data-map-config='{\"lat\": 51.5, \"lng\": 5.5, \"zoom\": 3}'></div>"),
        ("c", '<div data-map-config="{broken"></div><div data-map-config="{&quot;lat&quot;: 1}"></div>'),
        ("d", '<div data-map-config="{&quot;zoom&quot;: 3}"></div>'
              '<div data-map-config="{&quot;lat&quot;: 50, &quot;lng&quot;: 6}"></div>'),
        ("e", '<p>no map here</p>'),
        ("f", None),
        ("g", '<div data-map-config="{&quot;lat&quot;: &quot;52.1&quot;, &quot;lng&quot;: 4}"></div>'),
        ("h", """<!-- <p data-map-config='{"lat": 9, "lng": 9}'> --><p data-map-config='{"lat": 1.5, "lng": 2.5}'>"""),
        ("i", """<p title="a > b" data-map-config='{"lat": 1.5, "lng": 2.5}'>"""),
        ("j", '<p data-map-config="&#123;&#x22;lat&#34;: 1.5, &quot;lng&quot;: 2.5&#125;">'),
        ("k", """<p data-map-config-old="x"></p><p data-map-config='{"lat": 1.5, "lng": 2.5}'>"""),
    ]
    df = spark.createDataFrame([(u, h, T) for u, h in rows], "url string, html string, fetched_at timestamp")
    got = {r["url"]: (r["latitude"], r["longitude"]) for r in extract.extract_coordinates(df).collect()}
    assert got == {"a": (52.1, 4.9), "b": (51.5, 5.5), "c": (None, None), "d": (None, None),
                   "e": (None, None), "f": (None, None), "g": (None, None), "h": (1.5, 2.5), "i": (1.5, 2.5),
                   "j": (1.5, 2.5), "k": (1.5, 2.5)}


@pytest.mark.parametrize("markup,found", [
    ("""<div data-map-config='{"lat": 1.5, "lng": 2}'>""", (1.5, 2.0)),
    ("""<div DATA-MAP-CONFIG='{"lat": 1.5, "lng": 2}'>""", (1.5, 2.0)),
    ("""<script>x = '<div data-map-config="{}">'</script><div data-map-config='{"lat": 1.5, "lng": 2}'>""", (1.5, 2.0)),
    ("""<div data-map-config="{'lat': 1.5, 'lng': 2}">""", (None, None)),
    ("""<div data-map-config='{"lat": 1.5, "lng": 2} x'>""", (None, None)),
    ("""<div data-map-config='{"lat": 1.5, "lng": 2}, {"lat": 3, "lng": 4}'>""", (None, None)),
    ("""<div data-map-config='{"lat": NaN, "lng": 2}'>""", (None, None)),
])
def test_coordinates_need_valid_json_in_the_first_element(spark, markup, found):
    # Made-up pages.
    pages = spark.createDataFrame([("u", markup, None)], "url string, html string, fetched_at timestamp")
    row = extract.extract_coordinates(pages).first()
    assert (row["latitude"], row["longitude"]) == found


def test_older_cards_have_sizes(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/search_pages.parquet")
    cards = extract.extract_cards_basic(pages)
    assert cards.count() > 0 and cards.filter("size_m2 > 0").count() > cards.count() / 2
