"""Parsing rules of card texts, on hand-made texts."""

from decimal import Decimal

import pytest

from estatelake.functions import text


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr("t").alias("v")).first()["v"]


@pytest.mark.parametrize("raw,expected", [
    ("€ 425.000 k.k.", Decimal("425000.00")),
    ("€ 425.000,- k.k.", Decimal("425000.00")),
    ("425,000", Decimal("425000.00")),
    ("€ 1.250,50", Decimal("1250.50")),
    ("425.50", Decimal("42550.00")),
    ("Prijs op aanvraag", None),
    ("", None),
    (None, None),
])
def test_price(spark, raw, expected):
    assert _one(spark, text.parse_price, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("85 m²", 85), ("85M2", 85), ("85 vierkante meter", 85), ("1.250 m²", 250),
    ("85 m²", 85), ("geen maat", None), ("85 m2 en 90 m²", 90),
])
def test_size(spark, raw, expected):
    assert _one(spark, text.parse_size, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2 slaapkamers, 4 kamers", 4), ("3 slaapkamers, 4 kamers", 4), ("2 slaapkamers", 2),
    ("2 bedrooms", None), ("4 rooms", 4), ("4 kamers", 4), ("geen", None),
])
def test_rooms(spark, raw, expected):
    assert _one(spark, text.parse_rooms, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Studio", "apartment"), ("Penthouse appartement", "apartment"), ("Penthouse", "penthouse"),
    ("Herenhuis", "house"), ("Garage", "unknown"), ("Portiekflat", "apartment"),
    ("Hoekwoning", "house"),
])
def test_property_type(spark, raw, expected):
    assert _one(spark, lambda c: text.property_type_from_text(c), raw) == expected


def test_property_type_uses_address_too(spark):
    df = spark.createDataFrame([("Garage", "Villa Zonneweg 1")], "t string, a string")
    assert df.select(text.property_type_from_text("t", "a").alias("v")).first()["v"] == "house"


@pytest.mark.parametrize("raw,expected", [
    ("Damrak 1, 1012 js", "1012js"), ("Damrak 1, 1012 Amsterdam", None),
    ("Havengracht 12, 1017 DL Amsterdam", "1017DL"), ("Kade 3, 1017 DL", "1017DL"), (None, None),
])
def test_postal_code(spark, raw, expected):
    assert _one(spark, text.postal_code_from_address, raw) == expected
