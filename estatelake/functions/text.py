"""Parsing of listing text into typed fields, as JVM-side column expressions.

The rules follow the portal's card texts: Dutch price notation
("€ 425.000 k.k.", "€ 1.250,50"), sizes ("85 m²", "85M2", "85 vierkante meter"),
room counts ("3 slaapkamers, 4 kamers") and type words.  Everything here is a
plain ``Column`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters, including the non-breaking space common in scraped text.
BLANK = r"[\s\u00A0]"

# Size patterns, tried in this order; the first pattern with a match wins.
SIZE_PATTERNS = [r"(\d+)" + BLANK + r"*m²", r"(\d+)" + BLANK + r"*m2",
                 r"(\d+)" + BLANK + r"*vierkante meter"]

# Room patterns, tried in this order; the first pattern with a match wins.
ROOM_PATTERNS = [r"(\d+)" + BLANK + r"*kamer", r"(\d+)" + BLANK + r"*room",
                 r"(\d+)" + BLANK + r"*slaapkamer"]

# Type words: (property type, words that indicate it), checked in this order.
PROPERTY_TYPE_WORDS = [
    ("apartment", ["appartement", "flat", "studio"]),
    ("house", ["woning", "huis", "villa", "bungalow"]),
    ("penthouse", ["penthouse"]),
]

# A Dutch postal code: four digits, optional blanks, two letters.
POSTAL_CODE_PATTERN = r"\b(\d{4}" + BLANK + r"*[A-Za-z]{2})\b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text) -> Column:
    """Dutch price text to decimal(12,2); NULL when nothing parses.

    Keep digits, commas and dots; delete the dots (thousands separators); turn
    commas into a point.  A single point followed by at most two digits is a
    decimal point, any other points are deleted.
    """
    kept = F.regexp_replace(_col(text), r"[^0-9.,]", "")
    no_dots = F.regexp_replace(kept, r"\.", "")
    pointed = F.regexp_replace(no_dots, ",", ".")
    number = F.when(pointed.rlike(r"^[0-9]*\.[0-9]{0,2}$"), pointed).otherwise(
        F.regexp_replace(pointed, r"\.", ""))
    return number.try_cast("decimal(12,2)")


def first_pattern_int(text, patterns: list[str]) -> Column:
    """Digits captured by the first pattern (in list order) that matches, as int."""
    t = _col(text)
    hits = [F.nullif(F.regexp_extract(t, "(?i)" + p, 1), F.lit("")) for p in patterns]
    return F.coalesce(*hits).try_cast("int")


def parse_size(text) -> Column:
    """Living area in m² from card text."""
    return first_pattern_int(text, SIZE_PATTERNS)


def parse_rooms(text) -> Column:
    """Room count from card text."""
    return first_pattern_int(text, ROOM_PATTERNS)


def property_type_from_text(*texts) -> Column:
    """Property type from type words in any of the given texts, else 'unknown'."""
    lowered = [F.lower(_col(t)) for t in texts]
    expr = None
    for label, words in PROPERTY_TYPE_WORDS:
        cond = None
        for w in words:
            for t in lowered:
                hit = F.coalesce(t.contains(w), F.lit(False))
                cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def postal_code_from_address(address) -> Column:
    """First postal code in an address, blanks removed and case kept; NULL if none."""
    found = F.regexp_extract(_col(address), POSTAL_CODE_PATTERN, 1)
    return F.nullif(F.regexp_replace(found, BLANK, ""), F.lit(""))


def clean_name(name: str) -> Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(F.col(name), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
