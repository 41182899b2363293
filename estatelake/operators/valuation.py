"""Rule-based valuation: price per square metre with feature uplifts.

The rule multiplies the size by a base price per m² and then, one factor at
a time and in this order, by the city factor (city variant only), the garden,
parking and recent-construction uplifts.  A NULL flag or build year means no
uplift.  The band is ten percent either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base asking price per square metre, in EUR.
PRICE_PER_M2 = 3500.0

# Uplift factors of the rule.
GARDEN_FACTOR = 1.1
PARKING_FACTOR = 1.05
NEW_BUILD_FACTOR = 1.15
NEW_BUILD_AFTER = 2000

# City factors of the city variant, by lower-cased city name.
CITY_FACTORS = {"amsterdam": 1.3, "rotterdam": 1.1, "utrecht": 1.2}

BAND = 0.1
RULE_VERSION = "demo_v1.0"
CITY_RULE_VERSION = "v1.0"
RULE_FEATURES = ["size_m2", "has_garden", "has_parking", "build_year"]
CITY_RULE_FEATURES = ["size_m2", "city", "has_garden", "has_parking", "build_year"]
PREDICTION_DATE = "2024-01-01T00:00:00Z"


def _factor(cond: Column, factor: float) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(factor)).otherwise(F.lit(1.0))


def rule_price(city_factors: dict | None = None) -> Column:
    """The unrounded rule price of a row with size_m2, has_garden, has_parking, build_year."""
    p = F.col("size_m2").cast("double") * F.lit(PRICE_PER_M2)
    if city_factors:
        lc = F.lower(F.col("city"))
        factor = F.lit(1.0)
        expr = None
        for name, f in city_factors.items():
            expr = (F.when(lc == name, F.lit(f)) if expr is None else expr.when(lc == name, F.lit(f)))
        factor = expr.otherwise(F.lit(1.0))
        p = p * factor
    p = p * _factor(F.col("has_garden"), GARDEN_FACTOR)
    p = p * _factor(F.col("has_parking"), PARKING_FACTOR)
    p = p * _factor(F.col("build_year") > NEW_BUILD_AFTER, NEW_BUILD_FACTOR)
    return p


def heuristic_price(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Rule valuation of requests with a size: price, ±10% band, version and features used."""
    p = F.col("predicted_price")
    return requests.filter(F.col("size_m2").isNotNull()).select(
        key, rule_price().alias("predicted_price")).select(
        key, "predicted_price",
        (p - BAND * p).alias("confidence_lower"), (p + BAND * p).alias("confidence_upper"),
        F.lit(0.95).alias("confidence_interval"),
        F.lit(RULE_VERSION).alias("model_version"),
        F.array(*[F.lit(x) for x in RULE_FEATURES]).alias("features_used"),
        F.lit(PREDICTION_DATE).alias("prediction_date"))


def heuristic_price_by_city(requests: DataFrame, key: str = "request_id",
                            city_factors: dict | None = None) -> DataFrame:
    """City-adjusted rule valuation, rounded to cents, with a ±10% band."""
    factors = CITY_FACTORS if city_factors is None else city_factors
    b = F.col("_base")
    return requests.filter(F.col("size_m2").isNotNull()).select(
        key, rule_price(factors).alias("_base")).select(
        key,
        F.round(b, 2).alias("predicted_price"),
        F.round(b - BAND * b, 2).alias("confidence_lower"),
        F.round(b + BAND * b, 2).alias("confidence_upper"),
        F.lit(CITY_RULE_VERSION).alias("model_version"),
        F.array(*[F.lit(x) for x in CITY_RULE_FEATURES]).alias("features_used"))


REQUIRED_REQUEST_FIELDS = ["address", "postal_code", "city", "size_m2"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``status`` and ``reason`` and the documented defaults filled in."""
    reason = None
    for f in REQUIRED_REQUEST_FIELDS:
        cond = F.col(f).isNull()
        reason = F.when(cond, F.lit(f"missing_{f}")) if reason is None else reason.when(
            cond, F.lit(f"missing_{f}"))
    return requests.withColumns({
        "reason": reason,
        "property_type": F.coalesce(F.col("property_type"), F.lit("apartment")),
        "has_garden": F.coalesce(F.col("has_garden"), F.lit(False)),
        "has_balcony": F.coalesce(F.col("has_balcony"), F.lit(False)),
        "has_parking": F.coalesce(F.col("has_parking"), F.lit(False)),
    }).withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("invalid"))


def value_requests(requests: DataFrame) -> DataFrame:
    """Validate requests and price the valid ones; invalid ones keep NULL prices and a reason."""
    checked = validate_requests(requests)
    p = F.col("predicted_price")
    ok = F.col("status") == "ok"
    return checked.withColumn("predicted_price", F.when(ok, rule_price())).select(
        "request_id", "status", "reason", "predicted_price",
        (p - BAND * p).alias("confidence_lower"), (p + BAND * p).alias("confidence_upper"))
