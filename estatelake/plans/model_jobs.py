"""Feature, valuation and model jobs."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import features, marts, models, staging, valuation
from estatelake.plans import AS_OF, report_jobs
from estatelake.plans.store_jobs import STAGE_LISTINGS_SQL as STORE_STAGE_SQL
from estatelake.session import work_dir
from estatelake.sources import odata
from estatelake.sources.tables import read_named

MODEL_VERSION = "v1"


def _house_prices(spark: SparkSession, root: str) -> DataFrame:
    return odata.regional_price_stats(odata.read_odata(read_named(spark, root, "odata_payloads")))


def market_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    return features.market_baseline(read_named(spark, root, "listings"), _house_prices(spark, root))


def encode_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return features.encode_categories(read_named(spark, root, "listings"))


ENCODE_CATEGORIES_SQL = """
WITH c AS (SELECT city, row_number() OVER (ORDER BY min((scraped_at, id))) - 1 AS city_encoded
           FROM listings GROUP BY city),
t AS (SELECT property_type, row_number() OVER (ORDER BY min((scraped_at, id))) - 1 AS property_type_encoded
      FROM listings GROUP BY property_type)
SELECT l.id, l.city, CAST(c.city_encoded AS INTEGER) AS city_encoded, l.property_type,
       CAST(t.property_type_encoded AS INTEGER) AS property_type_encoded
FROM listings l JOIN c ON l.city IS NOT DISTINCT FROM c.city
JOIN t ON l.property_type IS NOT DISTINCT FROM t.property_type
"""


def union_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return features.union_sources([read_named(spark, root, "feed_listings"),
                                   read_named(spark, root, "observations")], AS_OF)


UNION_SOURCES_SQL = """
SELECT source, source_id, address, postal_code, city, price, size_m2, rooms, property_type, build_year,
       has_garden, has_parking, latitude, longitude,
       coalesce(scraped_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS scraped_at
FROM feed_listings
UNION ALL
SELECT source, source_id, address, postal_code, city, price::DOUBLE, size_m2, rooms, property_type,
       NULL::INTEGER, NULL::BOOLEAN, NULL::BOOLEAN, NULL::DOUBLE, NULL::DOUBLE,
       coalesce(scraped_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')
FROM observations
"""


def _features(spark: SparkSession, root: str, others: tuple[DataFrame, ...] = ()) -> DataFrame:
    feeds = features.union_sources([read_named(spark, root, "feed_listings"), *others], AS_OF)
    return features.engineer_features(feeds, _house_prices(spark, root), AS_OF)


def engineer_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Engineer the integration features and write the feature table."""
    path = os.path.join(work_dir(spark, "features"), "features")
    _features(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_feature_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the feature-store table from staged listings, market metrics and city centres."""
    listings = read_named(spark, root, "listings")
    staged = staging.stage_listings(listings, AS_OF)
    records = odata.read_odata(read_named(spark, root, "odata_payloads"))
    metrics = marts.market_metrics(listings, records.filter(F.col("dataset_key") == "sales_volumes"),
                                   AS_OF)
    table = features.build_feature_store(staged, metrics, read_named(spark, root, "city_centers"),
                                         AS_OF)
    path = os.path.join(work_dir(spark, "feature-store"), "features")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def training_set_job(spark: SparkSession, root: str) -> DataFrame:
    return features.training_set(_features(spark, root), AS_OF)


def _training(spark: SparkSession, root: str, others: tuple[DataFrame, ...] = ()):
    feats = _features(spark, root, others)
    names = features.predictor_columns(feats)
    return features.training_set(feats, AS_OF), names


def train_price_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the price models, store them with their version, and record their metrics."""
    train, names = _training(spark, root)
    train = train.persist()
    table, fitted = models.train_price_models(train, names, MODEL_VERSION)
    out = work_dir(spark, "price-models")
    for m in fitted:
        m.model.write().save(os.path.join(out, m.name, m.version))
    table.write.mode("errorifexists").parquet(os.path.join(out, "metrics"))
    train.unpersist()
    return spark.read.parquet(os.path.join(out, "metrics"))


def score_listings_job(spark: SparkSession, root: str, predictions_table: str | None = None,
                       models_root: str | None = None) -> DataFrame:
    """Score every training-set row with the champion model and append to the predictions table.

    With ``models_root`` the champion stored there is used without training; if
    there is none yet, it is trained and stored there for the next run.  Give the
    predictions table's location to collect the predictions of many runs in it;
    the result holds this run's only.
    """
    out = work_dir(spark, "predictions")
    models_root = models_root or os.path.join(out, "models")
    train, names = _training(spark, root)
    if models.stored_model(spark, models_root) is None:
        train = train.persist()
        _, fitted = models.train_price_models(train, names, MODEL_VERSION)
        models.store_model(spark, models.champion_of(fitted), models_root)
    path = os.path.join(out, "predictions")
    models.score_listings(models.stored_model(spark, models_root), train, names, AS_OF).write.parquet(path)
    train.unpersist()
    scored = spark.read.parquet(path)
    if predictions_table:
        scored.write.mode("append").parquet(predictions_table)
    return scored


def _rule_predictions(listings: DataFrame, version: str, city_factors=None) -> DataFrame:
    rows = listings.filter((F.col("price") > 0) & (F.col("size_m2") > 0))
    return rows.select(F.lit("heuristic").alias("model_name"), F.lit(version).alias("model_version"),
                       F.col("price").cast("double").alias("actual"),
                       valuation.rule_price(city_factors).alias("predicted"))


def evaluate_model_job(spark: SparkSession, root: str) -> DataFrame:
    preds = _rule_predictions(read_named(spark, root, "listings"), valuation.RULE_VERSION)
    return models.regression_metrics(preds)


_RULE_SQL = """(size_m2 * 3500.0
   * CASE WHEN has_garden THEN 1.1 ELSE 1.0 END
   * CASE WHEN has_parking THEN 1.05 ELSE 1.0 END
   * CASE WHEN build_year > 2000 THEN 1.15 ELSE 1.0 END)"""

_CITY_RULE_SQL = """(size_m2 * 3500.0
   * CASE lower(city) WHEN 'amsterdam' THEN 1.3 WHEN 'rotterdam' THEN 1.1 WHEN 'utrecht' THEN 1.2 ELSE 1.0 END
   * CASE WHEN has_garden THEN 1.1 ELSE 1.0 END
   * CASE WHEN has_parking THEN 1.05 ELSE 1.0 END
   * CASE WHEN build_year > 2000 THEN 1.15 ELSE 1.0 END)"""

EVALUATE_MODEL_SQL = f"""
WITH p AS (SELECT price::DOUBLE AS a, {_RULE_SQL} AS f FROM listings WHERE price > 0 AND size_m2 > 0)
SELECT 'heuristic' AS model_name, 'demo_v1.0' AS model_version, count(*) AS n,
       avg(abs(a - f)) AS mae, sqrt(avg((a - f) * (a - f))) AS rmse,
       1 - sum((a - f) * (a - f)) / sum((a - (SELECT avg(a) FROM p)) * (a - (SELECT avg(a) FROM p))) AS r2,
       100 * avg(abs(a - f) / a) AS mape
FROM p
"""


def select_champion_job(spark: SparkSession, root: str) -> DataFrame:
    listings = read_named(spark, root, "listings")
    preds = _rule_predictions(listings, valuation.RULE_VERSION).unionByName(
        _rule_predictions(listings, valuation.CITY_RULE_VERSION, valuation.CITY_FACTORS))
    return models.select_champion(models.regression_metrics(preds), valuation.RULE_VERSION,
                                  valuation.CITY_RULE_VERSION)


def heuristic_price_job(spark: SparkSession, root: str) -> DataFrame:
    return valuation.heuristic_price(read_named(spark, root, "valuation_requests"))


HEURISTIC_PRICE_SQL = f"""
SELECT request_id, {_RULE_SQL} AS predicted_price,
       {_RULE_SQL} - 0.1 * {_RULE_SQL} AS confidence_lower,
       {_RULE_SQL} + 0.1 * {_RULE_SQL} AS confidence_upper,
       0.95 AS confidence_interval, 'demo_v1.0' AS model_version,
       ['size_m2', 'has_garden', 'has_parking', 'build_year'] AS features_used,
       '2024-01-01T00:00:00Z' AS prediction_date
FROM valuation_requests WHERE size_m2 IS NOT NULL
"""


def heuristic_price_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return valuation.heuristic_price_by_city(read_named(spark, root, "valuation_requests"))


HEURISTIC_PRICE_BY_CITY_SQL = f"""
SELECT request_id, round({_CITY_RULE_SQL}, 2) AS predicted_price,
       round({_CITY_RULE_SQL} - 0.1 * {_CITY_RULE_SQL}, 2) AS confidence_lower,
       round({_CITY_RULE_SQL} + 0.1 * {_CITY_RULE_SQL}, 2) AS confidence_upper,
       'v1.0' AS model_version, ['size_m2', 'city', 'has_garden', 'has_parking', 'build_year'] AS features_used
FROM valuation_requests WHERE size_m2 IS NOT NULL
"""


def valuation_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Validate and price received requests; write predictions and the invalid requests aside."""
    valued = valuation.value_requests(read_named(spark, root, "valuation_requests"))
    out = work_dir(spark, "valuation-batch")
    valued.write.mode("errorifexists").parquet(os.path.join(out, "valuations"))
    result = spark.read.parquet(os.path.join(out, "valuations"))
    result.filter(F.col("status") == "invalid").select("request_id", "reason") \
        .write.mode("errorifexists").parquet(os.path.join(out, "invalid_requests"))
    return result.select("request_id", "status", "predicted_price", "confidence_lower",
                         "confidence_upper")


_DEFAULTED = """(SELECT *, coalesce(has_garden, false) AS g, coalesce(has_parking, false) AS k
  FROM valuation_requests)"""

VALUATION_BATCH_RUN_SQL = f"""
SELECT request_id,
       CASE WHEN address IS NULL OR postal_code IS NULL OR city IS NULL OR size_m2 IS NULL
            THEN 'invalid' ELSE 'ok' END AS status,
       CASE WHEN size_m2 IS NOT NULL AND address IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL
            THEN {_RULE_SQL} END AS predicted_price,
       CASE WHEN size_m2 IS NOT NULL AND address IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL
            THEN {_RULE_SQL} - 0.1 * {_RULE_SQL} END AS confidence_lower,
       CASE WHEN size_m2 IS NOT NULL AND address IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL
            THEN {_RULE_SQL} + 0.1 * {_RULE_SQL} END AS confidence_upper
FROM valuation_requests
"""


def feature_build_run(spark: SparkSession, root: str) -> DataFrame:
    """Integration run: conform feeds, attach the baseline, engineer features, pick predictors.

    Writes the feature table and a JSON run summary; returns the summary row.
    """
    out = work_dir(spark, "feature-build")
    feeds = features.union_sources([read_named(spark, root, "feed_listings")], AS_OF)
    prices = _house_prices(spark, root)
    feats_path = os.path.join(out, "features")
    features.engineer_features(feeds, prices, AS_OF).write.mode("errorifexists").parquet(feats_path)
    feats = spark.read.parquet(feats_path)
    preds = sorted(features.predictor_columns(feats))
    counts = feats.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    summary = spark.createDataFrame(
        [(prices.count(), feeds.count(), counts, len(feats.columns), len(preds), preds)],
        "statistics_records bigint, properties bigint, feature_rows bigint, feature_columns int, "
        "predictor_count int, predictors array<string>")
    summary.coalesce(1).write.mode("errorifexists").json(os.path.join(out, "run_summary"))
    return summary


def model_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Training task: training set, fitted models, holdout metrics, champion, scored listings.

    Trains on partner feeds and the platform's own sale listings.  Returns the
    holdout metrics of every fitted model with ``is_champion``;
    models, metrics and predictions are written below the run folder.
    """
    out = work_dir(spark, "model-training")
    own = read_named(spark, root, "listings").filter("listing_type = 'sale' AND size_m2 > 0")
    train, names = _training(spark, root, (own,))
    train = train.persist()
    table, fitted = models.train_price_models(train, names, MODEL_VERSION)
    champion = models.champion_of(fitted)
    for m in fitted:
        m.model.write().save(os.path.join(out, "models", m.name, m.version))
    models.score_listings(champion, train, names, AS_OF).write.mode("append").parquet(
        os.path.join(out, "predictions"))
    spark.createDataFrame([(champion.name, champion.version, json.dumps(champion.metrics))],
                          "model_name string, model_version string, metrics string") \
        .coalesce(1).write.mode("errorifexists").json(os.path.join(out, "champion"))
    result = table.withColumn("is_champion", F.col("model_name") == F.lit(champion.name))
    result.write.mode("errorifexists").parquet(os.path.join(out, "metrics"))
    train.unpersist()
    return spark.read.parquet(os.path.join(out, "metrics"))


MARKET_BASELINE_SQL = r"""
WITH r AS (
  SELECT dataset_key, unnest(json_extract(b, '$.value[*]')) AS rec
  FROM (SELECT dataset_key, regexp_replace(body, '(:\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS b
        FROM odata_payloads WHERE body IS NOT NULL)
  WHERE json_valid(b) AND json_type(b, '$.value') = 'ARRAY'),
h AS (SELECT trim(json_extract_string(rec, '$.RegioS')) AS region,
             CAST(TRY_CAST(trim(json_extract_string(rec, '$.GemiddeldeVerkoopprijs_1')) AS DOUBLE) AS BIGINT) AS v
      FROM r WHERE dataset_key = 'house_prices'),
rm AS (SELECT region, avg(v) AS m FROM h WHERE region IS NOT NULL GROUP BY region),
b AS (SELECT CASE WHEN (SELECT count(*) FROM h) = 0 THEN 350000.0
                  WHEN (SELECT avg(m) FROM rm) IS NULL THEN 300000.0
                  ELSE (SELECT avg(m) FROM rm) END AS baseline)
SELECT id, price, baseline AS cbs_market_baseline, price::DOUBLE / baseline AS price_vs_market
FROM listings, b
"""

SELECT_CHAMPION_SQL = f"""
WITH p AS (SELECT price::DOUBLE AS a, {_RULE_SQL} AS f, {_CITY_RULE_SQL} AS g
           FROM listings WHERE price > 0 AND size_m2 > 0),
m AS (SELECT 'heuristic' AS model_name, 'demo_v1.0' AS model_version, sqrt(avg((a - f) * (a - f))) AS rmse, 0 AS t
      FROM p UNION ALL
      SELECT 'heuristic', 'v1.0', sqrt(avg((a - g) * (a - g))), 1 FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY rmse, t) = 1 AS is_champion FROM m)
SELECT model_name, model_version, rmse, is_champion, is_champion AND model_version = 'v1.0' AS promoted FROM r
"""

_PREDICTORS = sorted(["size_m2", "rooms", "build_year", "latitude", "longitude", "price_per_m2",
                      "property_age", "rooms_per_m2", "cbs_market_baseline", "price_vs_market",
                      "city_encoded", "property_type_encoded", "has_garden_int", "has_parking_int",
                      "year", "month"])

FEATURE_BUILD_RUN_SQL = f"""
WITH r AS (
  SELECT dataset_key, unnest(json_extract(b, '$.value[*]')) AS rec
  FROM (SELECT dataset_key, regexp_replace(body, '(:\\s*)NaN(\\s*[,}}\\]])', '\\1null\\2', 'g') AS b
        FROM odata_payloads WHERE body IS NOT NULL)
  WHERE json_valid(b) AND json_type(b, '$.value') = 'ARRAY')
SELECT (SELECT count(*) FROM r WHERE dataset_key = 'house_prices') AS statistics_records,
       (SELECT count(*) FROM feed_listings) AS properties,
       (SELECT count(*) FROM feed_listings) AS feature_rows,
       CAST(26 AS INTEGER) AS feature_columns, CAST(16 AS INTEGER) AS predictor_count,
       {_PREDICTORS!r} AS predictors
"""

ENGINEER_FEATURES_SQL = f"""
WITH f AS (SELECT *, coalesce(scraped_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS ts FROM feed_listings),
base AS (SELECT cbs_market_baseline AS baseline FROM ({MARKET_BASELINE_SQL}) LIMIT 1),
c AS (SELECT city, row_number() OVER (ORDER BY min((ts, source, source_id, address, city))) - 1 AS code
      FROM f GROUP BY city),
t AS (SELECT property_type, row_number() OVER (ORDER BY min((ts, source, source_id, address, city))) - 1 AS code
      FROM f GROUP BY property_type)
SELECT f.source_id AS property_id, f.address, f.postal_code, f.city, f.price, f.size_m2, f.rooms, f.property_type,
       f.build_year, f.has_garden, f.has_parking, f.latitude, f.longitude, f.source,
       f.price / nullif(f.size_m2, 0) AS price_per_m2,
       CAST(2024 - coalesce(f.build_year, 1990) AS INTEGER) AS property_age,
       f.rooms / nullif(f.size_m2, 0) AS rooms_per_m2,
       base.baseline AS cbs_market_baseline, f.price / base.baseline AS price_vs_market,
       CAST(c.code AS INTEGER) AS city_encoded, CAST(t.code AS INTEGER) AS property_type_encoded,
       CASE WHEN f.has_garden THEN 1 ELSE 0 END AS has_garden_int,
       CASE WHEN f.has_parking THEN 1 ELSE 0 END AS has_parking_int,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS collection_date, 2024 AS year, 1 AS month
FROM f, base, c, t
WHERE f.city IS NOT DISTINCT FROM c.city AND f.property_type IS NOT DISTINCT FROM t.property_type
"""

TRAINING_SET_SQL = f"""
SELECT property_id, price::DOUBLE AS label,
       [size_m2::DOUBLE, rooms::DOUBLE, build_year::DOUBLE, latitude, longitude, price_per_m2,
        property_age::DOUBLE, rooms_per_m2, cbs_market_baseline, price_vs_market, city_encoded::DOUBLE,
        property_type_encoded::DOUBLE, has_garden_int::DOUBLE, has_parking_int::DOUBLE, year::DOUBLE,
        month::DOUBLE] AS features
FROM ({ENGINEER_FEATURES_SQL})
WHERE collection_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
"""

BUILD_FEATURE_STORE_SQL = f"""
WITH s AS (SELECT * FROM ({STORE_STAGE_SQL})),
m AS ({report_jobs.MARKET_METRICS_SQL}),
r AS (
  SELECT dataset_key, unnest(json_extract(b, '$.value[*]')) AS rec
  FROM (SELECT dataset_key, regexp_replace(body, '(:\\s*)NaN(\\s*[,}}\\]])', '\\1null\\2', 'g') AS b
        FROM odata_payloads WHERE body IS NOT NULL)
  WHERE json_valid(b) AND json_type(b, '$.value') = 'ARRAY'),
inc AS (
  SELECT lower(trim(json_extract_string(rec, '$.Gemeentenaam_1'))) AS k,
         avg(TRY_CAST(trim(json_extract_string(rec, '$.GemiddeldInkomenPerInwoner_66')) AS DOUBLE)) AS income
  FROM r WHERE dataset_key = 'sales_volumes' AND trim(json_extract_string(rec, '$.SoortRegio_2')) = 'Gemeente'
  GROUP BY 1),
city_income AS (
  SELECT lower(trim(m.city)) AS k, max(inc.income) AS income
  FROM m JOIN inc ON lower(trim(m.city)) = inc.k GROUP BY 1),
pc AS (SELECT postal_code, row_number() OVER (ORDER BY min((scraped_at, listing_id))) - 1 AS code
       FROM s GROUP BY postal_code),
cc AS (SELECT city, row_number() OVER (ORDER BY min((scraped_at, listing_id))) - 1 AS code
       FROM s GROUP BY city),
centre AS (SELECT lower(trim(city)) AS k, latitude AS clat, longitude AS clon FROM city_centers),
season AS (SELECT month(timezone('UTC', scraped_at)) AS mo,
                  avg(price_per_m2::DOUBLE) / (SELECT avg(price_per_m2::DOUBLE) FROM s) AS f
           FROM s GROUP BY 1)
SELECT s.listing_id AS property_id, CAST(pc.code AS INTEGER) AS postal_code_encoded,
       CAST(cc.code AS INTEGER) AS city_encoded,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(centre.clat - s.latitude::DOUBLE) / 2), 2) +
           cos(radians(s.latitude::DOUBLE)) * cos(radians(centre.clat)) *
           pow(sin(radians(centre.clon - s.longitude::DOUBLE) / 2), 2)))) AS distance_to_center_km,
       ci.income AS neighborhood_avg_income, s.price_per_m2::DOUBLE AS price_per_m2, s.property_age,
       s.size_category, s.rooms / nullif(s.size_m2, 0) AS rooms_per_m2,
       m.price_trend_30d AS local_price_trend_30d,
       CASE WHEN m.inventory_months < 2 THEN 'low' WHEN m.inventory_months <= 6 THEN 'normal'
            WHEN m.inventory_months IS NOT NULL THEN 'high' END AS local_inventory_level,
       season.f AS seasonal_factor, s.price_category = 'luxury' AS is_luxury,
       s.build_year > 2000 AS is_new_construction,
       coalesce(s.has_garden, false) AND coalesce(s.has_parking, false) AS has_premium_features,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at, 'v1' AS feature_version
FROM s
LEFT JOIN pc ON s.postal_code IS NOT DISTINCT FROM pc.postal_code
LEFT JOIN cc ON s.city IS NOT DISTINCT FROM cc.city
LEFT JOIN centre ON lower(trim(s.city)) = centre.k
LEFT JOIN city_income ci ON lower(trim(s.city)) = ci.k
LEFT JOIN m ON s.postal_code = m.postal_code
LEFT JOIN season ON month(timezone('UTC', s.scraped_at)) = season.mo
"""
