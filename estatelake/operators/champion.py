"""A price model that is trained on the platform's own listings, stored, and used without training.

Training compares fitted models with the valuation rule on one holdout and
stores the champion: its pipeline, and a record with version, parameters,
metrics and the spread of its errors.  Valuing only reads that record back, so a
later run needs no training data.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.models import holdout_flag
from estatelake.operators.valuation import RULE_VERSION, rule_price, validate_requests
from estatelake.sources import store

RULE_NAME = "heuristic"

# Predictors that both listings and valuation requests have.
NUMBERS = ["size_m2", "rooms", "bedrooms", "bathrooms", "build_year"]
FLAGS = ["has_garden", "has_parking"]

REGRESSORS = {
    "linear_regression": lambda: LinearRegression(labelCol="label", regParam=1.0),
    "gbt_regression": lambda: GBTRegressor(labelCol="label", maxIter=30, maxDepth=5, seed=7),
}

# Quantiles of the holdout errors that bound a prediction.
ERROR_QUANTILES = [0.05, 0.95]

RECORD = ("model_name string, model_version string, pipeline string, parameters string, rmse double, "
          "incumbent_rmse double, error_low double, error_high double")


def home_features(homes: DataFrame, *keep: str | Column) -> DataFrame:
    """Predictors of listings or requests in one form; spelling of city and type doesn't matter."""
    return homes.select(
        *keep, *[F.col(c).cast("double").alias(c) for c in NUMBERS],
        *[F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c) for c in FLAGS],
        F.coalesce(F.lower(F.trim("city")), F.lit("")).alias("city"),
        F.coalesce(F.lower(F.trim("property_type")), F.lit("apartment")).alias("property_type"))


def price_pipeline(regressor) -> Pipeline:
    names, filled = ["city", "property_type"], [f"{c}_filled" for c in NUMBERS]
    return Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=[f"{c}_code" for c in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_code" for c in names], outputCols=[f"{c}_vector" for c in names]),
        Imputer(inputCols=NUMBERS, outputCols=filled),
        VectorAssembler(inputCols=[*filled, *FLAGS, *[f"{c}_vector" for c in names]], outputCol="features"),
        regressor])


def holdout_errors(scored: DataFrame) -> tuple[float, float, float]:
    """RMSE and the error quantiles of rows with ``label`` and ``prediction``."""
    error = F.col("label") - F.col("prediction")
    rmse, quantiles = scored.agg(F.sqrt(F.avg(error * error)), F.percentile_approx(error, ERROR_QUANTILES, 10_000)).first()
    return (float("inf"), 0.0, 0.0) if rmse is None else (rmse, *quantiles)


def train_champion(staged: DataFrame, registry: str, kinds: tuple[str, ...] = tuple(REGRESSORS)) -> DataFrame:
    """Fit price models on staged sale listings and store the champion below ``registry``.

    The holdout is a fifth of the listings, chosen by ``listing_id`` alone.  The
    valuation rule is the incumbent; a fitted model replaces it only with a
    lower holdout RMSE.  Returns the stored record.  Without enough listings to
    fit or test a model the rule stays champion.
    """
    spark = staged.sparkSession
    sales = staged.filter("listing_type = 'sale'")
    rows = home_features(sales, "listing_id", F.col("price").cast("double").alias("label"),
                         rule_price().alias("rule")).withColumn("held_out", holdout_flag("listing_id")).persist()
    try:
        holdout, training = rows.filter("held_out"), rows.filter("not held_out")
        incumbent = holdout_errors(holdout.withColumnRenamed("rule", "prediction"))
        best = (RULE_NAME, RULE_VERSION, None, "{}", *incumbent)
        usable = not training.isEmpty() and not holdout.isEmpty()
        for kind in kinds if usable else ():
            regressor = REGRESSORS[kind]()
            fitted = price_pipeline(regressor).fit(training)
            errors = holdout_errors(fitted.transform(holdout))
            if errors[0] < best[4]:
                version = uuid.uuid4().hex[:12]
                path = f"{registry}/pipelines/{kind}-{version}"
                fitted.write().save(path)
                parameters = {p.name: v for p, v in regressor.extractParamMap().items()}
                best = (kind, version, path, json.dumps(parameters, default=str), *errors)
        name, version, path, parameters, rmse, low, high = best
        record = spark.createDataFrame(
            [(name, version, path, parameters, rmse, incumbent[0], low, high)], RECORD)
        return spark.read.parquet(store.write_snapshot(record, f"{registry}/champion"))
    finally:
        rows.unpersist()


def stored_champion(spark: SparkSession, registry: str) -> DataFrame:
    """The record of the latest stored champion."""
    path = store.current_snapshot(spark, f"{registry}/champion")
    if path is None:
        raise FileNotFoundError(f"no champion is stored below {registry}")
    return spark.read.parquet(path)


def value_with_champion(requests: DataFrame, registry: str) -> DataFrame:
    """Value requests with the stored champion; nothing is trained.

    Requests that lack a required field are ``invalid`` with a reason and have no
    figures; the others get a price and bounds from the champion's holdout errors.
    """
    champion = stored_champion(requests.sparkSession, registry).first()
    checked = validate_requests(requests)
    if champion["pipeline"] is None:
        priced = checked.withColumn("prediction", rule_price())
    else:
        rows = home_features(checked, "request_id", "status", "reason")
        priced = PipelineModel.load(champion["pipeline"]).transform(rows)
    price = F.when(F.col("status") == "ok", F.col("prediction"))
    return priced.select(
        "request_id", "status", "reason", price.alias("predicted_price"),
        (price + champion["error_low"]).alias("confidence_lower"),
        (price + champion["error_high"]).alias("confidence_upper"),
        F.lit(champion["model_name"]).alias("model_name"), F.lit(champion["model_version"]).alias("model_version"),
        F.lit(champion["rmse"]).alias("rmse"), F.lit(champion["incumbent_rmse"]).alias("incumbent_rmse"))
