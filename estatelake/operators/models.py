"""Price models: training with a deterministic holdout, evaluation, promotion, scoring.

Training uses Spark ML pipelines (impute, assemble, scale, regress), so fitting
is distributed over the training set.  The holdout is chosen by a hash of the
property id alone: reruns agree, and all rows of a property fall on one side.
Metrics are DataFrame aggregations; R² uses the label mean of each group from
a first pass, so no window ever spans a whole group.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.sources import store

HOLDOUT_PCT = 20

# Predictors derived from the label itself; models must not see them.
LABEL_DERIVED = ("price_per_m2", "price_vs_market")


def holdout_flag(key: str = "property_id", pct: int = HOLDOUT_PCT):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < pct


def explode_features(train: DataFrame, names: list[str]) -> DataFrame:
    """Spread the ``features`` array into named columns."""
    return train.select("property_id", "label",
                        *[F.col("features")[i].alias(n) for i, n in enumerate(names)])


def _pipeline(kind: str, inputs: list[str]) -> Pipeline:
    filled = [f"{c}__f" for c in inputs]
    stages = [Imputer(inputCols=inputs, outputCols=filled, strategy="mean"),
              VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep")]
    if kind == "linear_regression":
        stages += [StandardScaler(inputCol="_raw", outputCol="_vec", withMean=True, withStd=True),
                   LinearRegression(featuresCol="_vec", labelCol="label", predictionCol="prediction",
                                    regParam=0.0, maxIter=100)]
    elif kind == "gbt_regression":
        stages += [GBTRegressor(featuresCol="_raw", labelCol="label", predictionCol="prediction",
                                maxIter=20, maxDepth=4, seed=7)]
    else:
        raise ValueError(f"unknown model kind {kind}")
    return Pipeline(stages=stages)


def regression_metrics(pred: DataFrame, keys=("model_name", "model_version"),
                       actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MAE, RMSE, R² and MAPE per group of keys."""
    keys = list(keys)
    means = pred.groupBy(*keys).agg(F.avg(actual).alias("_mean"))
    err = F.col(actual) - F.col(predicted)
    joined = pred.join(means, keys, "left")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (1 - F.try_divide(F.sum(err * err), F.sum(F.pow(F.col(actual) - F.col("_mean"), 2))))
        .alias("r2"),
        (100 * F.avg(F.try_divide(F.abs(err), F.col(actual)))).alias("mape"))


class TrainedModel:
    """A fitted pipeline with its name, version, predictor names and holdout metrics."""

    def __init__(self, name: str, version: str, model: PipelineModel, inputs: list[str],
                 metrics: dict, residual_bounds: tuple[float, float]):
        self.name = name
        self.version = version
        self.model = model
        self.inputs = inputs
        self.metrics = metrics
        self.residual_bounds = residual_bounds

    def importances(self, top: int = 10) -> dict:
        """At most ``top`` non-negative, normalised predictor weights."""
        last = self.model.stages[-1]
        if hasattr(last, "featureImportances"):
            raw = [float(x) for x in last.featureImportances.toArray()]
        else:
            raw = [abs(float(x)) for x in last.coefficients.toArray()]
        total = sum(raw) or 1.0
        pairs = sorted(zip(self.inputs, [r / total for r in raw]), key=lambda p: (-p[1], p[0]))
        return {k: v for k, v in pairs[:top]}


def store_model(spark: SparkSession, model: TrainedModel, root: str) -> None:
    """Store a model below ``root``; it becomes the one that ``stored_model`` returns."""
    path = f"{root}/pipelines/{model.name}-{model.version}-{uuid.uuid4().hex[:8]}"
    model.model.write().save(path)
    record = spark.createDataFrame([(model.name, model.version, path, model.inputs, model.metrics, *model.residual_bounds)],
                                   "name string, version string, path string, inputs array<string>, "
                                   "metrics map<string,double>, low double, high double")
    store.write_snapshot(record, f"{root}/latest")


def stored_model(spark: SparkSession, root: str) -> TrainedModel | None:
    """The model stored last below ``root``, ready to score, or None."""
    path = store.current_snapshot(spark, f"{root}/latest")
    if path is None:
        return None
    r = spark.read.parquet(path).first()
    return TrainedModel(r["name"], r["version"], PipelineModel.load(r["path"]), r["inputs"], r["metrics"],
                        (r["low"], r["high"]))


def train_price_models(train: DataFrame, names: list[str], version: str,
                       kinds=("linear_regression", "gbt_regression"),
                       exclude=LABEL_DERIVED) -> tuple[DataFrame, list[TrainedModel]]:
    """Fit each model kind on the training share and measure it on the holdout.

    Returns one metrics row per model (rows used, holdout RMSE/MAE/R²/MAPE and
    the RMSE of predicting the training mean) and the fitted models.
    """
    spark = train.sparkSession
    inputs = [n for n in names if n not in exclude]
    rows = explode_features(train.filter(F.col("label") > 0), names).withColumn(
        "_holdout", holdout_flag())
    fit_rows = rows.filter(~F.col("_holdout"))
    hold_rows = rows.filter(F.col("_holdout"))
    counts = rows.agg(F.count_if(~F.col("_holdout")).alias("t"), F.count_if(F.col("_holdout")).alias("h"),
                      F.avg(F.when(~F.col("_holdout"), F.col("label"))).alias("m")).first()
    mean_label = counts["m"]
    baseline = hold_rows.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean_label), 2))).alias("b")) \
        .first()["b"]
    present = fit_rows.agg(*[F.count(c).alias(c) for c in inputs]).first()
    inputs = [c for c in inputs if present[c]]
    results, models = [], []
    for kind in kinds:
        fitted = _pipeline(kind, inputs).fit(fit_rows)
        scored = fitted.transform(hold_rows).select(
            F.lit(kind).alias("model_name"), F.lit(version).alias("model_version"),
            F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
        m = regression_metrics(scored).first()
        q = scored.agg(F.percentile_approx(F.col("actual") - F.col("predicted"), [0.05, 0.95],
                                           10_000).alias("q")).first()["q"]
        bounds = (float(q[0]), float(q[1])) if q else (0.0, 0.0)
        metrics = {"rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"], "mape": m["mape"]}
        models.append(TrainedModel(kind, version, fitted, inputs, metrics, bounds))
        results.append((kind, version, int(counts["t"]), int(counts["h"]), m["rmse"], m["mae"],
                        m["r2"], m["mape"], float(baseline) if baseline is not None else None))
    table = spark.createDataFrame(results, "model_name string, model_version string, "
                                  "train_rows bigint, holdout_rows bigint, rmse double, mae double, "
                                  "r2 double, mape double, baseline_rmse double")
    return table, models


def champion_of(models: list[TrainedModel]) -> TrainedModel:
    """The model with the lowest holdout RMSE (earlier models win ties)."""
    return sorted(models, key=lambda m: (m.metrics["rmse"], models.index(m)))[0]


def score_listings(model: TrainedModel, train: DataFrame, names: list[str], as_of) -> DataFrame:
    """Predictions for every training-set row with empirical bounds from holdout residuals."""
    lo, hi = model.residual_bounds
    rows = explode_features(train, names)
    scored = model.model.transform(rows)
    p = F.col("prediction")
    metrics = F.create_map(*[x for k, v in model.metrics.items() for x in (F.lit(k), F.lit(v))])
    imp = model.importances(10)
    importance = F.create_map(*[x for k, v in imp.items() for x in (F.lit(k), F.lit(v))])
    return scored.select(
        "property_id", F.lit(model.name).alias("model_name"),
        F.lit(model.version).alias("model_version"),
        p.alias("predicted_price"),
        (p + F.lit(min(lo, 0.0))).alias("confidence_lower"),
        (p + F.lit(max(hi, 0.0))).alias("confidence_upper"),
        F.lit(0.9).alias("prediction_interval"),
        importance.alias("feature_importance"),
        F.lit(as_of).cast("timestamp").alias("prediction_date"),
        metrics.alias("model_metrics"))


def select_champion(model_metrics: DataFrame, incumbent: str, candidate: str) -> DataFrame:
    """Mark the champion version (lowest RMSE, incumbent on ties) and whether the candidate was promoted."""
    ranked = model_metrics.withColumn(
        "_tie", F.when(F.col("model_version") == incumbent, 0).otherwise(1))
    w = Window.partitionBy("model_name").orderBy(F.col("rmse").asc_nulls_last(), "_tie")
    ranked = ranked.withColumn("is_champion", F.row_number().over(w) == 1)
    return ranked.select(
        "model_name", "model_version", "rmse", "is_champion",
        (F.col("is_champion") & (F.col("model_version") == candidate)).alias("promoted"))
