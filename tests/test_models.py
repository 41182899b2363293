"""Price models: holdout laws, accuracy against the mean, scoring bounds, promotion."""

import pytest
from pyspark.sql import functions as F

from estatelake.operators import models
from estatelake.plans import model_jobs


@pytest.fixture(scope="module")
def trained(spark, sf001):
    train, names = model_jobs._training(spark, sf001)
    train = train.persist()
    table, fitted = models.train_price_models(train, names, "test")
    return train, names, table.collect(), fitted


def test_holdout_laws(trained):
    train, _, rows, _ = trained
    labelled = train.filter(F.col("label") > 0).count()
    for r in rows:
        assert r["train_rows"] + r["holdout_rows"] == labelled
        assert 0.15 <= r["holdout_rows"] / labelled <= 0.25
        assert r["rmse"] < r["baseline_rmse"] and r["r2"] > 0


def test_holdout_depends_on_property_only(spark):
    df = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "property_id string")
    flags = df.select("property_id", models.holdout_flag().alias("h")).distinct().collect()
    assert len({r["property_id"] for r in flags}) == len(flags)


def test_scores_within_bounds_and_deterministic(spark, trained):
    train, names, _, fitted = trained
    champion = models.champion_of(fitted)
    scored = models.score_listings(champion, train, names, "2025-01-01 00:00:00")
    bad = scored.filter((F.col("confidence_lower") > F.col("predicted_price")) |
                        (F.col("predicted_price") > F.col("confidence_upper"))).count()
    assert bad == 0 and scored.count() == train.count()
    row = scored.first()
    assert 0 < len(row["feature_importance"]) <= 10
    assert all(v >= 0 for v in row["feature_importance"].values())
    assert set(row["model_metrics"]) == {"rmse", "mae", "r2", "mape"}


def test_linear_model_recovers_a_linear_rule(spark):
    rows = [(f"p{i}", float(1000 * (i % 50) + 3 * (i % 7)), [float(i % 50), float(i % 7)])
            for i in range(600)]
    train = spark.createDataFrame(rows, "property_id string, label double, features array<double>")
    table, fitted = models.train_price_models(train, ["a", "b"], "t", kinds=("linear_regression",))
    assert table.first()["rmse"] < 1e-3
    coef = fitted[0].model.stages[-1].coefficients.toArray()
    assert coef[0] > 0 and coef[1] > 0


def test_champion_promotion(spark):
    m = spark.createDataFrame([("h", "old", 10.0), ("h", "new", 10.0)],
                              "model_name string, model_version string, rmse double")
    rows = {r["model_version"]: r for r in models.select_champion(m, "old", "new").collect()}
    assert rows["old"]["is_champion"] and not rows["new"]["promoted"]
    m2 = spark.createDataFrame([("h", "old", 10.0), ("h", "new", 9.0)],
                               "model_name string, model_version string, rmse double")
    rows = {r["model_version"]: r for r in models.select_champion(m2, "old", "new").collect()}
    assert rows["new"]["is_champion"] and rows["new"]["promoted"]


def test_stored_champion_scores_without_training(spark, sf001, tmp_path, monkeypatch):
    first = model_jobs.score_listings_job(spark, sf001, models_root=str(tmp_path))
    monkeypatch.setattr(models, "train_price_models", None)
    again = model_jobs.score_listings_job(spark, sf001, models_root=str(tmp_path))
    columns = ["property_id", "model_name", "predicted_price", "confidence_lower", "confidence_upper"]
    assert first.count() > 0 and first.select(columns).exceptAll(again.select(columns)).isEmpty()
