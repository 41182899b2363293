"""Price models tested as they would have been used: fitted on the past, judged on the following month."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.champion import REGRESSORS, RULE_NAME, home_features, price_pipeline
from estatelake.operators.models import regression_metrics
from estatelake.operators.valuation import rule_price

FITTED_NAME = "fitted"


def backtest(staged: DataFrame, months: list[datetime.date], kind: str = "linear_regression") -> DataFrame:
    """Errors of the valuation rule and of a model fitted anew for each month.

    A month's model sees sale listings scraped before the month begins and
    nothing else: codes of cities and types and fill-in means are part of the
    fitted pipeline.  ``baseline_rmse`` is the error of always predicting the
    mean price of the training rows.  Months without training or test rows have
    no result.  Months are fitted one after the other, each by the whole cluster.
    """
    rows = home_features(staged.filter("listing_type = 'sale'"), F.date_trunc("month", "scraped_at").cast("date").alias("month"),
                         F.col("price").cast("double").alias("label"), rule_price().alias("rule")).persist()
    try:
        sizes = {r["month"]: r for r in rows.groupBy("month").agg(F.count("*").alias("n"), F.sum("label").alias("total")).collect()}
        results = []
        for month in months:
            past = [r for m, r in sizes.items() if m < month]
            if not past or month not in sizes:
                continue
            test, n = rows.filter(F.col("month") == F.lit(month)), sum(r["n"] for r in past)
            fitted = price_pipeline(REGRESSORS[kind]()).fit(rows.filter(F.col("month") < F.lit(month)))
            predictions = fitted.transform(test).select("label", F.explode(F.create_map(
                F.lit(RULE_NAME), "rule", F.lit(FITTED_NAME), "prediction")).alias("model_name", "predicted"))
            mean = sum(r["total"] for r in past) / n
            metrics = regression_metrics(predictions, ["model_name"], actual="label")
            baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("label") - mean, 2)))).first()[0]
            results += [(r["model_name"], month, n, r["n"], r["rmse"], r["mae"], r["mape"], baseline)
                        for r in metrics.collect()]
        return staged.sparkSession.createDataFrame(
            results, "model_name string, test_month date, train_rows bigint, test_rows bigint, rmse double, mae double, "
                     "mape double, baseline_rmse double")
    finally:
        rows.unpersist()
