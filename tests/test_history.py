"""History tables: listing versions, market metrics per day, and the price forecast."""

import pytest
from pyspark.sql import functions as F

from estatelake.operators import history
from estatelake.plans import report_jobs, store_jobs
from estatelake.sources.tables import read_named
from oracle import compare


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (store_jobs.listing_snapshots_job, store_jobs.LISTING_SNAPSHOTS_SQL),
    (report_jobs.price_forecast_job, report_jobs.PRICE_FORECAST_SQL)])
def test_equals_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert compare(job(spark, root), sql, root) == []


def test_late_observations_find_their_place(spark, odd, tmp_path):
    seen = read_named(spark, odd, "observations")
    late = F.col("seq") % 3 == 0
    history.update_history(seen.filter(~late), str(tmp_path))
    assert same_rows(history.update_history(seen.filter(late), str(tmp_path)), history.listing_snapshots(seen))


def test_each_day_of_the_metrics_history_equals_its_snapshot(spark, odd, tmp_path):
    table = str(tmp_path / "metrics")
    report_jobs.market_metrics_history_job(spark, odd, "2024-12-28 00:00:00", "2024-12-31 00:00:00", table)
    again = report_jobs.market_metrics_history_job(spark, odd, "2024-12-31 00:00:00", "2025-01-01 00:00:00", table)
    assert spark.read.parquet(table).select("metric_date").distinct().count() == 5
    one = report_jobs.market_metrics_job(spark, odd)
    doubles = [c for c, t in one.dtypes if t == "double"]

    def rounded(df):
        return df.select(*[F.round(c, 6).alias(c) if c in doubles else c for c in one.columns])

    assert same_rows(rounded(again.filter("metric_date = '2025-01-01'")), rounded(one))
