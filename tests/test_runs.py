"""Laws of the scheduled runs on the sample tables."""
from estatelake.operators import extract
from estatelake.plans import extraction_jobs, quality_jobs
from estatelake.sources.tables import read_named


def test_basic_ingest_laws(spark, sf001):
    rows = extraction_jobs.basic_scrape_ingest(spark, sf001).collect()
    assert all(r["cards"] >= r["inserted"] + r["updated"] >= 0 for r in rows)
    pages = extract.cut_pagination(read_named(spark, sf001, "search_pages"), 10)
    assert sorted(r["city"] for r in rows) == sorted(r["city"] for r in pages.select("city").distinct().collect())


def test_quality_gate_records_metric(spark, sf001):
    row = quality_jobs.quality_gate_run(spark, sf001).first()
    assert row["passed"] == (row["duplicates"] <= 100)


def test_quality_gate_fails_the_run_on_too_many_duplicates(spark, data_root):
    import pytest
    from estatelake.operators.quality import QualityGateError
    with pytest.raises(QualityGateError):
        quality_jobs.quality_gate_run(spark, f"{data_root}/sf0.1", enforce=True)
    assert not quality_jobs.quality_gate_run(spark, f"{data_root}/sf0.1").first()["passed"]
