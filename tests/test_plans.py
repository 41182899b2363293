"""Physical plans: filters reach the scan, top-k instead of a full sort, Python only where needed."""

from estatelake.plans import extraction_jobs, report_jobs, store_jobs, stream_jobs


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_is_a_pushed_down_top_k(spark, sf001):
    p = plan(report_jobs.search_listings_job(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "PushedFilters: [IsNotNull(price), IsNotNull(size_m2)" in p
    assert "GreaterThan(price,0.00)" in p


def test_latest_listings_avoids_a_full_sort(spark, sf001):
    p = plan(report_jobs.latest_listings_job(spark, sf001))
    assert "TakeOrderedAndProject" in p and "Exchange rangepartitioning" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(report_jobs.market_overview_recent_job(spark, sf001))
    assert "ReadSchema: struct<city:string,price:decimal(12,2),size_m2:int,scraped_at:timestamp>" in p
    assert "GreaterThanOrEqual(scraped_at" in p


def test_since_filter_reaches_the_scan(spark, sf001):
    assert "GreaterThanOrEqual(scraped_at" in plan(store_jobs.scan_listings_job(spark, sf001))


def test_python_runs_only_for_html_cards(spark, sf001):
    for df in (report_jobs.daily_price_stats_job(spark, sf001), stream_jobs.price_changes_job(spark, sf001),
               extraction_jobs.extract_coordinates_job(spark, sf001)):
        p = plan(df)
        assert "MapInPandas" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "MapInPandas" in plan(extraction_jobs.extract_cards_job(spark, sf001))


def test_weekly_layout_prunes_week_folders(spark, sf001):
    import os
    import tempfile
    from estatelake.sources import store
    from estatelake.sources.tables import read_named
    path = os.path.join(tempfile.mkdtemp(prefix="weekly-"), "listings")
    store.write_weekly_partitions(read_named(spark, sf001, "listings"), path)
    scan = store_jobs.scan_listings(spark, path, since="2024-12-01 00:00:00")
    p = plan(scan)
    assert "PartitionFilters: [isnotnull(scraped_week" in p and "scraped_week#" in p
    full = spark.read.parquet(path)
    assert scan.count() == full.filter("scraped_at >= timestamp'2024-12-01 00:00:00'").count()
    retained = store.apply_retention(full, "2025-01-01 00:00:00", "1 year")
    assert "PartitionFilters" in plan(retained)


def test_aggregations_combine_map_side(spark, sf001):
    p = plan(report_jobs.daily_price_stats_job(spark, sf001))
    assert "partial_count" in p and "partial_avg" in p
    orphans = plan(store_jobs.find_orphans_job(spark, sf001))
    assert "partial_count" in orphans and "LeftAnti" in orphans


def test_price_changes_never_window_a_whole_listing(spark, sf001):
    p = plan(stream_jobs.price_changes_job(spark, sf001))
    windows = [line for line in p.split("\n") if "Window [" in line and "lag(price" in line]
    assert windows and all("_slice" in line for line in windows)
