"""Streams equal their batch forms, across a restart and with replayed rows."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estatelake.operators import marts, trends, upsert
from estatelake.sources.tables import read_named
from estatelake.streaming import daily_stats_stream, price_alerts, upsert_stream
from estatelake.streaming.observations import read_observation_stream

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def landed(spark, odd):
    """The odd observations split into four files arriving one after another."""
    folder = tempfile.mkdtemp(prefix="obs-stream-")
    obs = read_named(spark, odd, "observations")
    parts = obs.withColumn("_part", F.ntile(4).over(Window.orderBy("seq")))
    for i in range(1, 5):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    files = []
    for i in range(1, 5):
        sub = os.path.join(folder, f"part{i}")
        files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    return folder, files, obs


def _arrive(files, upto, target):
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(target, f"obs-{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(f, dst)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_upsert_equals_batch_across_restart(spark, odd, landed):
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="stream-upsert-")
    inbox = os.path.join(state, "inbox")
    listings = read_named(spark, odd, "listings")
    _arrive(files, 2, inbox)
    stream = read_observation_stream(spark, inbox, max_files_per_trigger=1)
    upsert_stream.stream_upsert(spark, listings, stream, os.path.join(state, "store"),
                                os.path.join(state, "ck"), AS_OF)
    _arrive(files, len(files), inbox)
    stream = read_observation_stream(spark, inbox, max_files_per_trigger=1)
    got = upsert_stream.stream_upsert(spark, listings, stream, os.path.join(state, "store"),
                                      os.path.join(state, "ck"), AS_OF)
    want = upsert.upsert_listings(listings, obs.dropDuplicates(), AS_OF)
    assert _rows(got) == _rows(want)


def test_stream_upsert_does_not_depend_on_arrival_order(spark, odd, landed):
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="stream-upsert-late-")
    inbox = os.path.join(state, "inbox")
    listings = read_named(spark, odd, "listings")
    late_first = files[::-1] + files[:1]  # the first file is replayed at the end
    for upto in (1, len(late_first)):
        _arrive(late_first, upto, inbox)
        got = upsert_stream.stream_upsert(
            spark, listings, read_observation_stream(spark, inbox, max_files_per_trigger=1),
            os.path.join(state, "store"), os.path.join(state, "ck"), AS_OF)
    assert _rows(got) == _rows(upsert.upsert_listings(listings, obs, AS_OF))


def test_a_second_run_merges_only_new_changes(spark, odd, landed, monkeypatch):
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="stream-upsert-new-")
    inbox = os.path.join(state, "inbox")
    listings = read_named(spark, odd, "listings")
    merged, merge = [], upsert_stream.merge_changes

    def counted(current, changes, as_of):
        merged.append(changes.agg(F.min("seq")).first()[0])
        return merge(current, changes, as_of)

    monkeypatch.setattr(upsert_stream, "merge_changes", counted)
    for upto in (3, 4, 4):
        _arrive(files, upto, inbox)
        upsert_stream.stream_upsert(
            spark, listings, read_observation_stream(spark, inbox), os.path.join(state, "store"),
            os.path.join(state, "ck"), AS_OF)
    last_file = spark.read.parquet(files[3]).agg(F.min("seq")).first()[0]
    assert merged == [obs.agg(F.min("seq")).first()[0], last_file]


def test_daily_stream_equals_batch_across_restart(spark, landed):
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="daily-stream-")
    inbox = os.path.join(state, "inbox")
    _arrive(files, 3, inbox)
    daily_stats_stream.daily_price_stats_stream(
        spark, read_observation_stream(spark, inbox, max_files_per_trigger=2), state)
    _arrive(files, len(files), inbox)
    got = daily_stats_stream.daily_price_stats_stream(
        spark, read_observation_stream(spark, inbox, max_files_per_trigger=2), state)
    want = marts.daily_price_stats(obs.dropDuplicates())
    assert _rows(got) == _rows(want.select(*got.columns))


def test_price_alerts_equal_batch_across_restart(spark, landed):
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="alerts-")
    inbox = os.path.join(state, "inbox")
    _arrive(files, 1, inbox)
    price_alerts.price_change_alerts(spark, read_observation_stream(spark, inbox), state, 5.0)
    _arrive(files, len(files), inbox)
    got = price_alerts.price_change_alerts(
        spark, read_observation_stream(spark, inbox, max_files_per_trigger=1), state, 5.0)
    want = price_alerts.with_alert(trends.price_changes(obs), 5.0)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_streams_read_tables_of_part_files(spark, sf001, tmp_path):
    from estatelake.plans import stream_jobs
    for name in ["observations", "listings"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    from_file = stream_jobs.price_change_alerts_job(spark, sf001)
    from_folder = stream_jobs.price_change_alerts_job(spark, str(tmp_path))
    assert from_file.count() > 0
    assert from_file.exceptAll(from_folder).count() == from_folder.exceptAll(from_file).count() == 0


def test_days_are_utc_days_in_any_session(spark, sf001):
    from estatelake.plans import report_jobs
    expected = {tuple(r) for r in report_jobs.daily_price_stats_job(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert {tuple(r) for r in report_jobs.daily_price_stats_job(spark, sf001).collect()} == expected


def test_later_runs_compute_only_listings_and_days_observed_anew(spark, landed, monkeypatch):
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="incremental-")
    inbox = os.path.join(state, "inbox")
    seen = {"listings": [], "days": []}
    changes, daily = price_alerts.price_changes, daily_stats_stream.daily_price_stats

    def counted_changes(rows):
        seen["listings"].append(rows.select("source", "source_id").distinct().count())
        return changes(rows)

    def counted_days(rows, approx):
        seen["days"].append(rows.select(F.to_date("scraped_at")).distinct().count())
        return daily(rows, approx=approx)

    monkeypatch.setattr(price_alerts, "price_changes", counted_changes)
    monkeypatch.setattr(daily_stats_stream, "daily_price_stats", counted_days)
    for upto in (3, 4, 4):
        _arrive(files, upto, inbox)
        stream = read_observation_stream(spark, inbox)
        events = price_alerts.price_change_alerts(spark, stream, os.path.join(state, "alerts"), 5.0)
        days = daily_stats_stream.daily_price_stats_stream(spark, stream, os.path.join(state, "days"))
    first, last = spark.read.parquet(*files[:3]), spark.read.parquet(files[3])
    assert seen == {"listings": [f.select("source", "source_id").distinct().count() for f in (first, last)],
                    "days": [f.select(F.to_date("scraped_at")).distinct().count() for f in (first, last)]}
    assert _rows(events) == _rows(price_alerts.with_alert(changes(obs), 5.0))
    assert _rows(days) == _rows(marts.daily_price_stats(obs.dropDuplicates()).select(*days.columns))


def test_rows_of_a_run_that_died_count_in_the_next(spark, landed, monkeypatch):
    from estatelake.sources import store
    _, files, obs = landed
    state = tempfile.mkdtemp(prefix="died-")
    inbox = os.path.join(state, "inbox")
    forms = {
        "alerts": (price_alerts.price_change_alerts, price_alerts.with_alert(trends.price_changes(obs), 5.0)),
        "days": (daily_stats_stream.daily_price_stats_stream, marts.daily_price_stats(obs.dropDuplicates())),
    }

    def dies(df, root):
        raise RuntimeError("stopped before the snapshot")

    for name, (run, want) in forms.items():
        folder = os.path.join(state, name)
        _arrive(files, 2, inbox + name)
        run(spark, read_observation_stream(spark, inbox + name), folder)
        _arrive(files, 4, inbox + name)
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(store, "write_snapshot", dies)
            run(spark, read_observation_stream(spark, inbox + name), folder)
        got = run(spark, read_observation_stream(spark, inbox + name), folder)
        assert _rows(got) == _rows(want.select(*got.columns))
