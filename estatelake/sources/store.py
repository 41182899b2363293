"""Writing the listings store.

Plain Parquet cannot be updated in place, so every change of the store is a new
snapshot folder; readers keep using the previous snapshot until the new one is
committed.  The weekly layout puts rows in one folder per Monday-starting week
of ``scraped_at`` so that time filters prune whole folders.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def week_start(ts) -> Column:
    """The Monday (UTC date) that starts the week of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", c))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


_VERSION = re.compile(r"^v(\d{8})$")


def _versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            versions.append(int(m.group(1)))
    return sorted(versions)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot below ``root`` and return its path.

    The new folder never coincides with the one being read, and it only counts
    as committed once Spark has written its success marker, so a job that dies
    half-way leaves the previous snapshot current and its folder unused.
    """
    spark = df.sparkSession
    versions = _versions(spark, root, committed=False)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v{nxt:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the latest committed snapshot below ``root``, if any."""
    return next(reversed(snapshots(spark, root)), None)


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of all committed snapshots below ``root``, oldest first."""
    return [f"{root.rstrip('/')}/v{version:08d}" for version in _versions(spark, root)]


def with_scraped_week(df: DataFrame) -> DataFrame:
    return df.withColumn("scraped_week", week_start("scraped_at"))


WEEKLY_SORT_COLUMNS = ["city", "postal_code", "price"]


def write_weekly_partitions(df: DataFrame, path: str, files_per_week_hint: int | None = None) -> str:
    """Write listings into one folder per ``scraped_week``, sorted on the lookup columns.

    Rows are range-partitioned on (week, city, postal code, price): a large week
    is split over several tasks, and every output file holds a contiguous,
    sorted slice of its week.
    """
    weekly = with_scraped_week(df)
    n = files_per_week_hint or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (weekly.repartitionByRange(n, "scraped_week", *WEEKLY_SORT_COLUMNS)
     .sortWithinPartitions("scraped_week", *WEEKLY_SORT_COLUMNS)
     .write.mode("errorifexists").partitionBy("scraped_week").parquet(path))
    return path


def retention_cutoff(as_of, keep: str) -> Column:
    """``as_of - keep`` where ``keep`` is an interval text such as '1 year' or '2 years'."""
    return F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {keep}")


def apply_retention(df: DataFrame, as_of, keep: str = "2 years") -> DataFrame:
    """Keep whole weeks that reach past the cutoff; weeks wholly before it are dropped.

    On a frame read from the weekly layout the predicate is on the partition
    column, so expired folders are never listed or read.
    """
    weekly = df if "scraped_week" in df.columns else with_scraped_week(df)
    cutoff = retention_cutoff(as_of, keep)
    return weekly.filter(F.date_add("scraped_week", 7).cast("timestamp") > cutoff)


def expired_weeks(spark: SparkSession, path: str, as_of, keep: str) -> list[str]:
    """Week folders of a weekly layout that lie wholly before the cutoff."""
    cutoff = spark.range(1).select(
        retention_cutoff(as_of, keep).cast("string").alias("c")).first()["c"]
    cutoff_dt = datetime.datetime.fromisoformat(cutoff)
    fs, hroot, _ = _fs(spark, path)
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("scraped_week="):
            week = datetime.datetime.strptime(name.split("=", 1)[1], "%Y-%m-%d")
            if week + datetime.timedelta(days=7) <= cutoff_dt:
                out.append(status.getPath().toString())
    return out


def remove_own_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this job wrote itself earlier in the same run."""
    for p in paths:
        fs, hp, _ = _fs(spark, p)
        fs.delete(hp, True)


def replace_day_partitions(spark: SparkSession, fresh: DataFrame, path: str,
                           first_day: datetime.date, last_day: datetime.date) -> None:
    """Replace the ``day=`` folders from ``first_day`` to ``last_day`` of a table at ``path``.

    Days present in ``fresh`` are overwritten with dynamic partition overwrite;
    days in the range that ``fresh`` lacks are removed, because an overwrite
    never clears a partition it has no rows for.
    """
    fresh.repartitionByRange("day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    written = {r["day"] for r in fresh.select("day").distinct().collect()}
    fs, hroot, jvm = _fs(spark, path)
    stale = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("day="):
            day = datetime.date.fromisoformat(name.split("=", 1)[1])
            if first_day <= day <= last_day and day not in written:
                stale.append(status.getPath().toString())
    remove_own_folders(spark, stale)
