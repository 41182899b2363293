"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (columns a, b): id, component.

    Each round an id takes the smallest label among its neighbours' and then
    that label's own label, which halves the distances; rounds end when no
    label changes.  Labels are written to the shared work folder after each
    round, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    out = work_dir(spark, "components")
    links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .filter("a <> b").distinct().write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")) \
        .write.parquet(f"{out}/labels-0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{out}/labels-{step}").select("id", "component")
        near = (edges.join(labels.withColumnsRenamed({"id": "b", "component": "of_b"}), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("of_b").alias("near")))
        lowest = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                F.least("component", "near").alias("next"))
        jump = labels.withColumnsRenamed({"id": "next", "component": "further"})
        step += 1
        lowest.join(jump, "next", "left").select(
            "id", "old", F.least("next", "further").alias("component")).write.parquet(f"{out}/labels-{step}")
        written = spark.read.parquet(f"{out}/labels-{step}")
        if written.filter("old <> component").isEmpty():
            return written.select("id", "component")
