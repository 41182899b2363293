"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns packed pieces.  ``run`` writes the result of
every stage to the shared work folder and reads it back for the next one, so a
failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import additive_model, decontamination, near_duplicates, packing, passages
from estatelake.session import work_dir
from estatelake.sources.tables import table_path


def shielded(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, all other columns in one, so that no result column can clash with them."""
    return docs.select("doc_id", "text", F.struct(F.lit(1).alias("doc_id"), *[
        c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def unshielded(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select([c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = additive_model.fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    scored = additive_model.score_quality(shielded(docs), model)
    return unshielded(scored.filter(F.col("score") >= additive_model.KEEP_SCORE), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, size=5, percent=80)
    return docs.join(groups.filter("doc_id <> component_id"), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document already has."""
    return passages.remove_passages(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions or answers."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_contamination(shielded(docs), benchmark)
    return unshielded(found.filter("not contaminated"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return packing.pack_with_vocabulary(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
