"""Reading scrape observations as a stream, and logging them for results that are kept up to date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.schemas import OBSERVATIONS_DDL, struct
from estatelake.sources import store


def read_observation_stream(spark: SparkSession, folder: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(struct(OBSERVATIONS_DDL))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(stream_writer) -> None:
    """Start a stream with ``availableNow`` and wait until everything available is processed."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def log_to_end(stream: DataFrame, state_dir: str, results: str, month: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append a stream to its observation log; return all logged rows, and those not yet in ``results``.

    Rows are logged under the latest snapshot of ``results`` that they follow.
    They count as new until the next snapshot is committed, so a run that died
    before that loses nothing.  A micro-batch that runs again is logged twice;
    readers count exact copies once.  With ``month``, a column of the stream,
    the log is laid out by it and each month is written by several tasks.
    """
    spark = stream.sparkSession
    after = os.path.basename(store.current_snapshot(spark, results) or "start")
    log = os.path.join(state_dir, "observation_log")

    def append(rows: DataFrame) -> None:
        if month:
            rows = rows.repartitionByRange(month, F.hash("seq"))
        rows.write.mode("append").partitionBy(*([month] if month else [])).parquet(f"{log}/after={after}")

    append(spark.createDataFrame([], stream.schema))
    run_to_end(stream.writeStream.foreachBatch(lambda rows, epoch: append(rows))
               .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    schema = T.StructType([*stream.schema.fields, T.StructField("after", T.StringType())])
    seen = spark.read.schema(schema).parquet(log)
    return seen.drop("after"), seen.filter(F.col("after") == after).drop("after")
