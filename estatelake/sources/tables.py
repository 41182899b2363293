"""Strict table readers.

Every table is read with a declared schema.  A file whose columns or types
differ from it is rejected before any row is read: a silent cast would hide
drift in the loaders that write these files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.schemas import TABLE_DDL, struct


class SchemaDriftError(ValueError):
    """A table's stored schema differs from its declared one."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def schema_differences(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Human-readable differences between two schemas (names and types, in order)."""
    problems = []
    have = dict(_shape(actual))
    want = dict(_shape(expected))
    for name, typ in want.items():
        if name not in have:
            problems.append(f"missing column {name} {typ}")
        elif have[name] != typ:
            problems.append(f"column {name} is {have[name]}, expected {typ}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name} {have[name]}")
    return problems


def require_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail on schema drift; otherwise return the columns in declared order."""
    problems = schema_differences(df.schema, expected)
    if problems:
        raise SchemaDriftError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, ddl: str, what: str | None = None,
               file_order: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` and check it against the DDL schema.

    With ``file_order`` the rows also carry their (file, row index) position
    under that column name, for operators whose rule is "first in file order".
    Dates of the platform are UTC dates, so the session is set to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(path)
    checked = require_schema(df, struct(ddl), what or path)
    if file_order is None:
        return checked
    return df.select(*checked.columns, F.struct(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("r")).alias(file_order))


def read_named(spark: SparkSession, root: str, name: str,
               file_order: str | None = None) -> DataFrame:
    """Read one of the platform's tables from a folder of ``<name>.parquet`` files."""
    return read_table(spark, table_path(root, name), TABLE_DDL[name], name, file_order)
