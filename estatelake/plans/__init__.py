"""Jobs: the platform's scheduled and ad-hoc runs over a folder of tables.

Each job takes a session and the folder that holds the platform's tables as
``<name>.parquet`` and returns its result as a DataFrame.  Jobs that maintain
tables write them below the session's ``spark.checkpoint.dir``.  Module
constants hold the parameters of the standard runs; reference SQL beside a job
states the same result for DuckDB over the same tables.
"""

# Reporting date of the standard runs.
AS_OF = "2025-01-01 00:00:00"
