"""Property-market analytics on Spark.

Operators take and return DataFrames; ``plans`` wires them into the scheduled
jobs of the platform (scrape loads, statistics collection, quality gates,
rollups, features, models and reports).
"""

__all__ = ["session", "schemas"]
