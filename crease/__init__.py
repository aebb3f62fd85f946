"""crease: scorecard analytics for a T20 league on Spark.

Every analysis is a lazy function from DataFrames to a DataFrame, built from
Spark's own operators so that Catalyst plans, prunes and partitions the work.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming", "tables"]
