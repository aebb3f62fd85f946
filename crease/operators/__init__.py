"""Reusable DataFrame operators: top-1 per key, totals, profiling, resampling."""

from crease.operators.ordering import asc, asc_nulls_last, best_row_per_key, desc_nan_high_null_low, smallest_rate
from crease.operators.profiling import describe_columns, null_counts
from crease.operators.relational import distinct_rows, partition_total, sql_over_tables
from crease.operators.resampling import bootstrap_mean_interval

__all__ = [
    "asc",
    "asc_nulls_last",
    "best_row_per_key",
    "bootstrap_mean_interval",
    "desc_nan_high_null_low",
    "describe_columns",
    "distinct_rows",
    "null_counts",
    "partition_total",
    "smallest_rate",
    "sql_over_tables",
]
