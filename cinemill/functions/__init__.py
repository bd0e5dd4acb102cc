"""Column expressions shared by the operators (all built from pyspark.sql.functions)."""

from cinemill.functions.columns import (
    WHITESPACE_CLASS,
    exact_units,
    half_up_mean,
    half_up_mean_int,
    half_up_mean_int_sql,
    half_up_mean_sql,
    half_up_ratio,
    nan_to_null,
)

__all__ = [
    "WHITESPACE_CLASS",
    "exact_units",
    "half_up_mean",
    "half_up_mean_int",
    "half_up_mean_int_sql",
    "half_up_mean_sql",
    "half_up_ratio",
    "nan_to_null",
]
