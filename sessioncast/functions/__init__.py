"""Column expressions shared by the operators."""

from sessioncast.functions.columns import (
    array_first,
    array_last,
    array_mean,
    array_median,
    array_stddev_samp,
    array_sum,
    field_values,
    non_null,
    readable_feature_name,
    safe_ratio,
    seconds_between,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "array_first",
    "array_last",
    "array_mean",
    "array_median",
    "array_stddev_samp",
    "array_sum",
    "field_values",
    "non_null",
    "readable_feature_name",
    "safe_ratio",
    "seconds_between",
    "utc_hour",
    "utc_weekday",
]
