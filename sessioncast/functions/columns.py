"""Built-in column expressions used across the feature and metric operators.

Everything here stays JVM-side: array higher-order functions over the small
per-session prefix arrays, and plain arithmetic.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_values(arr: Column, name: str) -> Column:
    """The values of one struct field across an array of structs, in order."""
    return F.transform(arr, lambda x: x[name])


def non_null(arr: Column) -> Column:
    return F.filter(arr, lambda v: v.isNotNull())


def array_first(arr: Column) -> Column:
    """First element, or null for an empty array."""
    return F.try_element_at(arr, F.lit(1))


def array_last(arr: Column) -> Column:
    """Last element, or null for an empty array."""
    return F.try_element_at(arr, F.lit(-1))


def array_sum(arr: Column) -> Column:
    """Sum of a double array; 0.0 for an empty array."""
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def array_mean(arr: Column) -> Column:
    """Mean of a double array; null for an empty array."""
    return F.when(F.size(arr) > 0, array_sum(arr) / F.size(arr))


def array_median(arr: Column) -> Column:
    """Exact median of a non-null double array, the mean of the two middle
    values for an even count; null for an empty array."""
    s = F.array_sort(arr)
    n = F.size(s)
    lo = F.try_element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.try_element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, lo).otherwise((lo + hi) / 2)


def array_stddev_samp(arr: Column) -> Column:
    """Sample standard deviation (divisor n - 1); null below two values."""
    n = F.size(arr)
    mean = array_sum(arr) / n
    ss = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, v: acc + (v - mean) * (v - mean))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as a double, or ``default`` when den is zero or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, keeping microsecond fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_hour(ts: Column) -> Column:
    """Hour 0..23 in UTC, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Weekday in UTC with Monday = 0 .. Sunday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def readable_feature_name(name: Column) -> Column:
    """Readable label of an encoded feature name.

    In this order: drop every 'num__' and 'cat__'; 'action_count_' becomes
    'count: ' and 'action_rate_' becomes 'rate: '; every '_' becomes a space.
    """
    out = F.replace(name, F.lit("num__"), F.lit(""))
    out = F.replace(out, F.lit("cat__"), F.lit(""))
    out = F.replace(out, F.lit("action_count_"), F.lit("count: "))
    out = F.replace(out, F.lit("action_rate_"), F.lit("rate: "))
    return F.replace(out, F.lit("_"), F.lit(" "))
