"""Effect-table jobs over the model_effects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessioncast.operators import effects as fx
from sessioncast.sources.tables import read_model_effects

# DuckDB text of the readable-name rule, shared by the reference queries.
_READABLE = (
    "replace(replace(replace(replace(replace(feature, 'num__', ''), 'cat__', ''), "
    "'action_count_', 'count: '), 'action_rate_', 'rate: '), '_', ' ')"
)

READABLE_FEATURE_NAMES_SQL = f"SELECT DISTINCT feature, {_READABLE} AS readable FROM model_effects"

COEFFICIENT_EFFECTS_SQL = f"""
SELECT model_name, feature AS encoded, {_READABLE} AS feature, value, abs(value) AS abs_value, effect_type,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY abs(value) DESC, feature) AS INTEGER) AS rank
FROM model_effects
"""

TOP_EFFECTS_SQL = f"SELECT * FROM ({COEFFICIENT_EFFECTS_SQL}) WHERE rank <= 14"

SIGNED_TOP_EFFECTS_SQL = f"""
WITH base AS (
  SELECT model_name, feature AS encoded, {_READABLE} AS feature, value, effect_type,
         row_number() OVER (PARTITION BY model_name ORDER BY value DESC, feature) AS rt,
         row_number() OVER (PARTITION BY model_name ORDER BY value ASC, feature) AS rb
  FROM model_effects
), stacked AS (
  SELECT model_name, 'top' AS side, encoded, feature, value, effect_type FROM base WHERE rt <= 14
  UNION ALL
  SELECT model_name, 'bottom', encoded, feature, value, effect_type FROM base WHERE rb <= 14
)
SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY value, side, encoded) AS INTEGER) AS position
FROM stacked
"""


def readable_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Readable labels of the encoded feature names."""
    return fx.readable_names(read_model_effects(spark, folder))


def coefficient_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's effects with readable names, ranked by magnitude."""
    return fx.ranked_effects(read_model_effects(spark, folder))


def top_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 largest effects by magnitude for each model."""
    return fx.top_effects(read_model_effects(spark, folder))


def signed_top_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 most positive and 14 most negative effects per model, stacked."""
    return fx.signed_top_effects(read_model_effects(spark, folder))
