"""Split and preprocessing jobs: chronological split, fitted statistics and
the encoded design matrix, all fitted on the training split alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import features as feat
from sessioncast.operators import preprocess as pp
from sessioncast.operators.splits import assign_splits, split_summary as summarize_splits
from sessioncast.plans.features import SESSION_FEATURES_CTE, session_features_frame
from sessioncast.session import stored

NUMERIC = feat.NUMERIC_FEATURES
CATEGORICAL = feat.CATEGORICAL_FEATURES

# ---------------------------------------------------------------- reference SQL

_NUM_CAST = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
_NUM_LIST = ", ".join(NUMERIC)
_CAT_LIST = ", ".join(CATEGORICAL)
_NUM_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(NUMERIC))
_CAT_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL))

SPLIT_CTE = SESSION_FEATURES_CTE + """
, ranked AS (
  SELECT frame.*, row_number() OVER (ORDER BY started_at, session_id) - 1 AS pos, count(*) OVER () AS n
  FROM frame
), split_frame AS (
  SELECT ranked.*, CASE WHEN pos < floor(n * CAST(0.70 AS DOUBLE)) THEN 'train'
                        WHEN pos < floor(n * CAST(0.85 AS DOUBLE)) THEN 'validation'
                        ELSE 'test' END AS split
  FROM ranked
), train AS (SELECT * FROM split_frame WHERE split = 'train')
"""

TRAIN_STATS_CTE = SPLIT_CTE + f"""
, num_long AS (
  SELECT * FROM (SELECT session_id, split, {_NUM_CAST} FROM split_frame)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_NUM_LIST}))
), medians AS (
  SELECT feature, quantile_cont(value, 0.5) AS fill_value
  FROM num_long WHERE split = 'train' AND value IS NOT NULL GROUP BY feature
), scaling AS (
  SELECT l.feature, avg(coalesce(l.value, m.fill_value)) AS mean,
         CASE WHEN stddev_pop(coalesce(l.value, m.fill_value)) = 0 THEN 1.0
              ELSE stddev_pop(coalesce(l.value, m.fill_value)) END AS scale
  FROM num_long l JOIN medians m USING (feature) WHERE l.split = 'train' GROUP BY l.feature
), cat_long AS (
  SELECT * FROM (SELECT session_id, split, {_CAT_LIST} FROM split_frame)
  UNPIVOT INCLUDE NULLS (level FOR feature IN ({_CAT_LIST}))
), cat_names AS (SELECT * FROM (VALUES {_CAT_ORDER}) t(feature, ord)),
modes AS (
  SELECT n.feature, first(c.level ORDER BY c.cnt DESC, c.level) AS fill_value
  FROM cat_names n LEFT JOIN (
    SELECT feature, level, count(*) AS cnt FROM cat_long
    WHERE split = 'train' AND level IS NOT NULL GROUP BY feature, level
  ) c USING (feature)
  GROUP BY n.feature
), imputed AS (
  SELECT l.session_id, l.split, l.feature, coalesce(l.level, m.fill_value) AS level
  FROM cat_long l JOIN modes m USING (feature)
), level_counts AS (
  SELECT feature, level, count(*) AS cnt FROM imputed
  WHERE split = 'train' AND level IS NOT NULL GROUP BY feature, level
), levels AS (
  SELECT feature, level,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS INTEGER) AS slot, false AS infrequent
  FROM level_counts WHERE cnt >= 20
  UNION ALL
  SELECT r.feature, r.level,
         CAST((SELECT count(*) FROM level_counts f WHERE f.feature = r.feature AND f.cnt >= 20) AS INTEGER),
         true
  FROM level_counts r WHERE r.cnt < 20
), num_names AS (SELECT * FROM (VALUES {_NUM_ORDER}) t(feature, ord)),
kept AS (
  SELECT n.feature, CAST(row_number() OVER (ORDER BY n.ord) - 1 AS INTEGER) AS slot
  FROM num_names n JOIN medians USING (feature)
), cat_sizes AS (
  SELECT c.feature, c.ord, coalesce(max(l.slot) + 1, 0) AS slots
  FROM cat_names c LEFT JOIN levels l USING (feature) GROUP BY c.feature, c.ord
), cat_offsets AS (
  SELECT feature, (SELECT count(*) FROM kept)
         + coalesce(sum(slots) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
  FROM cat_sizes
), slot_names AS (
  SELECT slot, 'num__' || feature AS name FROM kept
  UNION ALL
  SELECT DISTINCT CAST(o.offs + l.slot AS INTEGER) AS slot,
         CASE WHEN l.infrequent THEN 'cat__' || l.feature || '_infrequent'
              ELSE 'cat__' || l.feature || '_' || l.level END AS name
  FROM levels l JOIN cat_offsets o USING (feature)
)
"""

TIME_SPLIT_SQL = SPLIT_CTE + "SELECT session_id, started_at, split FROM split_frame"

SPLIT_SUMMARY_SQL = SPLIT_CTE + """
SELECT split, count(*) AS sessions,
       strftime(timezone('UTC', min(started_at)), '%Y-%m-%d') AS start,
       strftime(timezone('UTC', max(started_at)), '%Y-%m-%d') AS "end",
       avg(converted) AS conversion_rate
FROM split_frame GROUP BY split
"""

FEATURE_ROLES_SQL = (
    "SELECT feature, role FROM (VALUES "
    + ", ".join(
        f"('{c}', '{'categorical' if c in CATEGORICAL else 'numeric'}')" for c in feat.MODEL_FEATURES
    )
    + ") t(feature, role)"
)

IMPUTE_MEDIAN_SQL = TRAIN_STATS_CTE + "SELECT feature, fill_value FROM medians"
STANDARDIZE_SQL = TRAIN_STATS_CTE + "SELECT feature, mean, scale FROM scaling"
IMPUTE_MODE_SQL = TRAIN_STATS_CTE + "SELECT feature, fill_value FROM modes"
ONE_HOT_SQL = TRAIN_STATS_CTE + "SELECT feature, level, slot, infrequent FROM levels"
ENCODED_FEATURE_NAMES_SQL = TRAIN_STATS_CTE + "SELECT slot, name FROM slot_names"

DESIGN_MATRIX_SQL = TRAIN_STATS_CTE + """
SELECT l.session_id, l.split, k.slot, (coalesce(l.value, m.fill_value) - s.mean) / s.scale AS value
FROM num_long l JOIN medians m USING (feature) JOIN scaling s USING (feature) JOIN kept k USING (feature)
WHERE (coalesce(l.value, m.fill_value) - s.mean) / s.scale <> 0
UNION ALL
SELECT i.session_id, i.split, CAST(o.offs + lv.slot AS INTEGER) AS slot, 1.0 AS value
FROM imputed i JOIN levels lv ON lv.feature = i.feature AND lv.level = i.level
JOIN cat_offsets o ON o.feature = i.feature
"""

CLASS_WEIGHTS_SQL = SPLIT_CTE + """
SELECT converted, count(*) AS sessions,
       (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY converted
"""


SPLIT_FEATURE_DRIFT_SQL = TRAIN_STATS_CTE + """
SELECT feature, split, count(value) AS non_null, avg(value) AS mean,
       1 - count(value) / CAST(count(*) AS DOUBLE) AS null_share
FROM num_long GROUP BY feature, split
"""


# ----------------------------------------------------------------------- jobs

def split_frame(spark: SparkSession, folder: str, columns: Sequence[str] = feat.FEATURE_FRAME_COLUMNS[1:]) -> DataFrame:
    """The model frame with a ``split`` column, stored for reuse; ``columns`` must include started_at."""
    return assign_splits(stored(session_features_frame(spark, folder, columns), "model-frame"))


def fitted_preprocessor(frame: DataFrame) -> pp.FittedPreprocessor:
    train = frame.where(F.col("split") == "train")
    return pp.fit_preprocessor(train, NUMERIC, CATEGORICAL)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each modelled session's split: train, validation or test, by start time."""
    return split_frame(spark, folder, ["started_at"])


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, date range and conversion rate of each chronological split."""
    return summarize_splits(split_frame(spark, folder, ["started_at", "converted"]))


def feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The 39 model features with their role, read off the model frame's schema:
    text columns are categorical, all others numeric."""
    schema = session_features_frame(spark, folder).schema
    rows = [
        (f.name, "categorical" if f.dataType.typeName() == "string" else "numeric")
        for f in schema.fields
        if f.name not in feat.NON_FEATURE_COLUMNS
    ]
    return spark.createDataFrame(rows, "feature string, role string")


def _train(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    return split_frame(spark, folder, ["started_at", *columns]).where(F.col("split") == "train")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median fill value of each numeric feature over training sessions."""
    return pp.fit_medians(pp.value_counts(_train(spark, folder, NUMERIC), NUMERIC))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate training medians (rank error under 0.1%) for imputation at scale."""
    return pp.approx_medians(_train(spark, folder, NUMERIC), NUMERIC)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Centring and scaling of each numeric feature on median-filled training values."""
    counts = pp.value_counts(_train(spark, folder, NUMERIC), NUMERIC)
    return pp.fit_scaling(counts, pp.fit_medians(counts)).drop("fill_value")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent training value of each categorical feature."""
    return pp.fit_modes(pp.value_counts(_train(spark, folder, CATEGORICAL), categorical=CATEGORICAL))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot levels per categorical feature, rare levels pooled into one slot."""
    counts = pp.value_counts(_train(spark, folder, CATEGORICAL), categorical=CATEGORICAL)
    return pp.fit_levels(counts, pp.fit_modes(counts))


def encoded_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name of every slot of the encoded design matrix."""
    return pp.slot_names(fitted_preprocessor(split_frame(spark, folder)))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries (session_id, split, slot, value) of the encoded design matrix."""
    frame = split_frame(spark, folder)
    fp = fitted_preprocessor(frame)
    return pp.encode_long(frame, fp, ["session_id", "split"])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from the training split."""
    return pp.class_weights(_train(spark, folder, ["converted"]))


def split_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and null share of each numeric feature in each split."""
    frame = split_frame(spark, folder, ["started_at", *NUMERIC])
    long = frame.select("split", *[F.col(c).cast("double").alias(c) for c in NUMERIC]).unpivot(
        ["split"], NUMERIC, "feature", "value"
    )
    return long.groupBy("feature", "split").agg(
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        (1 - F.count("value") / F.count(F.lit(1))).alias("null_share"),
    )
