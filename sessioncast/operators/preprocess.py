"""Preprocessing fitted on the training split and applied unchanged to all.

Numeric features: median imputation, then centring and division by the
population standard deviation (1 for a constant column).  Categorical
features: most-frequent imputation, then one-hot encoding where levels with
fewer than ``min_frequency`` training rows share one pooled slot placed after
the frequent levels, and levels never seen in training map to no slot.

All statistics come from one table with the number of training rows per
feature and value, so the training rows are read once.  Only fitted statistics reach the driver: one row per feature, and per
categorical feature its number of slots.  Level tables stay DataFrames and
are joined (broadcast only below a checked size).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.operators.ordering import DEFAULT_ROWS_PER_BUCKET, with_position
from sessioncast.operators.quantiles import count_quantiles
from sessioncast.session import stored

DEFAULT_MIN_FREQUENCY = 20
# Level tables up to this many rows are broadcast (or inlined as a literal map).
BROADCAST_LEVEL_ROWS = 100_000


def value_counts(train: DataFrame, numeric: list[str] = (), categorical: list[str] = ()) -> DataFrame:
    """(feature, value, level, rows): rows per number of each numeric feature and per level of each categorical one.

    Nulls are counted as well.  The table is written, as every statistic reads it.
    """
    pairs = [(c, F.col(c).cast("double"), F.lit(None).cast("string")) for c in numeric]
    pairs += [(c, F.lit(None).cast("double"), F.col(c).cast("string")) for c in categorical]
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value"), t.alias("level")) for c, v, t in pairs])
    counts = train.select(F.inline(rows)).groupBy("feature", "value", "level").agg(F.count(F.lit(1)).alias("rows"))
    return stored(counts, "value-counts")


def fit_medians(counts: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(feature, fill_value): exact median of each numeric feature's non-null training values."""
    values = counts.where(F.col("value").isNotNull()).select("feature", F.col("value").alias("v"), F.col("rows").alias("cnt"))
    q = count_quantiles(values, ["feature"], [0.5], rows_per_bucket, written=True)
    return q.select("feature", F.col("quantile").alias("fill_value"))


def approx_medians(train: DataFrame, numeric: list[str], accuracy: int = 10_000) -> DataFrame:
    """(feature, non_null, fill_value) with a rank error of at most 1/accuracy."""
    long = train.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([], numeric, "feature", "value")
    long = long.where(F.col("value").isNotNull())
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.percentile_approx("value", 0.5, accuracy).alias("fill_value"),
    )


def fit_scaling(counts: DataFrame, medians: DataFrame) -> DataFrame:
    """(feature, fill_value, mean, scale) of median-filled training values; scale 1 when the deviation is 0.

    Sums are taken of distances to the median.  It lies within one deviation of the mean, so squares lose no precision.
    """
    rows, fill = F.col("rows"), F.col("fill_value")
    away = F.coalesce(F.col("value") - fill, F.lit(0.0))
    # One median per feature: small enough to broadcast.
    sums = counts.join(F.broadcast(medians), "feature").groupBy("feature", "fill_value").agg(
        (F.sum(rows * away) / F.sum(rows)).alias("shift"), (F.sum(rows * away * away) / F.sum(rows)).alias("square")
    )
    deviation = F.sqrt(F.greatest(F.col("square") - F.col("shift") * F.col("shift"), F.lit(0.0)))
    return sums.select("feature", "fill_value", (fill + F.col("shift")).alias("mean"), F.when(deviation == 0, 1.0).otherwise(deviation).alias("scale"))


def fit_modes(counts: DataFrame) -> DataFrame:
    """(feature, fill_value): most frequent non-null level, ties to the smallest; null where there is none."""
    rank = F.when(F.col("level").isNotNull(), F.struct(-F.col("rows"), "level"))
    return counts.groupBy("feature").agg(F.min_by("level", rank).alias("fill_value"))


def fit_levels(
    counts: DataFrame,
    modes: DataFrame,
    min_frequency: int = DEFAULT_MIN_FREQUENCY,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """(feature, level, slot, infrequent) after mode imputation of training values."""
    with_mode = counts.join(F.broadcast(modes), "feature", "left").select(
        "feature", F.coalesce("level", "fill_value").alias("level"), "rows"
    )
    imputed = stored(
        with_mode.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(F.sum("rows").alias("rows")), "level-counts"
    )
    frequent = imputed.where(F.col("rows") >= min_frequency)
    numbered = with_position(frequent, [("level", True)], "_n", ["feature"], rows_per_bucket, written=True)
    n_frequent = frequent.groupBy("feature").agg(F.count(F.lit(1)).alias("_f"))
    rare = imputed.where(F.col("rows") < min_frequency).join(n_frequent, "feature", "left")
    return numbered.select(
        "feature", "level", (F.col("_n") - 1).cast("int").alias("slot"), F.lit(False).alias("infrequent")
    ).unionByName(
        rare.select(
            "feature",
            "level",
            F.coalesce(F.col("_f"), F.lit(0)).cast("int").alias("slot"),
            F.lit(True).alias("infrequent"),
        )
    )


@dataclass
class FittedPreprocessor:
    """Fitted statistics of the preprocessor, small enough for the driver."""

    numeric: list[str]
    categorical: list[str]
    fill: dict[str, float]
    mean: dict[str, float]
    scale: dict[str, float]
    modes: dict[str, str | None]
    slots: dict[str, int]  # slots per categorical feature, pooled slot included
    levels: DataFrame = field(repr=False)  # (feature, level, slot, infrequent)

    @property
    def offsets(self) -> dict[str, int]:
        out, at = {}, len(self.numeric)
        for c in self.categorical:
            out[c] = at
            at += self.slots.get(c, 0)
        return out

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(self.slots.get(c, 0) for c in self.categorical)

    def scaled(self, c: str) -> Column:
        x = F.coalesce(F.col(c).cast("double"), F.lit(self.fill[c]))
        return (x - F.lit(self.mean[c])) / F.lit(self.scale[c])

    def imputed(self, c: str) -> Column:
        mode = self.modes.get(c)
        return F.coalesce(F.col(c), F.lit(mode)) if mode is not None else F.col(c)


def fit_preprocessor(
    train: DataFrame,
    numeric: list[str],
    categorical: list[str],
    min_frequency: int = DEFAULT_MIN_FREQUENCY,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> FittedPreprocessor:
    counts = value_counts(train, numeric, categorical)
    numbers, texts = counts.where(F.col("feature").isin(numeric)), counts.where(F.col("feature").isin(categorical))
    scaling = {r["feature"]: r for r in fit_scaling(numbers, fit_medians(numbers, rows_per_bucket)).collect()}
    kept = [c for c in numeric if c in scaling]
    modes = fit_modes(texts).collect()
    fills = train.sparkSession.createDataFrame(modes, "feature string, fill_value string")
    levels = stored(fit_levels(texts, fills, min_frequency, rows_per_bucket), "levels")
    slots = {
        r["feature"]: int(r["slots"])
        for r in levels.groupBy("feature").agg((F.max("slot") + 1).alias("slots")).collect()
    }
    return FittedPreprocessor(
        numeric=kept,
        categorical=list(categorical),
        fill={c: scaling[c]["fill_value"] for c in kept},
        mean={c: scaling[c]["mean"] for c in kept},
        scale={c: scaling[c]["scale"] for c in kept},
        modes={r["feature"]: r["fill_value"] for r in modes},
        slots=slots,
        levels=levels,
    )


def slot_names(fp: FittedPreprocessor) -> DataFrame:
    """(slot, name): 'num__<feature>', then 'cat__<feature>_<level>' and 'cat__<feature>_infrequent'."""
    spark = fp.levels.sparkSession
    numeric = spark.createDataFrame(
        [(i, f"num__{c}") for i, c in enumerate(fp.numeric)], "slot int, name string"
    )
    offset = F.element_at(
        F.create_map(*[x for c, o in fp.offsets.items() for x in (F.lit(c), F.lit(o))]), F.col("feature")
    )
    distinct_slots = fp.levels.groupBy("feature", "slot").agg(
        F.min(F.when(~F.col("infrequent"), F.col("level"))).alias("level"),
        F.max(F.col("infrequent").cast("int")).alias("pooled"),
    )
    cat = distinct_slots.select(
        (offset + F.col("slot")).cast("int").alias("slot"),
        F.when(F.col("pooled") == 1, F.concat(F.lit("cat__"), F.col("feature"), F.lit("_infrequent")))
        .otherwise(F.concat(F.lit("cat__"), F.col("feature"), F.lit("_"), F.col("level")))
        .alias("name"),
    )
    return numeric.unionByName(cat)


def _level_lookup(fp: FittedPreprocessor) -> DataFrame:
    offset = F.element_at(
        F.create_map(*[x for c, o in fp.offsets.items() for x in (F.lit(c), F.lit(o))]), F.col("feature")
    )
    return fp.levels.select(
        F.col("feature").alias("_lf"), F.col("level").alias("_ll"), (offset + F.col("slot")).cast("int").alias("_slot")
    )


def encode_long(frame: DataFrame, fp: FittedPreprocessor, ids: list[str]) -> DataFrame:
    """(ids..., slot, value) for every non-zero entry of the encoded design matrix."""
    numeric = frame.select(
        *ids,
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("slot"), fp.scaled(c).alias("value")) for i, c in enumerate(fp.numeric)])
        ),
    ).where(F.col("value") != 0)
    cats = frame.select(*ids, *[fp.imputed(c).alias(c) for c in fp.categorical]).unpivot(
        ids, fp.categorical, "feature", "level"
    )
    lookup = _level_lookup(fp)
    n_levels = fp.levels.count()
    lookup = F.broadcast(lookup) if n_levels <= BROADCAST_LEVEL_ROWS else lookup
    onehot = cats.join(lookup, (F.col("feature") == F.col("_lf")) & (F.col("level") == F.col("_ll"))).select(
        *ids, F.col("_slot").alias("slot"), F.lit(1.0).alias("value")
    )
    return numeric.unionByName(onehot)


def slot_indices(frame: DataFrame, fp: FittedPreprocessor) -> DataFrame:
    """Add ``_idx_<feature>``: the local one-hot slot of each categorical value.

    Unseen levels get an index past the fitted slots, which one-hot encodes
    to all zeros.  Small level tables are inlined as literal maps; large ones
    are joined.
    """
    rows = fp.levels.select("feature", "level", "slot").collect() if fp.levels.count() <= BROADCAST_LEVEL_ROWS else None
    out = frame
    for c in fp.categorical:
        unseen = F.lit(fp.slots.get(c, 0))
        if rows is not None:
            pairs = [x for r in rows if r["feature"] == c for x in (F.lit(r["level"]), F.lit(int(r["slot"])))]
            idx = F.element_at(F.create_map(*pairs), fp.imputed(c)) if pairs else F.lit(None)
            out = out.withColumn(f"_idx_{c}", F.coalesce(idx, unseen).cast("double"))
        else:
            table = fp.levels.where(F.col("feature") == c).select(
                F.col("level").alias(f"_lv_{c}"), F.col("slot").alias(f"_sl_{c}")
            )
            out = out.join(table, fp.imputed(c) == F.col(f"_lv_{c}"), "left")
            out = out.withColumn(f"_idx_{c}", F.coalesce(F.col(f"_sl_{c}"), unseen).cast("double")).drop(
                f"_lv_{c}", f"_sl_{c}"
            )
    return out


def assemble(frame: DataFrame, fp: FittedPreprocessor, output: str = "features") -> DataFrame:
    """Add the encoded design row as a vector column (scaled numerics, then one-hot slots)."""
    indexed = slot_indices(frame, fp)
    scaled = indexed.select("*", *[fp.scaled(c).alias(f"_num_{c}") for c in fp.numeric])
    cats = [c for c in fp.categorical if fp.slots.get(c, 0) > 0]
    encoder = OneHotEncoder(
        inputCols=[f"_idx_{c}" for c in cats],
        outputCols=[f"_oh_{c}" for c in cats],
        dropLast=True,
        handleInvalid="keep",
    )
    # Category sizes come from the fitted level table, not from the data: fit
    # on one row holding each feature's largest slot.  With handleInvalid
    # "keep" and dropLast, unseen levels (index past the last slot) encode to
    # all zeros and every fitted slot is kept.
    sizes = frame.sparkSession.createDataFrame(
        [tuple(float(fp.slots[c] - 1) for c in cats)], [f"_idx_{c}" for c in cats]
    )
    model = encoder.fit(sizes)
    encoded = model.transform(scaled)
    assembler = VectorAssembler(
        inputCols=[f"_num_{c}" for c in fp.numeric] + [f"_oh_{c}" for c in cats], outputCol=output
    )
    out = assembler.transform(encoded)
    drop = [f"_idx_{c}" for c in fp.categorical] + [f"_num_{c}" for c in fp.numeric] + [f"_oh_{c}" for c in cats]
    return out.drop(*drop)


def class_weights(train: DataFrame, label: str = "converted") -> DataFrame:
    """(label, sessions, weight) with weight = n / (2 * sessions) over training rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy())  # at most two rows
    return counts.select(
        F.col(label).cast("int").alias(label),
        "sessions",
        (total / (2.0 * F.col("sessions"))).alias("weight"),
    )
