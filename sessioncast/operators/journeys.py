"""Customer journeys: where visitors leave, and which steps purchases depend on.

A *step* is an event other than a purchase or drop.  It is *open* while the
session has not converted yet: neither it nor an earlier event is a conversion.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.functions.columns import seconds_between
from sessioncast.operators.ordering import with_position
from sessioncast.operators.quantiles import exact_quantiles
from sessioncast.session import materialize

END_ACTIONS = ["purchase", "drop"]
START, BOUGHT, LEFT = "start", "bought", "left"
# The chances of a journey are solved as one matrix of actions by actions, which this keeps below 200 MB.
MAX_ACTIONS = 5_000


def normal_action(action: Column) -> Column:
    return F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))


def journey_ends(events: DataFrame) -> DataFrame:
    """Per session: whether it bought, its first conversion, its first and last step, and when it ended."""
    step = F.when(~normal_action(F.col("user_action")).isin(END_ACTIONS), F.col("event_index"))
    conversion = F.when(F.col("is_conversion") == 1, F.col("event_index"))
    ends = events.groupBy("session_id").agg(
        F.min(conversion).alias("converted_at"),
        F.min(step).alias("first_step"),
        F.max(step).alias("last_step"),
        F.max("timestamp_utc").alias("ended_at"),
    )
    return ends.withColumn("bought", F.col("converted_at").isNotNull())


def open_steps(events: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per open step: session_id, event_index, action, timestamp_utc and the session's ``journey_ends``."""
    steps = (
        events.select("session_id", "event_index", normal_action(F.col("user_action")).alias("action"), "timestamp_utc")
        .where(~F.col("action").isin(END_ACTIONS))
        .dropDuplicates(["session_id", "event_index"])
    )
    return steps.join(ends, "session_id").where("NOT bought OR event_index < converted_at")


def intervention_timing(steps: DataFrame) -> DataFrame:
    """Per position and action of open steps: who bought later, who left right after, and the time non-buyers had left."""
    key = ["event_index", "action"]
    counts = steps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("bought").alias("buyers"),
        F.count_if(~F.col("bought") & (F.col("event_index") == F.col("last_step"))).alias("leavers"),
    )
    left = steps.where("NOT bought").select(*key, seconds_between(F.col("timestamp_utc"), F.col("ended_at")).alias("seconds"))
    medians = exact_quantiles(left, key, "seconds", [0.5]).select(*key, F.col("quantile").alias("median_seconds_left"))
    return counts.join(medians, key, "left")


def journey_moves(steps: DataFrame, ends: DataFrame) -> DataFrame:
    """How often journeys move from one state to the next: source, target, moves.

    Each step gives the target of the move into it and the source of the move out of it.
    The two halves of a move meet by session and position, so even a very long session is spread over all tasks.
    """
    placed = with_position(steps.select("session_id", "event_index", "action", "bought"), [("event_index", True)], "position", ["session_id"])
    none = F.lit(None).cast("string")
    halves = F.array(
        F.struct((F.col("position") - 1).alias("move"), none.alias("source"), F.col("action").alias("target")),
        F.struct(F.col("position").alias("move"), F.col("action").alias("source"), none.alias("target")),
    )
    end = F.when(F.col("bought"), BOUGHT).otherwise(LEFT)
    # Prefixes keep an action that happens to be named like a state apart from it.
    moves = (
        placed.select("session_id", "bought", F.inline(halves))
        .groupBy("session_id", "move")
        .agg(F.max("source").alias("source"), F.max("target").alias("target"), F.first("bought").alias("bought"))
        .select(
            F.coalesce(F.concat(F.lit("action:"), "source"), F.lit(START)).alias("source"),
            F.coalesce(F.concat(F.lit("action:"), "target"), end).alias("target"),
        )
    )
    straight = ends.where("first_step IS NULL OR first_step >= converted_at").select(F.lit(START).alias("source"), end.alias("target"))
    return moves.unionByName(straight).groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def removal_effects(moves: DataFrame) -> DataFrame:
    """Per action: the chance to buy from it, and the share of purchases lost if every move into it ended the visit.

    The moves are a Markov chain that ends in 'bought' or 'left'.  The inverse of I - Q, with Q the
    moves between actions, holds the expected visits; visits from the start over visits from the action itself
    is the chance of ever coming by it, and purchases come by it that often times its own chance to buy.
    """
    spark = moves.sparkSession
    schema = "action string, buy_probability double, removal_effect double"
    states = [r[0] for r in moves.where(F.col("source") != START).select("source").distinct().orderBy("source").limit(MAX_ACTIONS + 1).collect()]
    if len(states) > MAX_ACTIONS:
        raise ValueError(f"journeys have over {MAX_ACTIONS} different actions; group rare ones first")
    if not states:
        return spark.createDataFrame([], schema)
    place = {state: i for i, state in enumerate([START, *states])}
    inner, bought, out = np.zeros((len(place), len(place))), np.zeros(len(place)), np.zeros(len(place))
    for source, target, count in moves.toLocalIterator():
        out[place[source]] += count
        if target in place:
            inner[place[source], place[target]] = count
        elif target == BOUGHT:
            bought[place[source]] = count
    visits = np.linalg.inv(np.eye(len(place)) - inner / out[:, None])
    chance = visits @ (bought / out)
    passed = visits[0] / visits.diagonal()
    rows = [
        (state.removeprefix("action:"), float(chance[i]), float(passed[i] * chance[i] / chance[0]) if bought.any() else None)
        for state, i in place.items()
        if i
    ]
    return spark.createDataFrame(rows, schema)


def journey_attribution(steps: DataFrame, ends: DataFrame) -> DataFrame:
    """Per action: journeys that contain it, the chance to buy from it and its removal effect."""
    sessions = steps.select("session_id", "action").distinct().groupBy("action").agg(F.count(F.lit(1)).alias("sessions"))
    return sessions.join(removal_effects(materialize(journey_moves(steps, ends))), "action").select("action", "sessions", "buy_probability", "removal_effect")
