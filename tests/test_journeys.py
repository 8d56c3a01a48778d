"""Where visitors leave, and what purchases depend on."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from sessioncast.operators import journeys as op
from sessioncast.plans import journeys
from tests.helpers import assert_matches_sql, duck

SCHEMA = "session_id string, event_index bigint, user_action string, timestamp_utc timestamp, is_conversion int"


def _events(spark, paths):
    """Made-up sessions; an action ending in ! is a conversion."""
    rows = [(name, i, a.rstrip("!"), None, int(a.endswith("!"))) for name, path in paths.items() for i, a in enumerate(path, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def _attribution(events):
    ends = op.journey_ends(events)
    return {r["action"]: r for r in op.journey_attribution(op.open_steps(events, ends), ends).collect()}


def _chance(paths, removed=None):
    """The chance to buy from each state, by following the moves until nobody is left on the way."""
    moves = defaultdict(Counter)
    for path in paths:
        for a, b in zip(path, path[1:]):
            moves[a]["left" if b == removed else b] += 1
    chance = dict.fromkeys(moves, 0.0) | {"bought": 1.0, "left": 0.0}
    for _ in range(3000):
        chance |= {a: sum(n * chance[b] for b, n in to.items()) / to.total() for a, to in moves.items()}
    return chance


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_intervention_timing_matches_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = journeys.intervention_timing(spark, folder)
    assert_matches_sql(got, folder, journeys.INTERVENTION_TIMING_SQL, ["event_index", "action"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_attribution_matches_removing_each_action(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    steps = duck(folder, journeys.OPEN_STEPS_CTE + "SELECT session_id, list(action ORDER BY event_index) AS path FROM steps GROUP BY 1")
    bought = duck(folder, "SELECT session_id, max(is_conversion) = 1 AS bought FROM session_events GROUP BY 1")
    paths = dict(zip(steps.session_id, steps.path))
    paths = [["start", *paths.get(s, []), "bought" if b else "left"] for s, b in zip(bought.session_id, bought.bought)]
    chance = _chance(paths)
    assert chance["start"] == pytest.approx(bought.bought.mean())
    got = {r["action"]: r for r in journeys.journey_attribution(spark, folder).collect()}
    assert set(got) == {a for path in paths for a in path[1:-1]}
    for action, row in got.items():
        assert row["sessions"] == sum(action in path for path in paths)
        wanted = [chance[action], 1 - _chance(paths, action)["start"] / chance["start"]]
        assert np.allclose([row["buy_probability"], row["removal_effect"]], wanted, atol=1e-9)


def test_attribution_of_two_journeys(spark):
    got = _attribution(_events(spark, {"a": ["view", "purchase!"], "b": [" View", "add_to_cart", "purchase!", "view"]}))
    assert {a: (r["sessions"], round(r["removal_effect"], 9)) for a, r in got.items()} == {"view": (2, 1.0), "add_to_cart": (1, 0.5)}


def test_journeys_without_purchase_or_steps(spark):
    got = _attribution(_events(spark, {"a": ["view", "drop"], "b": ["drop"], "c": ["start", "left"]}))
    assert {a: (r["buy_probability"], r["removal_effect"]) for a, r in got.items()} == dict.fromkeys(["view", "start", "left"], (0.0, None))
    assert _attribution(_events(spark, {"a": ["purchase!"]})) == {}
    assert _attribution(spark.createDataFrame([], SCHEMA)) == {}
