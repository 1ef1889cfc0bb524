"""Test the generic DataFrame operators against plain Python reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflume.operators.components import connected_components, build_star_edges
from leadflume.operators.joins import (
    broadcast_if_small,
    lookup,
    split_by_candidate_keys,
    semi_join_keys,
)
from leadflume.operators.markov import goal_probabilities
from leadflume.operators.paths import build_paths
from leadflume.operators.quantiles import exact_quantiles, value_counts
from leadflume.operators.spans import Span, sum_active_spans
from tests.brute_force import hitting_probabilities, find_components, count_transitions
from tests.support import assert_same_rows, final_plan, make_df, collect_tuples


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [(1, "one"), (2, None), (None, None), (0, None)]),
        ("left", True, [(1, "one"), (2, None), (None, "none"), (0, None)]),
        ("inner", False, [(1, "one")]),
        ("left_semi", True, [(1,), (None,)]),
    ],
)
def test_lookup_matches_null_keys_only_when_enabled(spark, how, match_nulls, expected):
    df = make_df(spark, "key int", [(1,), (2,), (None,), (0,)])
    lookup_df = make_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert_same_rows(
        lookup(df, lookup_df, "key", how, match_nulls=match_nulls), expected
    )


def test_broadcasts_only_within_size_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, lookup_df = spark.range(100), spark.range(50)
    assert "BroadcastHashJoin" in final_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in final_plan(
        df.join(broadcast_if_small(lookup_df, limit_bytes=100), "id")
    )


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = random.Random(1)
    samples = {
        "long tail": [
            rng.lognormvariate(0, 3) * rng.choice([1, 1, -1]) for _ in range(2001)
        ],
        "one fine cell": [24 + rng.random() * 1e-9 for _ in range(500)],
        "ties": [float(rng.randrange(3)) for _ in range(102)],
        "extremes": [-1e300, -1e-300, -0.0, 0.0, 5e-324, 1e300],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, values in samples.items() for x in values],
    )
    quantiles = exact_quantiles(
        value_counts(df, ["name"], "x"), ["name"], probabilities
    )
    result = {name: stats for name, *stats in collect_tuples(quantiles)}
    for name, values in samples.items():
        assert result[name] == pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-14
        )


def test_sum_active_spans_matches_brute_force_daily_totals(spark):
    rng = random.Random(2)
    base_date = date(2024, 2, 20)
    span_rows, expected = [], defaultdict(int)
    for _ in range(30):
        group, start_date = rng.choice("ab"), base_date + timedelta(rng.randrange(40))
        length, value = rng.randrange(-2, 6), rng.randrange(9)
        span_rows.append((group, start_date, start_date + timedelta(length), value))
        for offset in range(length):
            expected[group, start_date + timedelta(offset)] += value

    rows_with_nulls = [
        ("a", None, base_date, 5),
        ("a", base_date, None, 5),
        ("b", base_date, base_date + timedelta(9), None),
    ]
    df = make_df(
        spark,
        "name string, first date, end date, value int",
        span_rows + rows_with_nulls,
    )
    totals = collect_tuples(
        sum_active_spans(
            df,
            ["name"],
            [Span(F.col("first"), F.col("end"), {"value": F.col("value")})],
        )
    )
    assert_same_rows(
        [row for row in totals if row[2]],
        [(*key, value) for key, value in expected.items() if value],
    )
    for group in "ab":
        days = sorted(day for name, day, _ in totals if name == group)
        assert days == [days[0] + timedelta(offset) for offset in range(len(days))]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((node, node + 1) for node in range(1500)),
        *((5000, 5001 + i) for i in range(300)),
        *((-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(200)),
        *[(2**63 - 1, -(2**63)), (7000, 7001), (7001, 7000), (8000, 8000)],
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].add(node)
    groups = find_components({node for edge in edges for node in edge}, edges)
    expected = {group for group in groups.values() if len(group) > 1}
    assert {frozenset(nodes) for nodes in nodes_by_component.values()} == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_star_edge_count_does_not_exceed_group_size(spark):
    rows = [
        *((node, "big") for node in range(100)),
        (200, "solo"),
        (1, None),
        (9, None),
    ]
    members = make_df(spark, "node long, team string", rows)
    assert_same_rows(
        build_star_edges(members, "node", "team"), [(0, node) for node in range(100)]
    )


@pytest.mark.parametrize("stretch_length", [1, 3, 1000])
def test_paths_are_invariant_to_chunk_boundaries(spark, stretch_length):
    rng = random.Random(4)
    steps = sorted(
        {
            (rng.randrange(25), rng.randrange(30), rng.choice("aabbccddeez"))
            for _ in range(400)
        }
    )
    expected = []
    for entity_id in range(25):
        states = "".join(
            state for step_entity_id, _, state in steps if step_entity_id == entity_id
        )
        path = "".join(states.partition("z")[:2])
        expected += [
            (state, state == "z", i == 0, path[i + 1 : i + 2] or None)
            for i, state in enumerate(path)
        ]

    df = make_df(spark, "walker int, at int, state string", steps).withColumn(
        "is_goal", F.col("state") == "z"
    )
    assert_same_rows(
        build_paths(df, "walker", ["at"], F.floor(F.col("at") / stretch_length)),
        expected,
    )


@pytest.mark.parametrize("targets_at_once", [100, 4])
def test_goal_probabilities_and_removal_effects_match_brute_force(
    spark, targets_at_once
):
    paths = [
        list(path)
        for path in ["SabG"] * 9
        + ["Sa", "Sb", "SbG"] * 30
        + ["SbaG", "SaaG", "Sx", "Sbxy", "cG"]
    ]
    transitions = count_transitions(paths)
    probs = hitting_probabilities(transitions, "G")
    expected = [
        (
            state,
            transitions[state].total(),
            probs[state],
            probs["S"]
            - (state != "G") * hitting_probabilities(transitions, "G", state)["S"],
        )
        for state in transitions
    ]
    rows = [
        (state, next_state)
        for state, counts in transitions.items()
        for next_state in counts.elements()
    ]
    result = collect_tuples(
        goal_probabilities(
            make_df(spark, "state string, next_state string", rows),
            "G",
            "S",
            targets_at_once,
        )
    )
    assert_same_rows(result, expected)
    assert [row[2] for row in result if row[0] in "xy"] == [0, 0]


def test_goal_probabilities_handle_large_state_space_and_slow_absorption(spark):
    transitions = [
        *[("reload", "reload")] * 499,
        ("reload", "goal"),
        *[("ping", "pong"), ("pong", "ping")] * 4999,
        *[("ping", "goal"), ("pong", None)],
        *((f"step {i}", f"step {i + 1}") for i in range(40)),
        *[("step 40", "goal"), ("step 20", None)],
        *(
            transition
            for i in range(3500)
            for transition in [("home", f"page {i}"), (f"page {i}", "home")]
        ),
        *((f"page {i}", "goal" if i % 5 == 0 else None) for i in range(3500)),
        *[("lost", "astray"), ("astray", "lost"), ("astray", None)],
    ]
    result = goal_probabilities(
        make_df(
            spark, "state string, next_state string", [*transitions, ("goal", None)]
        ),
        "goal",
    )
    expected = {
        "goal": 1.0,
        "reload": 1.0,
        "ping": 5000 / 9999,
        "pong": 4999 / 9999,
        "home": 0.2,
    }
    expected |= {f"step {i}": 0.5 if i <= 20 else 1.0 for i in range(41)}
    expected |= {f"page {i}": 0.6 if i % 5 == 0 else 0.1 for i in range(3500)}
    probs = dict(collect_tuples(result.select("state", "chance")))
    assert (probs.pop("lost"), probs.pop("astray")) == (0, 0)
    assert probs == pytest.approx(expected, rel=1e-9)


def test_build_paths_splits_skewed_key_with_identical_timestamps(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    steps = spark.range(4000).selectExpr(
        "0 AS walker", "0 AS time", "id", "string(id) AS state"
    )
    path = build_paths(
        steps.withColumn("is_goal", F.col("id") == 3500), "walker", ["time", "id"]
    )
    assert_same_rows(
        path,
        [
            (str(n), n == 3500, n == 0, None if n == 3500 else str(n + 1))
            for n in range(3501)
        ],
    )
    chunk_sizes = spark.read.parquet(*path.inputFiles()).groupBy("stretch").count()
    assert max(size for _, size in chunk_sizes.collect()) < 1000


def test_semi_join_prefilters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(50_000).selectExpr("nullif(string(id), '0') AS key", "id")
    result = semi_join_keys(
        df,
        make_df(spark, "key string", [("7",), ("7",), (None,), ("none",)]),
        limit_bytes=0,
    )
    assert_same_rows(result, [("7", 7), (None, 0)])
    plan_above_scan = final_plan(result).partition("Range (0, 50000")[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_split_by_candidate_keys_preserves_rows_and_returns_matches_as_candidates(
    spark,
):
    df = spark.range(1000).selectExpr("nullif(string(id), '0') AS key", "id")
    candidate_df, unmatched_df = split_by_candidate_keys(
        df, make_df(spark, "key string", [("7",), (None,), ("none",)])
    )
    assert_same_rows(candidate_df, [("7", 7), (None, 0)])
    assert_same_rows(candidate_df.union(unmatched_df), df)
