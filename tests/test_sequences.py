"""Tests for ordered funnels against a reference automaton and page patterns against brute-force enumeration."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from leadflume.analytics.booking_paths import mine_booking_patterns
from leadflume.analytics.queries import ordered_journey_funnel
from leadflume.operators.patterns import first_steps_after, frequent_patterns
from leadflume.operators.sequences import match_in_order
from leadflume.rules import BOOKING_PAGE, SHARED_COOKIE
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    collect_tuples,
    write_extracts,
)


def day(number):
    return date(2024, 1, 1) + timedelta(number)


def find_reachable_steps(steps, max_gaps):
    """Return every (key, step, day) reachable by a valid event sequence, tracking each match as an automaton state."""
    states = {
        (key, 0, event_date)
        for key, event_date in steps[0]
        if key is not None and event_date
    }
    for step, (events, max_gap) in enumerate(zip(steps[1:], max_gaps), 1):
        previous = [
            (key, event_date)
            for key, reached_step, event_date in states
            if reached_step == step - 1
        ]
        in_window = {
            (key, event_date + timedelta(days))
            for key, event_date in previous
            for days in range(max_gap + 1)
        }
        states |= {
            (key, step, event_date)
            for key, event_date in in_window.intersection(events)
        }
    return states


@pytest.mark.parametrize("limits", [(0, 0, 0), (3, 0, 7), (40, 40, 40)])
def test_ordered_matches_equal_reference_with_ties_duplicates_and_hot_key(
    spark, limits
):
    rng = random.Random(1)
    keys = [*range(300), *[0] * 150, None]
    days = [*map(day, range(25)), None]
    steps = [
        [(rng.choice(keys), rng.choice(days)) for _ in range(1500)] for _ in range(4)
    ]
    matches = match_in_order(
        [make_df(spark, "who long, day date", events) for events in steps],
        "who",
        limits,
    )
    assert_same_rows(matches, find_reachable_steps(steps, limits))
    assert final_plan(matches).count("Sort [") == 1


@pytest.mark.parametrize("limits", [-1, [1, 1]])
def test_match_in_order_rejects_invalid_limits(spark, limits):
    with pytest.raises(ValueError):
        match_in_order([make_df(spark, "who long, day date", [])] * 2, "who", limits)


def test_journey_funnel_matches_hand_calculated_values(spark, tmp_path):
    # Each row holds a contact's cookie and the day offsets of its creation, deals, tours and wins.
    contacts = [
        ("same day", 0, [0], [0], [0]),
        ("second deal", 10, [10, 20], [30], [40]),
        ("tour too early", 0, [5], [4], [6]),
        ("win too late", 0, [1], [2], [13]),
        ("two contacts", 0, [1], [], []),
        ("two contacts", 1, [], [2], []),
        ("lead too late", 11, [11], [11], [11]),
        (SHARED_COOKIE, 0, [0], [0], [0]),
    ]
    tables = {
        name: []
        for name in (
            "visits",
            "contacts",
            "deals",
            "engagements",
            "meetings",
            "meeting_contacts",
        )
    }
    for contact_id, (cookie, created, deals, tours, wins) in enumerate(contacts):
        base_row = {"contact_id": contact_id, "acquisition_channel": "Marketing"}
        tables["visits"].append((cookie, day(0)))
        tables["contacts"].append(
            {**base_row, "anonymous_id": cookie, "create_date": day(created)}
        )
        tables["deals"] += [
            {**base_row, "create_date": day(opened)} for opened in deals
        ]
        tables["deals"] += [
            {**base_row, "pipeline_stage": "Closed Won", "close_date": day(closed)}
            for closed in wins
        ]
        tables["engagements"].append((contact_id, day(0)))
        tables["meetings"] += [
            (contact_id, "Excited for your tour", day(start)) for start in tours
        ]
        tables["meeting_contacts"].append((contact_id, contact_id))
    extracts_dir = write_extracts(tmp_path, **tables)

    funnel = ordered_journey_funnel(spark, extracts_dir, through=day(40), max_days=10)
    assert [row[3:] for row in collect_tuples(funnel)] == [
        (6, None),
        (5, 5 / 6),
        (5, 1),
        (3, 3 / 5),
        (2, 2 / 3),
    ]
    assert collect_tuples(
        ordered_journey_funnel(spark, extracts_dir, through=day(39), max_days=10)
    )[-1][2:4] == ("won", 1)


def enumerate_patterns(hits, min_support):
    paths = {}
    for visit_id, _, page in sorted(
        {
            (visit, hit_number, path.partition("?")[0])
            for visit, hit_number, path in hits
            if path
        }
    ):
        paths.setdefault(visit_id, []).append(page)
    booking_paths = [
        path[: path.index(BOOKING_PAGE)]
        for path in paths.values()
        if BOOKING_PAGE in path
    ]
    non_booking_paths = [path for path in paths.values() if BOOKING_PAGE not in path]
    supports = Counter(
        subseq
        for path in booking_paths
        for n in range(len(path))
        for subseq in set(combinations(path, n + 1))
    )
    for pattern, bookings in supports.items():
        if bookings >= min_support:
            n_paths = bookings + sum(
                all(page in rest for page in pattern)
                for rest in map(iter, non_booking_paths)
            )
            yield pattern, bookings, n_paths, bookings / n_paths, bookings / n_paths * len(
                paths
            ) / len(
                booking_paths
            )


def test_booking_patterns_match_brute_force_without_truncating_crawler_path(spark):
    rng = random.Random(1)
    pages = ["/", "/a?from=ad", "/a", "/A", "/é", "?only", BOOKING_PAGE + "?id=1", None]
    hits = [
        (visit, rng.randrange(7), rng.choice(pages))
        for visit in range(300)
        for _ in range(visit % 11)
    ]
    crawler_hits = [(-1, i, f"/blog/{i % 50}" if i % 2 else "/A") for i in range(3000)]
    hits += [*hits[::5], *crawler_hits, (-1, 3000, "/a"), (-1, 3001, "/")]
    expected = list(enumerate_patterns(hits, min_support=3))
    assert max(len(row[0]) for row in expected) > 2
    hits_df = make_df(spark, "visit_id long, hit_number int, page_path string", hits)
    assert_same_rows(
        mine_booking_patterns(hits_df, min_share=0, min_bookings=3), expected
    )


def test_path_pruning_preserves_matches_with_ties_and_duplicates(spark):
    rng = random.Random(2)
    steps = [
        (path, rng.randrange(5), rng.choice("abc"))
        for path in range(200)
        for _ in range(path % 8)
    ]
    supports, totals = Counter(), Counter()
    for path in range(200):
        items = [item for step_path, _, item in sorted(set(steps)) if step_path == path]
        subsequences = {
            pattern for n in range(len(items)) for pattern in combinations(items, n + 1)
        }
        totals.update(subsequences)
        supports.update(subsequences if path % 3 == 0 else ())
    expected = [
        (pattern, support, totals[pattern])
        for pattern, support in supports.items()
        if support >= 7
    ]
    assert max(len(row[0]) for row in expected) > 2
    steps_df = make_df(spark, "path long, position int, item string", steps).selectExpr(
        "*", "path % 3 = 0 AS marked"
    )
    assert_same_rows(frequent_patterns(steps_df, min_support=7, long_path=2), expected)


def test_crawler_path_is_pruned_to_one_step_per_match_end_and_item(spark):
    steps = spark.range(200_000).selectExpr(
        "0 AS path", "true AS marked", "id AS position", "string(id % 3) AS item"
    )
    match_ends = make_df(
        spark,
        "path int, marked boolean, pattern array<string>, end long",
        [(0, True, ["1"], 10)] * 2,
    )
    match_ends = match_ends.union(
        match_ends.selectExpr("path", "marked", "array('1', '0')", "150000")
    )
    positions = first_steps_after(steps, match_ends).select("position")
    assert_same_rows(
        positions, [(11,), (12,), (13,), (150_001,), (150_002,), (150_003,)]
    )


@pytest.mark.parametrize(
    ("share", "bookings", "found"), [(0.07, 7, True), (0.071, 1, False), (0, 8, False)]
)
def test_support_thresholds_are_inclusive_and_count_empty_paths(
    spark, share, bookings, found
):
    hits = [
        *((visit, BOOKING_PAGE, 2) for visit in range(100)),
        *((visit, "/a", 1) for visit in range(93, 107)),
    ]
    patterns = mine_booking_patterns(make_df(spark, "hits", hits), share, bookings)
    assert_same_rows(patterns, [(["/a"], 7, 14, 0.5, 0.535)] * found)
