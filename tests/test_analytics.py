"""Tests for analytics with no SQL equivalent: graph jobs against brute force, and sketches against exact counts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadflume.analytics import attribution, audience, queries
from leadflume.reports.queries import approx_task_time_quartiles
from leadflume.sources.store import Store
from tests.brute_force import hitting_probabilities, find_components, count_transitions
from tests.datasets import EDGE_CASE_GEO
from tests.support import assert_same_rows, make_df, read_rows, collect_tuples, run_sql


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_buying_groups_match_brute_force(spark, folder):
    emails = {
        row["contact_id"]: (row["email"] or "").strip(" ").lower()
        for row in read_rows(folder, "contacts")
    }
    meeting_ids = {row["engagement_id"] for row in read_rows(folder, "meetings")}
    contacts_by_key = defaultdict(set)
    for contact_id, email in emails.items():
        if email:
            contacts_by_key[email].add(contact_id)
    for row in read_rows(folder, "meeting_contacts"):
        if row["engagement_id"] in meeting_ids and row["contact_id"] in emails:
            contacts_by_key[row["engagement_id"]].add(row["contact_id"])
    expected = [
        (contact_id, min(group), len(group))
        for contact_id, group in find_components(
            emails, contacts_by_key.values()
        ).items()
    ]
    assert_same_rows(queries.contact_buying_groups(spark, folder), expected)


def test_page_conversion_probabilities_match_brute_force(spark, folder):
    views_by_visit = defaultdict(set)
    for hit in read_rows(folder, "hits"):
        if hit["page_path"] is not None:
            views_by_visit[hit["visit_id"]].add(
                (hit["hit_number"], hit["page_path"].split("?")[0])
            )
    paths = [[page for _, page in sorted(views)] for views in views_by_visit.values()]
    transitions = count_transitions(
        path[: path.index("/thank-you") + 1] if "/thank-you" in path else path
        for path in paths
    )
    probabilities = hitting_probabilities(transitions, "/thank-you")
    actual = collect_tuples(queries.page_conversion_probability(spark, folder))
    assert_same_rows(
        actual,
        [
            (page, transitions[page].total(), probability)
            for page, probability in probabilities.items()
        ],
    )
    assert all(
        (probability == 0) == (probabilities[page] == 0)
        for page, _, probability in actual
    )


def test_removal_effects_match_brute_force(spark, folder):
    hits = read_rows(folder, "hits")
    converted_visit_ids = {
        hit["visit_id"]
        for hit in hits
        if (hit["page_path"] or "").split("?")[0] == "/thank-you"
    }
    sessions_by_visitor = defaultdict(set)
    for row in read_rows(folder, "sessions"):
        if None not in (row["visitor_id"], row["visit_start_time"]):
            channel = (
                "(none)" if row["medium"] is None else row["medium"].strip(" ").lower()
            )
            sessions_by_visitor[row["visitor_id"]].add(
                (row["visit_start_time"], row["visit_id"], channel)
            )

    start, conversion, paths = object(), object(), []
    for sessions in sessions_by_visitor.values():
        paths.append([start])
        for _, visit_id, channel in sorted(sessions):
            paths[-1].append(channel)
            if visit_id in converted_visit_ids:
                paths[-1].append(conversion)
                break
    transitions = count_transitions(paths)
    baseline_probability = hitting_probabilities(transitions, conversion)[start]
    effects = {
        name: 1
        - hitting_probabilities(transitions, conversion, name)[start]
        / baseline_probability
        for name in transitions.keys() - {start, conversion}
    }
    expected = [
        (name, transitions[name].total(), effect, effect / sum(effects.values()))
        for name, effect in effects.items()
    ]
    assert_same_rows(queries.channel_removal_attribution(spark, folder), expected)


def test_attribution_is_null_and_probability_is_zero_without_conversions(spark):
    sessions = make_df(
        spark,
        "sessions",
        [{"visit_id": 1, "visit_start_time": "2024-01-01", "visitor_id": 1}],
    )
    hits = make_df(spark, "hits", [(1, "/", 1), (1, "/", 2)])
    assert collect_tuples(attribution.compute_removal_effects(sessions, hits)) == [
        ("(none)", 1, None, None)
    ]
    assert collect_tuples(attribution.compute_page_values(hits)) == [("/", 2, 0.0)]


def test_reach_is_within_five_percent_and_sketch_size_is_bounded(
    spark, folder, tmp_path
):
    exact = run_sql(
        folder,
        """
        SELECT grain, CAST(date_trunc(grain, dau_date) AS DATE) AS timespan, city, count(DISTINCT anonymous_id)
        FROM visits, (VALUES ('week'), ('month'), ('quarter')) AS grains(grain)
        WHERE anonymous_id IS NOT NULL AND dau_date IS NOT NULL
            AND city IN (SELECT city FROM geo WHERE country IS NOT NULL AND region IS NOT NULL)
        GROUP BY grain, timespan, ROLLUP (city)
        """,
    )
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(
            queries.approx_visitor_reach(spark, folder, str(tmp_path))
        )
    }
    assert actual == {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact}
    assert (
        Store(spark, tmp_path)
        .current()
        .read("sketches")
        .agg(F.max(F.length("sketch")))
        .first()[0]
        < 17_000
    )


def test_city_overlap_is_within_error_bounds(spark, folder):
    cities = {row["city"] for row in read_rows(folder, "geo")} - {None, "Not Specified"}
    visitors_by_city = defaultdict(set)
    for visit in read_rows(folder, "visits"):
        if visit["anonymous_id"] is not None and visit["city"] in cities:
            visitors_by_city[visit["city"]].add(visit["anonymous_id"])
    actual = collect_tuples(queries.approx_city_audience_overlap(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in visitors_by_city for b in visitors_by_city if a < b
    )
    for a, b, union_size, intersection_size in actual:
        assert union_size == pytest.approx(
            len(visitors_by_city[a] | visitors_by_city[b]), rel=0.05, abs=2
        )
        assert intersection_size == pytest.approx(
            len(visitors_by_city[a] & visitors_by_city[b]),
            abs=max(2, len(visitors_by_city[a] | visitors_by_city[b]) / 100),
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    visits = spark.range(0, 3_000_000, 1, 8).selectExpr(
        "IF(id % 500 = 0, 'heavy', IF(id % 1001 = 1, 'light', string(id % 2000000))) AS anonymous_id",
        "IF(id < 1500000, 'Dallas', 'London') AS city",
        "DATE '2024-01-01' AS dau_date",
    )
    geo = make_df(spark, "geo", EDGE_CASE_GEO)
    ((_, _, union_size, intersection_size),) = collect_tuples(
        audience.estimate_city_overlap(visits, geo)
    )
    assert union_size == pytest.approx(
        1_995_000, rel=0.01
    ) and intersection_size == pytest.approx(996_000, abs=19_950)
    total_reach_df = audience.estimate_reach(
        audience.build_daily_sketches(visits, geo)
    ).where("city IS NULL")
    assert [row.visitors for row in total_reach_df.collect()] == pytest.approx(
        [1_995_000] * 3, rel=0.05
    )
    ((_, visitor, row_count, monthly_total),) = collect_tuples(
        audience.find_heavy_hitters(visits)
    )
    assert (visitor, row_count, monthly_total) == (
        "heavy",
        pytest.approx(6000, abs=3000),
        3_000_000,
    )


def test_finds_all_heavy_hitters_and_excludes_infrequent_visitors(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT CAST(date_trunc('month', dau_date) AS DATE) AS start, anonymous_id, count(*),
            sum(count(*)) OVER (PARTITION BY start)
        FROM visits WHERE anonymous_id IS NOT NULL AND dau_date IS NOT NULL
        GROUP BY 1, 2
        """,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_heavy_visitors(spark, folder))
    }
    assert actual.keys() <= {row[:2] for row in exact}
    for month, visitor, row_count, monthly_total in exact:
        if (month, visitor) in actual:
            assert row_count >= monthly_total / 1000
            assert actual[month, visitor] == (
                pytest.approx(row_count, abs=monthly_total / 1000),
                monthly_total,
            )
        else:
            assert row_count < monthly_total / 500


def test_task_time_quantiles_are_within_one_percent_rank_error(spark, folder):
    task_times_sql = """
        SELECT isr_review, list(time_to_first_completed_task) FROM isr_summary
        WHERE isr_review IS NOT NULL AND isfinite(time_to_first_completed_task) GROUP BY 1
    """
    exact = dict(run_sql(folder, task_times_sql))
    actual = collect_tuples(approx_task_time_quartiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        outcome: len(values) for outcome, values in exact.items()
    }
    for outcome, n, *estimates in actual:
        assert estimates == sorted(estimates) and set(estimates) <= set(exact[outcome])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            assert (
                sum(value < estimate for value in exact[outcome])
                <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in exact[outcome])
                >= (quantile - 0.01) * n - 1
            )
