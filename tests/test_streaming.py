"""Check that streaming results match batch results regardless of arrival order or failure timing."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadflume import Extracts
from leadflume.facts.meetings import build_contact_bookings
from leadflume.facts.sessions import count_sessions_by_market
from leadflume.facts.table import build_facts
from leadflume.sources.schemas import EXTRACT_SCHEMAS, SchemaError
from leadflume.streaming.crm import DealFacts, EngagementTrend, TourBookings
from leadflume.streaming.job import STATE_SETTINGS, read_stream
from leadflume.streaming.web import CohortSizes, DailyVisitors, SessionMarkets
from tests.support import arrow_table, assert_same_rows, read_rows, stopped_at_publish

NUM_BATCHES = 3
KNOWN_CITIES = {"Dallas", "London", "Londonmere", "São Verano"}
parametrize_failure_timing = pytest.mark.parametrize(
    "after", [False, True], ids=["killed before storing", "killed after storing"]
)


@pytest.fixture
def stream(spark, awkward, tmp_path, settings):
    """Return a factory that streams an edge-case extract as micro-batches of randomly ordered rows."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def make_stream(table):
        rows = read_rows(awkward, table)
        input_dir = tmp_path / "inbox" / table
        random.Random(5).shuffle(rows)
        input_dir.mkdir(parents=True)
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                arrow_table(EXTRACT_SCHEMAS[table], rows[batch_id::NUM_BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )
        return read_stream(spark, str(input_dir), table, files_per_batch=1)

    return make_stream


def run_with_injected_failure(job, *inputs, at, after):
    with stopped_at_publish(at, after=after):
        job.start(*inputs).awaitTermination()
    restarted_query = job.start(*inputs)
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress.batchId == NUM_BATCHES - 1
    return job.read()


def get_week_start(day):
    return day - timedelta(day.weekday())


@parametrize_failure_timing
def test_daily_visitors(spark, awkward, stream, tmp_path, after):
    visitor_ids = defaultdict(set)
    paid_visitor_ids = defaultdict(set)
    for visit in read_rows(awkward, "visits"):
        if visit["dau_date"] and visit["city"] in KNOWN_CITIES:
            key = (
                visit["dau_date"],
                visit["city"],
                visit["product_orig"] or "Not Specified",
            )
            visitor_ids[key].add(visit["anonymous_id"])
            if visit["true_paid"] == 1:
                paid_visitor_ids[key].add(visit["anonymous_id"])
    job = DailyVisitors(spark, f"{tmp_path}/job")
    geo = Extracts(spark, awkward)["geo"]
    result = run_with_injected_failure(job, stream("visits"), geo, at=2, after=after)
    assert_same_rows(
        result,
        [
            (*key, len(ids), len(paid_visitor_ids[key]))
            for key, ids in visitor_ids.items()
        ],
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


@parametrize_failure_timing
def test_cohort_sizes(spark, awkward, stream, tmp_path, after):
    dates_by_visitor = defaultdict(set)
    for visit in read_rows(awkward, "visits"):
        if visit["dau_date"]:
            dates_by_visitor[visit["anonymous_id"]].add(visit["dau_date"])
    sizes = Counter(get_week_start(min(dates)) for dates in dates_by_visitor.values())
    returning = Counter(
        get_week_start(min(dates))
        for dates in dates_by_visitor.values()
        if len(dates) > 1
    )
    result = run_with_injected_failure(
        CohortSizes(spark, f"{tmp_path}/job"), stream("visits"), at=2, after=after
    )
    assert_same_rows(
        result, [(week, size, returning[week]) for week, size in sizes.items()]
    )


def test_batch_accesses_state_only_for_its_visitors_and_preaggregates_hot_keys(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    job = CohortSizes(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    late_visits = [
        ("0", "2024-01-03"),
        ("1", "2024-03-06"),
        *[("hot", f"2024-03-0{day}") for day in (4, 5)] * 4000,
    ]
    for batch_id, visits in enumerate(
        [[(str(visitor), "2024-03-06") for visitor in range(300)], late_visits]
    ):
        pq.write_table(
            arrow_table(EXTRACT_SCHEMAS["visits"], visits),
            input_dir / f"{batch_id}.parquet",
        )
        query = job.start(read_stream(spark, str(input_dir), "visits"))
        query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert sorted(operator.numRowsUpdated for operator in state_operators) == [2, 3]
    assert all(
        operator.customMetrics["rocksdbGetCount"] < 10 for operator in state_operators
    )
    assert_same_rows(job.read(), [(date(2024, 1, 1), 1, 1), (date(2024, 3, 4), 300, 1)])


@parametrize_failure_timing
def test_session_markets(spark, awkward, stream, tmp_path, after):
    tables = Extracts(spark, awkward)
    source_columns = ["medium", "source", "campaign", "continent"]
    expected = count_sessions_by_market(
        tables["sessions"].withColumns(dict.fromkeys(source_columns, F.lit(""))),
        tables["hits"],
    )
    job = SessionMarkets(spark, f"{tmp_path}/job")
    result = run_with_injected_failure(
        job, stream("sessions"), stream("hits"), at=2, after=after
    )
    assert_same_rows(
        result, expected.drop(*source_columns).where("visit_date IS NOT NULL")
    )


@parametrize_failure_timing
def test_tour_bookings(spark, awkward, stream, tmp_path, after):
    tables = Extracts(spark, awkward)
    expected = build_contact_bookings(tables, tables["contacts"].select("contact_id"))
    result = run_with_injected_failure(
        TourBookings(spark, f"{tmp_path}/job"),
        stream("meetings"),
        tables,
        at=2,
        after=after,
    )
    assert_same_rows(
        result, expected.selectExpr("*", "coalesce(tour_time > earliest_time, false)")
    )


@parametrize_failure_timing
def test_engagement_trend(spark, awkward, stream, tmp_path, after):
    totals = defaultdict(int)
    for row in read_rows(awkward, "isr_detail"):
        if None not in (row["engagement_date"], row["product"], row["city"]):
            totals[
                get_week_start(row["engagement_date"]),
                row["city"],
                row["engagement_type"],
            ] += (
                row["engagements"] or 0
            )
    result = run_with_injected_failure(
        EngagementTrend(spark, f"{tmp_path}/job"),
        stream("isr_detail"),
        at=2,
        after=after,
    )
    assert_same_rows(result, [(*key, total) for key, total in totals.items()])


def test_replayed_batch_does_not_duplicate_deal_facts(spark, awkward, stream, tmp_path):
    job = DealFacts(spark, f"{tmp_path}/job")
    deals = stream("deals")
    job.start(deals).awaitTermination()
    # Delete the last checkpoint commit to simulate a crash just after that batch was written.
    for commit in (tmp_path / "job" / "progress" / "commits").glob(
        f"*{NUM_BATCHES - 1}*"
    ):
        commit.unlink()
    restarted_query = job.start(deals)
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0].batchId == NUM_BATCHES - 1
    assert_same_rows(
        job.read(),
        build_facts(Extracts(spark, awkward), ["opptys", "won", "deal_revenue"]),
    )


def test_job_with_trigger_interval_stays_active(spark, stream, tmp_path):
    job = EngagementTrend(spark, f"{tmp_path}/job", interval="100 milliseconds")
    query = job.start(stream("isr_detail"))
    try:
        query.processAllAvailable()
        assert query.isActive and not job.read().isEmpty()
    finally:
        query.stop()


def test_read_stream_accepts_empty_dir_and_rejects_schema_mismatch(spark, tmp_path):
    assert read_stream(spark, str(tmp_path), "hits").isStreaming
    pq.write_table(
        arrow_table(EXTRACT_SCHEMAS["sessions"], []), tmp_path / "misplaced.parquet"
    )
    with pytest.raises(SchemaError, match="page_path is missing"):
        read_stream(spark, str(tmp_path), "hits")


@pytest.mark.parametrize("column", ["acquisition_channel", "monthly_amount"])
def test_stream_fails_when_new_file_is_missing_a_column(
    spark, worked, tmp_path, column
):
    deals = pq.read_table(f"{worked}/deals.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(deals, input_dir / "first.parquet")
    job = DealFacts(spark, f"{tmp_path}/job")
    deals_stream = read_stream(spark, str(input_dir), "deals")
    job.start(deals_stream).awaitTermination()
    pq.write_table(deals.drop_columns(column), input_dir / "second.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"deals: {column} is missing in .*second.parquet"
    ):
        job.start(deals_stream).awaitTermination()
    assert job.read().count() == 18
