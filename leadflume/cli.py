"""The command line: `python -m leadflume COMMAND`, or this file under spark-submit."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume import catalog
from leadflume.facts.scope import Scope
from leadflume.functions.calendar import GRAINS, timestamp_ntz_literal
from leadflume.plans import dashboard, quality
from leadflume.plans import queries as jobs
from leadflume.plans.cube import publish_cube
from leadflume.plans.place_repair import MAX_DISTANCE, publish_repairs
from leadflume.plans.restatement import publish_restatement
from leadflume.plans.snapshot import MAX_AGE, read_snapshot, refresh_snapshot
from leadflume.plans.visitor_index import VisitorIndex
from leadflume.presets import PAST_YEAR, TODAY
from leadflume.reports.trend import METRICS
from leadflume.rules import DEFAULT_RULES, TRAFFIC, Rules
from leadflume.selection import DATE_COLUMNS, PRODUCT_COLUMNS, TOUR_MEASURES, Selection
from leadflume.session import build_session
from leadflume.sources.extracts import Extracts
from leadflume.sources.store import Store
from leadflume.sources.warehouse import Warehouse
from leadflume.streaming.crm import DealFacts, EngagementTrend, TourBookings
from leadflume.streaming.job import read_stream
from leadflume.streaming.web import CohortSizes, DailyVisitors, SessionMarkets

SELECTION_CHOICES = {
    "date_basis": DATE_COLUMNS,
    "grain": GRAINS,
    "attribution": PRODUCT_COLUMNS,
    "tour_basis": TOUR_MEASURES,
}
PATH_OPTIONS = {
    "input": "folder with the extracts",
    "snapshot": "folder of the reporting snapshot",
    "output": "folder to publish in",
    "file": "CSV file to write",
    "folder": "folder that a job publishes in",
}
PREVIEW_ROWS = 50

# Each streaming job, the extracts that it follows, and how to get its static inputs from the others.
STREAMS = {
    "daily-visitors": (DailyVisitors, ["visits"], lambda tables: [tables["geo"]]),
    "cohort-sizes": (CohortSizes, ["visits"], lambda tables: []),
    "session-markets": (SessionMarkets, ["sessions", "hits"], lambda tables: []),
    "deal-facts": (DealFacts, ["deals"], lambda tables: []),
    "tour-bookings": (TourBookings, ["meetings"], lambda tables: [tables]),
    "engagement-trend": (EngagementTrend, ["isr_detail"], lambda tables: []),
}


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the snapshot if it is missing or stale."""
    max_age = timedelta(hours=options.max_age_hours)
    warehouse = Warehouse(options.warehouse) if options.warehouse else None
    choices = {
        name: getattr(options, name)
        for name in ("now", "rules", "scope", "digests", "repair_places")
    }
    rebuilt = refresh_snapshot(
        spark,
        options.input,
        options.snapshot,
        max_age=max_age,
        warehouse=warehouse,
        **choices,
    )
    print(
        f"{'Rebuilt' if rebuilt else 'Still fresh'}; data updated {read_snapshot(spark, options.snapshot).built_at}"
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish every dashboard result for one selection."""
    print(
        dashboard.publish_dashboard(
            spark, options.snapshot, _build_selection(options), options.output
        ).folder
    )


def display(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the tiles, funnel labels, filter lists and one trend metric for one selection."""
    selection = _build_selection(options)
    print(
        dashboard.publish_display(
            spark, options.snapshot, selection, options.metric, options.output
        ).folder
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the trend for one selection as a CSV file."""
    dashboard.export_trend(
        read_snapshot(spark, options.snapshot).facts,
        _build_selection(options),
        options.file,
    )


def cube(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the snapshot's totals for every date basis, grain, city and product."""
    publish_cube(read_snapshot(spark, options.snapshot).facts, options.output)
    print(Store(spark, options.output).current().folder)


def validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the extracts, publish the failing rows, and exit with an error if a rule fails too often."""
    counts = quality.validate_extracts(Extracts(spark, options.input), options.output)
    _preview(counts)
    if not counts.where(
        F.col("failed_rows") > F.col("checked_rows") * options.max_share
    ).isEmpty():
        raise SystemExit(
            f"a rule fails on more than {options.max_share:.1%} of its table"
        )


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the snapshot's facts with the extracts."""
    facts = read_snapshot(spark, options.snapshot).facts
    _preview(quality.reconcile(facts, Extracts(spark, options.input), options.rules))


def restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the facts in which the snapshot differs from an earlier one, and show how monthly totals moved."""
    published = publish_restatement(
        spark, options.earlier, options.snapshot, options.output
    )
    _preview(published.read("totals").orderBy(F.desc("funnel_month"), "measure"))


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the visits and contacts with misspelt places repaired, and show the commonest unknown spellings."""
    published = publish_repairs(
        Extracts(spark, options.input), options.output, options.max_distance
    )
    _preview(published.read("repairs").orderBy(F.desc("row_count"), "stated"))


def index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add visits to the index from which audiences are counted and listed."""
    visits = Extracts(spark, options.input)["visits"]
    if options.since:
        visits = visits.where(
            F.col("received_at") >= timestamp_ntz_literal(options.since)
        )
    VisitorIndex(spark, options.output).add(visits)


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the stored spend facts, traffic facts and visitor cohorts up to date with newly received rows."""
    for name, job in {
        "spend": jobs.spend_late_backfill,
        "traffic": jobs.web_traffic_late_merge,
    }.items():
        _preview(
            job(
                spark,
                options.input,
                f"{options.output}/{name}",
                options.since,
                options.rules,
            )
        )
    jobs.visitor_cohort_upsert(spark, options.input, f"{options.output}/cohorts")


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that appear in the extracts' folders."""
    tables = Extracts(spark, options.input)
    kind, streamed, static_inputs = STREAMS[options.job]
    sources = [
        read_stream(spark, f"{options.input}/{table}.parquet", table)
        for table in streamed
    ]
    job = kind(spark, options.output, options.interval, options.rules)
    job.start(*sources, *static_inputs(tables)).awaitTermination()
    _preview(job.read())


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query; show its first rows, or publish all of them."""
    query = catalog.QUERIES[options.query]
    result = query(spark, options.input, **_build_query_arguments(query, options))
    if options.output:
        print(Store(spark, options.output).replace({options.query: result}).folder)
    else:
        _preview(result)


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List what the current version no longer needs, for a retention job to remove."""
    for path in Store(spark, options.folder).superseded():
        print(path)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    options.action(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    parser = argparse.ArgumentParser(
        prog="leadflume", description="Customer-acquisition analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *paths: str, **layout) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **layout
        )
        subparser.set_defaults(action=action)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, help=PATH_OPTIONS[path])
        return subparser

    refreshing = command(refresh, "input", "snapshot")
    refreshing.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=now,
        help="the current time, in UTC",
    )
    refreshing.add_argument(
        "--max-age-hours", type=float, default=MAX_AGE / timedelta(hours=1)
    )
    refreshing.add_argument(
        "--warehouse", help="JDBC address of a database to take the meetings from"
    )
    refreshing.add_argument(
        "--scope",
        type=_scope_file,
        help="TOML file of the allowed locations and products",
    )
    refreshing.add_argument(
        "--digests",
        action="store_true",
        help="store digests, so that restate reads less",
    )
    refreshing.add_argument(
        "--repair-places",
        action="store_true",
        help="count misspelt places where they belong",
    )
    _add_selection_arguments(command(report, "snapshot", "output"), now.date())
    displaying = command(display, "snapshot", "output")
    displaying.add_argument(
        "--metric", choices=METRICS, default=TRAFFIC, help="the trend column to show"
    )
    _add_selection_arguments(displaying, now.date())
    _add_selection_arguments(command(export, "snapshot", "file"), now.date())
    command(cube, "snapshot", "output")
    validating = command(validate, "input", "output")
    validating.add_argument(
        "--max-share",
        type=float,
        default=1.0,
        help="the share of rows that may fail a rule",
    )
    reconciling = command(reconcile, "input", "snapshot")
    restating = command(restate, "snapshot", "output")
    restating.add_argument(
        "--earlier",
        help="folder of the snapshot to compare with; by default the one it replaced",
    )
    repairing = command(repair, "input", "output")
    repairing.add_argument(
        "--max-distance",
        type=int,
        default=MAX_DISTANCE,
        help="the most edits in a misspelling",
    )
    indexing = command(index, "input", "output")
    indexing.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="add only the visits received from then",
    )
    merging = command(merge, "input", "output")
    merging.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="rows received from then are new",
    )
    streaming = command(stream, "input", "output")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )
    command(superseded, "folder")
    for builder in (refreshing, reconciling, merging, streaming):
        builder.add_argument(
            "--rules",
            type=_rules_file,
            default=DEFAULT_RULES,
            help="TOML file of business rules",
        )

    listing = "\n".join(
        f"  {name:<31}{catalog.get_query_summary(name)}" for name in catalog.QUERIES
    )
    running = command(
        run,
        "input",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    running.add_argument("query", choices=catalog.QUERIES, metavar="QUERY")
    running.add_argument("--output", help=PATH_OPTIONS["output"])
    running.add_argument(
        "--metric", choices=METRICS, help="the trend column, for queries that show one"
    )
    running.add_argument(
        "--rules",
        type=_rules_file,
        help="TOML file of business rules, for facts and reports",
    )
    _add_selection_arguments(running, today=None)
    return parser


def _rules_file(path: str) -> Rules:
    return _parse_config_file(path, Rules.from_toml)


def _scope_file(path: str) -> Scope:
    return _parse_config_file(path, lambda text: Scope(**tomllib.loads(text)))


def _parse_config_file(
    path: str, parse: Callable[[str], Rules | Scope]
) -> Rules | Scope:
    try:
        return parse(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _add_selection_arguments(
    parser: argparse.ArgumentParser, today: date | None
) -> None:
    parser.add_argument(
        "--today", type=date.fromisoformat, default=today, help="the reporting day"
    )
    parser.add_argument(
        "--start",
        type=date.fromisoformat,
        help="by default a year before the reporting day",
    )
    parser.add_argument(
        "--end",
        type=date.fromisoformat,
        help="by default the day before the reporting day",
    )
    parser.add_argument("--products", nargs="+", help="by default all")
    parser.add_argument("--cities", nargs="+", help="by default all")
    parser.add_argument(
        "--to-date",
        action="store_true",
        help="cut every period at the day that today's has reached",
    )
    for switch, choices in SELECTION_CHOICES.items():
        parser.add_argument(f"--{switch.replace('_', '-')}", choices=list(choices))


def _get_selection_overrides(options: argparse.Namespace) -> dict[str, object]:
    given = {
        name: getattr(options, name)
        for name in ("start", "end", "products", "cities", *SELECTION_CHOICES)
    }
    return {name: value for name, value in given.items() if value is not None}


def _build_selection(
    options: argparse.Namespace, default: Selection = PAST_YEAR
) -> Selection:
    """`default`, moved to the year before `--today` if there is one, and changed by the other options."""
    if options.today is not None:
        year = Selection.past_year(options.today)
        default = replace(default, start=year.start, end=year.end)
    return replace(
        default,
        to_date=(options.today or TODAY) if options.to_date else None,
        **_get_selection_overrides(options),
    )


def _build_query_arguments(
    query: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """The options as a query's arguments. An option that the query has no use for is an error."""
    parameters = inspect.signature(query).parameters
    given = {
        name: value
        for name in ("metric", "rules")
        if (value := getattr(options, name)) is not None
    }
    if unused := sorted(given.keys() - parameters.keys()):
        raise SystemExit(f"{options.query} takes no --{unused[0]}")
    if "selection" in parameters:
        return {
            **given,
            "selection": _build_selection(options, parameters["selection"].default),
        }
    days = (
        {"today": options.today, "through": options.today - timedelta(days=1)}
        if options.today
        else {}
    )
    arguments = {name: day for name, day in days.items() if name in parameters}
    if _get_selection_overrides(options) or options.to_date or (days and not arguments):
        raise SystemExit(f"{options.query} cannot be narrowed by these options")
    return {**given, **arguments}


def _preview(result: DataFrame) -> None:
    result.show(PREVIEW_ROWS, truncate=40)


if __name__ == "__main__":
    main()
