"""The reporting snapshot: the fact table and both sales-rep tables, stored together and replaced atomically.

A deal that closes today changes the cohort of a contact from last year, and a late-arriving visit can move a visitor to
another cohort. The snapshot therefore uses a full refresh rather than incremental appends.
"""

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadflume.facts.layout import to_facts
from leadflume.facts.scope import Scope, apply_scope
from leadflume.facts.table import build_events
from leadflume.operators.clustering import cluster_by_z_order, row_group_options
from leadflume.operators.differences import compute_partition_digests
from leadflume.operators.joins import estimate_size_bytes
from leadflume.plans.place_repair import with_repaired_places
from leadflume.rules import DEFAULT_RULES, Rules
from leadflume.sources.extracts import Extracts, Tables, override_tables
from leadflume.sources.schemas import EXTRACT_SCHEMAS, FACT_SCHEMA
from leadflume.sources.store import Store, Version, unsorted_writes
from leadflume.sources.warehouse import Warehouse, meeting_tables

MAX_AGE = timedelta(hours=24)
DATE_AXES = ("funnel_date", "cohort_date")
DIGEST_GROUP_COLUMNS = ("measure", "funnel_month", "cohort_month")
SALES_REP_TABLES = ("isr_summary", "isr_detail")
SNAPSHOT_SCHEMAS = {
    "facts": FACT_SCHEMA,
    **{table: EXTRACT_SCHEMAS[table] for table in SALES_REP_TABLES},
}


@dataclass(frozen=True)
class Snapshot:
    """The tables of a single build, which remain readable and unchanged while later builds are published."""

    facts: DataFrame
    isr_summary: DataFrame
    isr_detail: DataFrame
    built_at: datetime
    scope: Scope | None = None
    stored_digests: DataFrame | None = None

    @property
    def digests(self) -> DataFrame:
        """Fact digests per measure, event month and cohort month, computed in one scan if not already stored."""
        return (
            compute_partition_digests(self.facts, DIGEST_GROUP_COLUMNS)
            if self.stored_digests is None
            else self.stored_digests
        )


def write_snapshot(
    tables: Tables,
    snapshot_dir: str,
    built_at: datetime,
    rules: Rules = DEFAULT_RULES,
    scope: Scope | None = None,
    digests: bool = False,
    repair_places: bool = False,
) -> None:
    """Build a snapshot and atomically replace any previous one. Readers see no change until it is complete.

    Facts are partitioned by measure and Z-ordered on both dates, so a report on either date basis skips most row
    groups. A `scope` filters the CRM facts and is stored with them. Writing `digests` costs one scan of the new facts
    and saves one in every snapshot comparison. With `repair_places`, misspelt places in visits and leads are corrected
    before the build, and the setting is recorded in the version's notes.
    """
    if repair_places:
        tables = with_repaired_places(tables)
    events = build_events(apply_scope(tables, scope) if scope else tables, rules=rules)
    input_bytes = sum(
        estimate_size_bytes(tables[table])
        for table in ("spend", "visits", "contacts", "deals")
    )
    # Cluster and sort events before exploding them into one fact per product and adding the calendar columns.
    clustered_events = cluster_by_z_order(
        events, DATE_AXES, input_bytes, within=["measure"]
    )
    facts = to_facts(clustered_events.sortWithinPartitions("measure", "curve"))
    snapshot_tables = {
        "facts": facts,
        **{table: tables[table] for table in SALES_REP_TABLES},
    }

    draft = Store(facts.sparkSession, snapshot_dir).draft()
    with unsorted_writes(facts.sparkSession):
        draft.write(
            snapshot_tables,
            partition_by={"facts": "measure"},
            options={"facts": row_group_options(input_bytes)},
        )
    if digests:
        draft.write(
            {
                "digests": compute_partition_digests(
                    draft.read("facts", FACT_SCHEMA), DIGEST_GROUP_COLUMNS
                )
            }
        )
    draft.publish(
        built_at=built_at, scope=scope and asdict(scope), places_repaired=repair_places
    )


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    """Read the latest complete snapshot with its declared schemas. Raises FileNotFoundError if there is none."""
    return read_snapshot_version(Store(spark, snapshot_dir).current())


def read_snapshot_version(version: Version) -> Snapshot:
    """Read the snapshot from a specific published version."""
    tables = {
        table: version.read(table, schema) for table, schema in SNAPSHOT_SCHEMAS.items()
    }
    digests = version.read("digests") if "digests" in version.schemas else None
    return Snapshot(
        **tables,
        built_at=_built_at(version),
        scope=_scope(version),
        stored_digests=digests
    )


def refresh_snapshot(
    spark: SparkSession,
    input_dir: str,
    snapshot_dir: str,
    now: datetime,
    max_age: timedelta = MAX_AGE,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
    scope: Scope | None = None,
    digests: bool = False,
    repair_places: bool = False,
) -> bool:
    """Rebuild the snapshot if it is missing, older than `max_age` or has a different `scope`. Return True if rebuilt.

    Safe to call repeatedly from a scheduler. An interrupted rebuild leaves the stale snapshot in place, so the next
    call retries. If `warehouse` is given, meetings are read from it instead of from files. Like `scope`,
    `repair_places` affects the facts, so a snapshot built with a different setting is always treated as stale.
    """
    latest = Store(spark, snapshot_dir).latest()
    is_recent = latest is not None and now - _built_at(latest) <= max_age
    if (
        is_recent
        and _scope(latest) == scope
        and latest.notes.get("places_repaired", False) == repair_places
    ):
        return False
    tables: Tables = Extracts(spark, input_dir)
    if warehouse is not None:
        # Keep the contacts extract: leads need contact columns that the warehouse's meeting tables do not include.
        tables = override_tables(
            tables,
            **{
                **meeting_tables(spark, warehouse, rules),
                "contacts": tables["contacts"],
            }
        )
    write_snapshot(tables, snapshot_dir, now, rules, scope, digests, repair_places)
    return True


def _built_at(version: Version) -> datetime:
    return datetime.fromisoformat(version.notes["built_at"])


def _scope(version: Version) -> Scope | None:
    scope_fields = version.notes.get("scope")
    return scope_fields and Scope(**scope_fields)
