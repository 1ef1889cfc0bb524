"""Repair conversation structure with the minimum-cost edits that make user and assistant turns alternate.

Fault detection and edits run as column expressions. Python UDFs receive only one-letter role and fault codes for each
turn, and align them to the conversation grammar as described in `turn_alignment`.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.llm.conversations import (
    PART_KEY,
    MAX_TURNS_PER_PART,
    split_conversations,
    aggregate_by_conversation,
)
from leadflume.llm.expressions import let
from leadflume.llm.tasks import make_arrow_udf
from leadflume.llm.turn_alignment import (
    BLANK,
    DUPLICATE,
    END,
    INNER_STATES,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    AlignmentPath,
    TransitionFn,
    align_turns,
    follow,
)
from leadflume.operators.joins import lookup
from leadflume.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

TURN_SCHEMA = "struct<turn: long, role: string, text: string>"
PLAN_SCHEMA = "struct<cost: long, audit: string, outcome: array<struct<source: int, role: string>>>"
SUMMARY_SCHEMA = (
    "array<struct<entry: string, exit: string, cost: long, rank: string, length: long>>"
)
BOUNDARY_STATES_SCHEMA = "array<struct<entry: string, exit: string, first_turn: long>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Return the faults, minimum-cost edits and `repaired` turns of each conversation, with one row per part.

    Only a turn's first matching fault is reported: `blank` if it has only ASCII whitespace, `duplicate` if an earlier
    turn has the same role and text, and `truncated` unless it ends with ".", "!" or "?". `faults` holds that fault's
    initial, or a dash, for each turn. `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions
    between adjacent turns. Roles are identified by their first letter.

    Blank and duplicate turns are deleted. Other turns are kept, deleted or relabelled as user or assistant, and empty
    user or assistant turns are inserted, so that the result is either empty or an optional system turn followed by
    user/assistant pairs. `audit` is the edit script with the lowest `cost`, with ties broken alphabetically.
    `repaired` holds the resulting (turn, role, text) structs, numbered from 0 across the conversation.

    Parts have at most `part_turns` turns, and concatenating them in order gives the same result as not splitting.
    Nulls, ties, duplicate rows, extra columns and empty input are handled as in `conversations`, so null text is blank
    and a repeated row is a duplicate. Texts of any length are shuffled once and never sent to Python.
    """
    parts = split_conversations(turns, part_turns)
    empty_history = {
        "earlier": F.array().cast("array<binary>"),
        "previous": F.lit(None).cast(TURN_SCHEMA),
    }
    repairs = _repair(
        _with_default_boundary_states(
            _diagnose(parts.where("n_parts = 1").withColumns(empty_history))
        ),
        costs,
    )

    multipart = parts.where("n_parts > 1")
    if multipart.isEmpty():
        return repairs
    diagnosed = materialize(_diagnose(_with_history(materialize(multipart))))
    summary_udf = make_arrow_udf(
        turns.sparkSession, partial(_summarise_turns, costs), SUMMARY_SCHEMA
    )
    summaries = diagnosed.withColumn(
        "summary", summary_udf("roles", "faults", F.col("part") == F.col("n_parts") - 1)
    )
    boundary_states = _find_best_boundary_states(summaries, part_turns)
    return repairs.unionByName(
        _repair(
            lookup(diagnosed, boundary_states, ["conv_id", "part"], match_nulls=True),
            costs,
        )
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return repairs.select("conv_id", F.inline("repaired"))


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, cost, audit and the SHA-256 of its repaired `role:text` lines."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(
            F.when(turn["turn"] > 0, "\n").otherwise(""),
            turn["role"],
            F.lit(":"),
            turn["text"],
        )

    repaired_text = F.array_join(F.transform("repaired", serialize_turn), "").alias(
        "repaired_sha256"
    )
    return aggregate_by_conversation(
        repairs.select(*PART_KEY, *COUNT_COLUMNS, "audit", repaired_text),
        ["repaired_sha256"],
    )


def _hash_turn(turn: Column) -> Column:
    return F.unhex(
        F.sha2(
            F.concat_ws(":", F.length(turn["role"]), turn["role"], turn["text"]), 256
        )
    )


def _role_initial(turn: Column) -> Column:
    initial = F.left(turn["role"], F.lit(1))
    return F.when(initial.isin(*"sua"), initial).when(turn.isNotNull(), "?")


def _diagnose(parts: DataFrame) -> DataFrame:
    """Detect faults in `turns`, given the `previous` turn and the digests of turns also seen in `earlier` parts."""

    def detect_faults(digests: Column) -> Column:
        def classify_turn(turn: Column, index: Column) -> Column:
            last_char = F.right(F.rtrim(turn["text"], F.lit(WHITE_SPACE)), F.lit(1))
            is_duplicate = (
                F.array_position(digests, digests[index]) <= index
            ) | F.array_contains("earlier", digests[index])
            truncation_code = F.when(last_char.isin(*SENTENCE_ENDS), SOUND).otherwise(
                TRUNCATED
            )
            return (
                F.when(~turn["text"].rlike(f"[^{WHITE_SPACE}]"), BLANK)
                .when(is_duplicate, DUPLICATE)
                .otherwise(truncation_code)
            )

        return F.array_join(F.transform("turns", classify_turn), "")

    def sum_over_adjacent_turns(count_fn: Callable[[Column, Column], Column]) -> Column:
        counts = F.zip_with(F.concat(F.array("previous"), "turns"), "turns", count_fn)
        return F.aggregate(F.array_compact(counts), F.lit(0).cast("long"), F.try_add)

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return F.when(
            current["turn"] > previous["turn"],
            F.try_subtract(current["turn"] - 1, previous["turn"]),
        )

    def is_invalid_transition(previous: Column, current: Column) -> Column:
        return (
            ~F.concat(_role_initial(previous), _role_initial(current)).isin(
                *VALID_ROLE_TRANSITIONS
            )
        ).cast("long")

    diagnostics = F.struct(
        F.array_join(F.transform("turns", _role_initial), "").alias("roles"),
        let(F.transform("turns", _hash_turn), detect_faults).alias("faults"),
        F.coalesce(
            sum_over_adjacent_turns(count_missing_turns), F.lit(2**63 - 1)
        ).alias("gaps"),
        sum_over_adjacent_turns(is_invalid_transition).alias("illegal"),
    )
    # Use a generator to emit plain columns: Spark cannot plan a Python UDF with these lambdas in its arguments.
    return parts.select(*PART_KEY, "turns", F.inline(F.array(diagnostics)))


def _repair(diagnosed: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_turn(step: Column, index: Column) -> Column:
        source_turn = F.get("turns", step["source"])
        role = F.coalesce(step["role"], source_turn["role"])
        text = F.coalesce(source_turn["text"], F.lit(""))
        return F.struct(
            (F.col("first_turn") + index).alias("turn"),
            role.alias("role"),
            text.alias("text"),
        )

    plan_udf = make_arrow_udf(
        diagnosed.sparkSession, partial(_plan_repair, costs), PLAN_SCHEMA
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return diagnosed.withColumn(
        "plan", plan_udf("roles", "faults", "entry", "exit")
    ).select(
        *PART_KEY,
        "gaps",
        *(
            F.regexp_count("faults", F.lit(code)).cast("long").alias(name)
            for name, code in fault_codes.items()
        ),
        "illegal",
        "faults",
        "plan.cost",
        "plan.audit",
        F.transform("plan.outcome", build_repaired_turn).alias("repaired"),
    )


def _plan_repair(
    costs: EditCosts, roles: str, faults: str, entry: str, state: str
) -> tuple:
    """Return the best alignment path's cost and audit, plus the source index and any new role of each output turn."""
    path = align_turns(roles, faults, entry, state == END, costs)[state]
    output_turns = []
    source_index = 0
    previous_role = entry
    for edit in path.audit:
        if edit == "K":
            output_turns.append((source_index, None))
            previous_role = roles[source_index]
        elif edit != "D":
            role = "assistant" if previous_role == "u" else "user"
            output_turns.append((source_index if edit == "R" else None, role))
            previous_role = role[0]
        source_index += edit != "I"
    return path.cost, path.audit, output_turns


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"entry": F.lit(START), "exit": F.lit(END), "first_turn": F.lit(0).cast("long")}
    )


def _with_history(parts: DataFrame) -> DataFrame:
    """Add the `earlier` and `previous` columns that `_diagnose` needs from preceding parts."""
    null_safe_join = partial(lookup, match_nulls=True)
    digests = parts.select(
        "conv_id",
        "part",
        F.explode(F.array_distinct(F.transform("turns", _hash_turn))).alias("digest"),
    )
    first_occurrences = digests.groupBy("conv_id", "digest").agg(
        F.min("part").alias("first_part")
    )
    duplicates = null_safe_join(
        digests, first_occurrences, ["conv_id", "digest"]
    ).where("part > first_part")
    earlier_digests = duplicates.groupBy("conv_id", "part").agg(
        F.collect_list("digest").alias("earlier")
    )
    previous_turns = parts.selectExpr(
        "conv_id", "part + 1 AS part", "element_at(turns, -1) AS previous"
    )
    return null_safe_join(
        null_safe_join(parts, earlier_digests, ["conv_id", "part"]),
        previous_turns,
        ["conv_id", "part"],
    )


def _find_best_boundary_states(summaries: DataFrame, group_size: int) -> DataFrame:
    """Return each part's `entry` and `exit` states on its conversation's best path, and its `first_turn` number.

    Consecutive summaries are merged recursively until one group per conversation remains. A group's boundary states
    then determine those of its members, so no task sees more than `group_size` summaries of a conversation.
    """
    spark = summaries.sparkSession
    members = F.sort_array(F.collect_list(F.struct("part", "summary")))["summary"]
    grouped = summaries.groupBy(
        "conv_id", F.expr(f"part div {group_size} AS number")
    ).agg(members.alias("members"))
    groups = materialize(grouped.withColumnRenamed("number", "part"))
    if groups.where("part > 0").isEmpty():
        resolved_groups = _with_default_boundary_states(groups)
    else:
        group_summaries = groups.withColumn(
            "summary",
            make_arrow_udf(spark, _summarise_group, SUMMARY_SCHEMA)("members"),
        )
        resolved_groups = lookup(
            groups,
            _find_best_boundary_states(group_summaries, group_size),
            ["conv_id", "part"],
            match_nulls=True,
        )
    boundary_states = make_arrow_udf(
        spark, _resolve_member_boundary_states, BOUNDARY_STATES_SCHEMA
    )("members", "entry", "exit", "first_turn")
    member_states = resolved_groups.select(
        "conv_id", "part", F.posexplode(boundary_states).alias("member", "ends")
    )
    return member_states.selectExpr(
        "conv_id", f"part * {group_size} + member AS part", "ends.*"
    )


def _summarise_routes(transition: TransitionFn) -> list[tuple]:
    """Summarise the alignment paths between all states. Audits only break ties, so each is reduced to its rank."""
    paths = [
        (path.audit, entry, state, path)
        for entry in INNER_STATES
        for state, path in transition(entry).items()
    ]
    ranked = enumerate(sorted(paths), ord("a"))
    return [
        (entry, state, path.cost, chr(rank), path.length)
        for rank, (_, entry, state, path) in ranked
    ]


def _get_routes_from_entry(
    summary: list[dict], entry: str
) -> Mapping[str, AlignmentPath]:
    return {
        row["exit"]: AlignmentPath(row["cost"], row["rank"], row["length"])
        for row in summary
        if row["entry"] == entry
    }


def _summarise_turns(
    costs: EditCosts, roles: str, faults: str, is_last: bool
) -> list[tuple]:
    return _summarise_routes(
        lambda entry: align_turns(roles, faults, entry, is_last, costs)
    )


def _summarise_group(members: list[list[dict]]) -> list[tuple]:
    return _summarise_routes(
        partial(
            follow, [partial(_get_routes_from_entry, summary) for summary in members]
        )
    )


def _resolve_member_boundary_states(
    members: list[list[dict]], entry: str, last: str, first_turn: int
) -> list[tuple]:
    transitions = [partial(_get_routes_from_entry, summary) for summary in members]
    boundary_states = []
    for transition, state in zip(transitions, follow(transitions, entry)[last].states):
        boundary_states.append((entry, state, first_turn))
        entry, first_turn = state, first_turn + transition(entry)[state].length
    return boundary_states
