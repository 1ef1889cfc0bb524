"""Group conversation turns into size-bounded parts and aggregate per-part results by conversation.

Turns have an integer `conv_id`, an integer `turn`, a `role` and a `text`. All operators on turns follow these rules:

- A null role or text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Rows with a null `conv_id` form a single conversation with a null id.
- Turns are ordered by `turn` (nulls first), then by role and text. Duplicate rows count as separate turns.
- All other columns are dropped, regardless of name. Empty input produces empty output.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.llm.tasks import Columns, map_batches, sanitize_text
from leadflume.operators.joins import broadcast_if_small, lookup
from leadflume.operators.ranking import with_position
from leadflume.sources.scratch import materialize

MAX_TURNS_PER_PART = 1024
# A turn's weight grows by one per this many bytes of text, which also caps a part at roughly 16 MB.
TURN_BYTES = 16 * 1024
PART_KEY = ("conv_id", "part", "n_parts")
ROWS_PER_BATCH = 4096


def split_conversations(
    turns: DataFrame, max_turns_per_part: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Return one row per part with `conv_id`, `part` (0-based), `n_parts` and sorted `turns` as (turn, role, text).

    Most conversations fit in one part. Those with more than `max_turns_per_part` turns, or fewer but very long ones,
    are split into consecutive parts using distributed ranking, so no task holds the entire conversation. Individual
    turns are never split. The output is partitioned by the hash column `key`.
    """
    if max_turns_per_part < 2:
        raise ValueError("a part must have room for two turns")
    id_cols = (F.col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    normalized_df = turns.select(
        *id_cols, sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    weights_df = normalized_df.groupBy("conv_id").agg(
        F.sum(_turn_weight(max_turns_per_part)).alias("needed")
    )
    oversized_df = materialize(weights_df.where(F.col("needed") > max_turns_per_part))

    assigned_df = normalized_df.selectExpr(
        "*", "0L AS part", "1L AS n_parts", "1 AS copies"
    )
    if not oversized_df.isEmpty():
        join_oversized = partial(
            lookup,
            table=broadcast_if_small(oversized_df),
            on="conv_id",
            match_nulls=True,
        )
        assigned_df = join_oversized(assigned_df, how="left_anti").unionByName(
            _assign_parts(
                join_oversized(normalized_df, how="inner"), max_turns_per_part
            )
        )

    partitioned_df = assigned_df.withColumn(
        "key", F.xxhash64("conv_id", "part")
    ).repartition("key")
    exploded_df = partitioned_df.withColumn(
        "row",
        F.explode(F.array_repeat(F.struct("turn", "role", "text"), F.col("copies"))),
    )
    return exploded_df.groupBy("key", *PART_KEY).agg(
        F.sort_array(F.collect_list("row")).alias("turns")
    )


def aggregate_by_conversation(parts: DataFrame, digests: Sequence[str]) -> DataFrame:
    """Aggregate per-part rows into one row per `conv_id`, summing numbers and concatenating strings in part order.

    Values must be non-null. Columns listed in `digests` become the hex SHA-256 of their concatenated strings.
    Single-part conversations are hashed before the shuffle. A digest must be computed sequentially, so the parts of a
    longer conversation are streamed through a single task.
    """
    dtypes = {
        name: dtype for name, dtype in parts.dtypes if name not in ("part", "n_parts")
    }
    single_part_digests = {
        name: F.when(F.col("n_parts") == 1, F.unhex(F.sha2(name, 256)))
        for name in digests
    }
    prehashed_df = parts.withColumns(
        {
            name: F.coalesce(single_part_digests[name], F.col(name).cast("binary"))
            for name in digests
        }
    )
    sorted_df = prehashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return map_batches(
        sorted_df, partial(_aggregate_batches, list(dtypes), digests), schema
    )


def _turn_weight(max_turns_per_part: int) -> Column:
    return F.expr(
        f"least(1 + octet_length(text) div {TURN_BYTES}, {max_turns_per_part})"
    )


def _assign_parts(turns: DataFrame, max_turns_per_part: int) -> DataFrame:
    """Assign each turn to the part where its cumulative weight ends, collapsing duplicates per part into `copies`."""

    def copies_before(part_expr: str) -> str:
        return f"least(greatest(({part_expr}) * {max_turns_per_part} - position, 0) div room, copies)"

    distinct_df = (
        turns.groupBy(*turns.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("room", _turn_weight(max_turns_per_part))
    )
    ranked_df = with_position(
        distinct_df,
        ["turn", "role", "text"],
        ["conv_id"],
        F.col("copies") * F.col("room"),
    )
    first_part, last_part = (
        f"(position + {copies} * room - 1) div {max_turns_per_part}"
        for copies in ("1", "copies")
    )
    return ranked_df.selectExpr(
        "*", f"explode(sequence({first_part}, {last_part})) AS part"
    ).selectExpr(
        "conv_id",
        "turn",
        "role",
        "text",
        "part",
        f"(needed - 1) div {max_turns_per_part} + 1 AS n_parts",
        f"int({copies_before('part + 1')} - {copies_before('part')}) AS copies",
    )


def _aggregate_batches(
    names: list[str], digests: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def merge_parts(parts: Iterator[dict]) -> dict:
        row = next(parts)
        if row["n_parts"] == 1:
            return row | {name: row[name].hex() for name in digests}
        hashers = {name: sha256(row[name]) for name in digests}
        string_chunks = {
            name: [row[name]] for name in names if isinstance(row[name], str)
        }
        numeric_cols = set(names) - {"conv_id", *hashers, *string_chunks}
        for part in parts:
            row.update({name: row[name] + part[name] for name in numeric_cols})
            for name, hasher in hashers.items():
                hasher.update(part[name])
            for name, chunks in string_chunks.items():
                chunks.append(part[name])
        row.update({name: "".join(chunks) for name, chunks in string_chunks.items()})
        return row | {name: hasher.hexdigest() for name, hasher in hashers.items()}

    rows = (row for batch in batches for row in batch.to_pylist())
    merged_rows = (
        merge_parts(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
    )
    while output_batch := list(islice(merged_rows, ROWS_PER_BATCH)):
        yield {name: [row[name] for row in output_batch] for name in names}
