"""Format chats for training as prefix trees that deduplicate the leading turns shared by conversations.

A tree is a single token sequence with one node per turn in depth-first order. Each token keeps the position it has in
its own conversations, and attends to the spans of its node's ancestors and to its own node up to itself. A model
therefore computes exactly the same result for each conversation as it would for that conversation alone.

Sorting conversations by their turns puts them in depth-first order, so trees are built in one pass over sorted rows,
and a hot key, such as a system prompt shared by a third of all conversations, is spread over as many tasks as needed.
Conversations that share only such a prompt are not reshuffled, since every task has enough of them to fill trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.llm.characters import segment_positions, segment_sums
from leadflume.llm.chat_template import format_turn, parse_turns, unescape
from leadflume.llm.conversations import (
    PART_KEY,
    MAX_TURNS_PER_PART,
    split_conversations,
    aggregate_by_conversation,
)
from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_batches,
    iter_slices_by_size,
)
from leadflume.llm.tokens import encode_texts, raw_bytes, token_pieces
from leadflume.operators.joins import broadcast_if_small, lookup
from leadflume.operators.ranking import with_position
from leadflume.sources.scratch import materialize

# Up to this many conversations with the same first turn stay in one task. Larger groups are range-partitioned.
SMALL_PREFIX_GROUP_SIZE = 256
ENCODING_BATCH_BYTES = 16 * 1024 * 1024
TOKENS_PER_BATCH = 2**19

NODE_SCHEMA = "struct<start: int, end: int, parent: int, weight: int, ancestors: array<struct<start: int, end: int>>>"
MEMBER_SCHEMA = "struct<conv_id: long, part: long, n_parts: long, node: int>"
TREE_SCHEMA = f"""ids array<int>, position_ids array<long>, loss_mask array<boolean>, nodes array<{NODE_SCHEMA}>,
    conversations array<{MEMBER_SCHEMA}>"""
DECODED_SCHEMA = """conv_id long, part long, n_parts long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string"""


@dataclass(frozen=True)
class TreeOptions:
    """Tree size and loss options. A tree accepts no more conversations beyond `max_tokens` or `max_conversations`.

    The loss mask includes the text of `trained_roles`, plus their closing delimiter if `train_on_closing` is set.
    """

    max_tokens: int = 32768
    max_conversations: int = 4096
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False


def build_prefix_trees(
    turns: DataFrame,
    tokenizer_file: str,
    options: TreeOptions = TreeOptions(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Return one row per prefix tree, with its token `ids`, `position_ids`, `loss_mask`, `nodes` and `conversations`.

    Turns are formatted by `chat_template` and encoded by a byte-level tokenizer. Each node holds its token span, its
    `parent` (null for the root), the spans of its `ancestors`, and a loss `weight` equal to the number of conversations
    that pass through it. Each conversation references the `node` of its last turn.

    Conversations with the same first turn share a tree until it is full, and the next tree repeats their common prefix.
    Turns are never truncated or dropped: a single conversation over `max_tokens` gets an oversized tree, which uses
    about 40 bytes of task memory per token. When `split_conversations` splits a conversation, each part after the first
    gets its own row, whose positions continue from the previous part and whose tokens also attend to all earlier parts.
    Concatenating the parts in order gives exactly the ids, positions and mask of the full conversation.

    Nulls, ties, duplicate rows, extra columns and empty input are handled as in `conversations`. Identical
    conversations share all their nodes, and an empty text produces a delimiter-only node. Texts are shuffled once to
    group by conversation, and again only to co-locate shared prefixes, as selected by `find_prefix_groups_to_shuffle`.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    token_pieces(definition)
    all_parts = split_conversations(turns, part_turns)
    turn_hashes = F.transform(
        "turns", lambda turn: F.xxhash64(turn["role"], turn["text"])
    )
    first_parts = all_parts.where("part = 0").withColumn("path", turn_hashes)

    prefix_groups = find_prefix_groups_to_shuffle(first_parts).hint("shuffle_hash")
    skew_split_key = F.when(
        F.col("family") > SMALL_PREFIX_GROUP_SIZE, F.struct("path", "key")
    )
    repartitioned = first_parts.join(prefix_groups, "key").repartitionByRange(
        F.col("path")[0], skew_split_key
    )

    # All branches must reuse the same shuffle. A bare `conv_id` in the union would leave an alias in one of them.
    columns = F.struct(*PART_KEY).alias("member"), "turns"
    local_parts, shuffled_parts = (
        df.sortWithinPartitions(F.col("path")[0], "path", "conv_id").select(*columns)
        for df in (first_parts.join(prefix_groups, "key", "left_anti"), repartitioned)
    )
    members = local_parts.union(shuffled_parts).withColumn(
        "position", F.lit(0).cast("long")
    )
    if not (multipart := all_parts.where("n_parts > 1")).isEmpty():
        members = members.union(
            _get_continuation_parts(materialize(multipart), definition).select(
                *columns, "position"
            )
        )
    return map_batches(
        members, partial(_build_tree_batches, definition, options), TREE_SCHEMA
    )


def find_prefix_groups_to_shuffle(parts: DataFrame) -> DataFrame:
    """Return the `key` of each turn-hash `path` to shuffle, and as `family` the number of rows with its first turn.

    A first turn common enough to give each partition `SMALL_PREFIX_GROUP_SIZE` conversations does not justify a
    shuffle: leaving them in place only repeats it once more per task. A shared second turn always triggers a shuffle.
    """
    prefix_hashes = F.array(F.col("path")[0], F.xxhash64(F.slice("path", 1, 2)))
    prefixes = parts.select(
        "key", F.explode(F.slice(prefix_hashes, 1, F.size("path"))).alias("opening")
    )
    shared_prefixes = lookup(
        prefixes,
        prefixes.groupBy("opening").count().where("count > 1"),
        "opening",
        "inner",
    )
    prefix_groups = shared_prefixes.groupBy("key").agg(
        F.max("count").alias("family"), F.count("*").alias("shared_turns")
    )
    hot_key_threshold = SMALL_PREFIX_GROUP_SIZE * int(
        parts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return prefix_groups.where(
        (F.col("family") < hot_key_threshold) | (F.col("shared_turns") > 1)
    ).drop("shared_turns")


def decode_trees(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each conversation, or conversation part, from the tokens that its last node attends to.

    `formatted` is the decoded text, `turns` holds the roles and texts parsed from it, and `loss_text` is the text
    included in the loss mask, unescaped and concatenated without separators.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    projected = trees.select("ids", "loss_mask", "nodes", "conversations")
    return map_batches(
        projected, partial(_decode_tree_batches, definition), DECODED_SCHEMA
    )


def build_chat_report(conversations: DataFrame) -> DataFrame:
    """Return sizes and SHA-256 digests per conversation from `decode_trees`, for validation against the source."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    part_metrics = conversations.select(
        *PART_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.col("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return aggregate_by_conversation(part_metrics, ["turns_sha256", "loss_sha256"])


def _get_continuation_parts(multipart: DataFrame, definition: str) -> DataFrame:
    """Return the parts after each conversation's first, each with the `position` of its first token."""
    members = multipart.select(F.struct(*PART_KEY).alias("member"), "turns")
    token_counts = map_batches(
        members,
        partial(_count_tokens, definition),
        "conv_id long, part long, n_tokens long",
    )
    start_positions = materialize(
        with_position(
            materialize(token_counts), ["part"], ["conv_id"], F.col("n_tokens")
        )
    )
    return lookup(
        multipart.where("part > 0"),
        broadcast_if_small(start_positions),
        ["conv_id", "part"],
        match_nulls=True,
    )


def _count_tokens(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        token_counts = [
            sum(len(turn.ids) for turn in turns)
            for _, turns in _encode_conversations(definition, TreeOptions(), batch)
        ]
        yield {
            "conv_id": batch["member"].field("conv_id"),
            "part": batch["member"].field("part"),
            "n_tokens": token_counts,
        }


class _EncodedTurn(NamedTuple):
    """A turn's role and text, its token ids, and the token counts before, inside and after the loss span."""

    content: tuple[str, str]
    ids: np.ndarray
    mask_runs: tuple[int, int, int]


@dataclass(slots=True)
class _Node:
    turn: _EncodedTurn
    start: int
    end: int
    first_position: int
    parent: int | None
    ancestors: list[tuple[int, int]]
    weight: int = 0

    @property
    def lineage(self) -> list[tuple[int, int]]:
        """The token spans of this node and its ancestors, with adjacent spans merged."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _Tree:
    """A prefix tree built from sorted conversations, each of which can only branch off the previous one's path."""

    def __init__(self, first_position: int) -> None:
        self.first_position = first_position
        self.nodes: list[_Node] = []
        self.members: list[tuple] = []
        self.n_tokens = 0
        self._path: list[int] = []

    def takes(self, turns: list[_EncodedTurn], options: TreeOptions) -> bool:
        prefix_length = self._shared(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        fits = not n_new_tokens or self.n_tokens + n_new_tokens <= options.max_tokens
        return (
            prefix_length > 0 and fits and len(self.members) < options.max_conversations
        )

    def add(self, key: tuple, turns: list[_EncodedTurn]) -> None:
        del self._path[self._shared(turns) :]
        for turn in turns[len(self._path) :]:
            node = _Node(
                turn,
                self.n_tokens,
                self.n_tokens + len(turn.ids),
                self.first_position,
                None,
                [],
            )
            if self._path:
                parent = self.nodes[self._path[-1]]
                node.parent, node.ancestors = self._path[-1], parent.lineage
                node.first_position = parent.first_position + parent.end - parent.start
            self._path.append(len(self.nodes))
            self.nodes.append(node)
            self.n_tokens = node.end
        for node_index in self._path:
            self.nodes[node_index].weight += 1
        self.members.append((*key, self._path[-1]))

    def _shared(self, turns: list[_EncodedTurn]) -> int:
        matches = [
            self.nodes[node_index].turn.content == turn.content
            for node_index, turn in zip(self._path, turns)
        ]
        return [*matches, False].index(False)


def _build_tree_batches(
    definition: str, options: TreeOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    trees, n_tokens = [], 0
    for batch in batches:
        for (key, turns), position in zip(
            _encode_conversations(definition, options, batch),
            batch["position"].to_pylist(),
        ):
            # A continuation part has its own preceding context, so it never shares nodes, even if its prefix matches.
            if (
                not trees
                or position
                or trees[-1].first_position
                or not trees[-1].takes(turns, options)
            ):
                n_tokens += trees[-1].n_tokens + len(trees[-1].members) if trees else 0
                if n_tokens >= TOKENS_PER_BATCH:
                    yield _columns(trees)
                    trees, n_tokens = [], 0
                trees.append(_Tree(position))
            trees[-1].add(key, turns)
    if trees:
        yield _columns(trees)


def _encode_conversations(
    definition: str, options: TreeOptions, batch: pa.RecordBatch
) -> Iterator[tuple[tuple, list[_EncodedTurn]]]:
    """Yield (key, turns) per conversation. Delimiters are encoded separately so no token straddles the loss mask."""
    turn_bytes = pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
    for row_slice in iter_slices_by_size(
        segment_sums(turn_bytes, lengths_to_offsets(batch["turns"].value_lengths())),
        ENCODING_BATCH_BYTES,
    ):
        block = batch[row_slice]
        contents = list(
            zip(
                *(
                    block["turns"].flatten().field(name).to_pylist()
                    for name in ("role", "text")
                )
            )
        )
        pieces = pa.array(
            (piece for content in contents for piece in format_turn(*content)),
            pa.string(),
        )
        ids, token_offsets = encode_texts(pieces, definition)

        turns, token_offsets = [], token_offsets.tolist()
        for content, start, text_start, text_end, end in zip(
            contents, *(token_offsets[i::3] for i in range(4))
        ):
            loss_end = end if options.train_on_closing else text_end
            if content[0] not in options.trained_roles:
                loss_end = text_start
            turns.append(
                _EncodedTurn(
                    content,
                    ids[start:end],
                    (text_start - start, loss_end - text_start, end - loss_end),
                )
            )
        turn_offsets = lengths_to_offsets(block["turns"].value_lengths()).tolist()
        keys = zip(*(block["member"].field(name).to_pylist() for name in PART_KEY))
        yield from (
            (key, turns[start:end])
            for key, start, end in zip(keys, turn_offsets, turn_offsets[1:])
        )


def _columns(trees: list[_Tree]) -> Columns:
    nodes = [node for tree in trees for node in tree.nodes]
    lengths = [node.end - node.start for node in nodes]
    token_columns = {
        "ids": np.concatenate([node.turn.ids for node in nodes]),
        "position_ids": np.repeat([node.first_position for node in nodes], lengths)
        + segment_positions(lengths_to_offsets(lengths)),
        "loss_mask": np.repeat(
            [False, True, False] * len(nodes),
            np.ravel([node.turn.mask_runs for node in nodes]),
        ),
    }
    offsets = lengths_to_offsets([tree.n_tokens for tree in trees])
    return {
        **{
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in token_columns.items()
        },
        "nodes": [
            [(n.start, n.end, n.parent, n.weight, n.ancestors) for n in tree.nodes]
            for tree in trees
        ],
        "conversations": [tree.members for tree in trees],
    }


def _decode_tree_batches(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, n_chars = [], 0
    for batch in batches:
        for ids, mask, nodes, members in zip(*batch.columns):
            for row in _decode_tree(
                token_pieces(definition).take(ids.values),
                mask.values,
                nodes,
                members.as_py(),
            ):
                rows.append(row)
                n_chars += len(row["formatted"])
                if n_chars >= TOKENS_PER_BATCH:
                    yield {name: [row[name] for row in rows] for name in row}
                    rows, n_chars = [], 0
    if rows:
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _decode_tree(
    pieces: pa.Array, loss_mask: pa.Array, nodes: pa.ListScalar, members: list[dict]
) -> Iterator[dict]:
    (data, offsets), mask = raw_bytes(pieces), loss_mask.to_numpy(zero_copy_only=False)

    def decode_span(start: int, end: int) -> str:
        return data[offsets[start] : offsets[end]].tobytes().decode()

    def decode_loss_text(start: int, end: int) -> str:
        edges = start + np.flatnonzero(
            np.diff(mask[start:end], prepend=False, append=False)
        )
        return "".join(map(unescape, map(decode_span, edges[::2], edges[1::2])))

    for member in members:
        last_node = nodes[member.pop("node")].as_py()
        starts, ends = (
            [span[field] for span in (*last_node["ancestors"], last_node)]
            for field in ("start", "end")
        )
        formatted = "".join(map(decode_span, starts, ends))
        loss_text = "".join(map(decode_loss_text, starts, ends))
        yield {
            **member,
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": loss_text,
        }
