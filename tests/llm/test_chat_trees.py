"""Test prefix trees against per-conversation formatting and a reference trie. All turns are synthetic."""

import random
from hashlib import sha256

import hypothesis
import pytest
from hypothesis import strategies as st

from leadflume.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_turn,
    parse_turns,
    unescape,
)
from leadflume.llm.chat_trees import (
    TreeOptions,
    build_chat_report,
    find_prefix_groups_to_shuffle,
    build_prefix_trees,
    decode_trees,
)
from leadflume.llm.queries import TOKENIZER_FILE
from leadflume.llm.tokens import tokenizer_path
from tests.llm.chats import EDGE_CASE_TURNS, group_sorted_turns, make_turns_df
from tests.llm.corpus import tokenizer
from tests.support import assert_same_rows, final_plan, collect_tuples

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\\\<[/s>] é\n", "INST]", "/s>", "<\\/s>"])
).map("".join)


def generate_branching_turns(seed, n_conversations, openings=4):
    """Generate conversations that often share a prefix, are prefixes of one another or are identical."""
    rng, rows = random.Random(seed), []
    for conv_id in range(100, 100 + n_conversations):
        for turn in range(rng.randint(1, 5)):
            text = f"Choice {rng.randrange(2 if turn else openings)} </s>[INST] of ünï turn {turn} <"
            rows.append(
                (
                    conv_id,
                    turn,
                    ("user", "assistant")[turn % 2],
                    "/s>" * (turn == 3) + text,
                )
            )
    rng.shuffle(rows)
    return rows


ROWS = [*EDGE_CASE_TURNS, *generate_branching_turns(1, 80)]


def grow(spark, rows, part_turns=1024, **options):
    return build_prefix_trees(
        make_turns_df(spark, rows),
        tokenizer_path(TOKENIZER_FILE),
        TreeOptions(**options),
        part_turns,
    )


def reference_tokens(turns, trained=(False, True, False)):
    """Return the expected (token ID, loss mask) pairs for one conversation."""
    return [
        (token, is_trained and role == "assistant")
        for _, role, text in turns
        for segment, is_trained in zip(format_turn(role, text), trained)
        for token in tokenizer().encode(segment, add_special_tokens=False).ids
    ]


def reference_report(turns):
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    assistant_text = "".join(text for _, role, text in turns if role == "assistant")
    formatted = "".join(
        segment for _, role, text in turns for segment in format_turn(role, text)
    )
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1], len(formatted)


def attended_positions(node):
    return [
        pos
        for span in (*node["ancestors"], node)
        for pos in range(span["start"], span["end"])
    ]


def assert_attention_isolated(trees, rows, **mask_options):
    """Assert that each conversation appears once and attends to exactly its own tokens, with correct position IDs."""
    expected = group_sorted_turns(rows)
    actual_ids = [
        member["conv_id"] for tree in trees for member in tree["conversations"]
    ]
    assert len(actual_ids) == len(expected) and set(actual_ids) == expected.keys()
    for tree in trees:
        nodes, weights = tree["nodes"], [0] * len(tree["nodes"])
        assert [node["start"] for node in nodes] + [len(tree["ids"])] == [0] + [
            node["end"] for node in nodes
        ]
        for prev_node, node in zip(nodes, nodes[1:]):
            ancestor_positions = attended_positions(nodes[node["parent"]])
            assert attended_positions(node) == [
                *ancestor_positions,
                *range(node["start"], node["end"]),
            ]
            assert (
                attended_positions(prev_node)[: len(ancestor_positions)]
                == ancestor_positions
            )
        for member in tree["conversations"]:
            positions, node_index = (
                attended_positions(nodes[member["node"]]),
                member["node"],
            )
            attended_tokens = [
                (tree["ids"][pos], tree["loss_mask"][pos]) for pos in positions
            ]
            assert attended_tokens == reference_tokens(
                expected[member["conv_id"]], **mask_options
            )
            assert [tree["position_ids"][pos] for pos in positions] == list(
                range(len(positions))
            )
            while node_index is not None:
                weights[node_index] += 1
                node_index = nodes[node_index]["parent"]
        assert weights == [node["weight"] for node in nodes]


@hypothesis.settings(deadline=None, derandomize=True, max_examples=300)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_text_and_roles_cannot_inject_control_strings(turns):
    assert (
        parse_turns(
            "".join(segment for turn in turns for segment in format_turn(*turn))
        )
        == turns
    )
    for _, text in turns:
        assert unescape(escape(text)) == text and not any(
            control in escape(text) for control in CONTROL_STRINGS
        )


def test_escape_changes_only_control_strings():
    assert escape(r"a\b [x] <p> </s> <\/s>") == r"a\b [x] <p> <\/s> <\\/s>"


def test_shared_turns_are_stored_once_in_depth_first_order(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    trees = grow(spark, ROWS).toArrow().to_pylist()
    assert_attention_isolated(trees, ROWS)
    paths = [
        tuple(turn[1:] for turn in turns) for turns in group_sorted_turns(ROWS).values()
    ]
    assert len(trees) == len({path[0] for path in paths})
    assert sum(len(tree["nodes"]) for tree in trees) == len(
        {path[: n + 1] for path in paths for n in range(len(path))}
    )


def test_skewed_first_turn_is_split_across_partitions_and_bounded_trees(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = generate_branching_turns(2, 600, openings=1)
    trees_df = grow(
        spark, rows, max_tokens=250, max_conversations=50, train_on_closing=True
    )
    trees = (
        trees_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pylist()
    )
    assert_attention_isolated(trees, rows, trained=(False, True, True))
    assert len({tree["task"] for tree in trees}) == 8 and len(trees) < 30
    assert all(
        len(tree["ids"]) <= 250 and len(tree["conversations"]) <= 50 for tree in trees
    )


def test_later_turns_are_shared_when_system_prompt_spans_all_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = []
    for conv_id in range(600):
        question = f"Question {conv_id if conv_id >= 30 else conv_id % 10}?"
        turns = [
            ("system", "Be brief."),
            ("user", question),
            ("assistant", f"Answer {conv_id % 20}."),
        ]
        rows += [
            (conv_id, index, *turn)
            for index, turn in enumerate(turns[: 1 if conv_id >= 590 else 3])
        ]
    trees = grow(spark, rows).toArrow().to_pylist()
    assert_attention_isolated(trees, rows)
    non_root_prefixes = {
        tuple(turns[: n + 1])
        for turns in group_sorted_turns(rows).values()
        for n in range(1, len(turns))
    }
    # The boundary between the two range partitions of shuffled conversations can duplicate a question and its answer.
    assert (
        len(trees) <= 4
        and sum(len(tree["nodes"]) - 1 for tree in trees) - len(non_root_prefixes) <= 2
    )


def test_frequent_first_turn_alone_does_not_trigger_shuffle(spark):
    path_expr = "CASE WHEN id < 2 THEN array(1L, 0L) WHEN id < 5 THEN array(2L, id) ELSE array(1L, id) END AS path"
    to_shuffle_df = find_prefix_groups_to_shuffle(
        spark.range(3003).selectExpr("id AS key", path_expr)
    )
    assert_same_rows(to_shuffle_df, [(0, 3000), (1, 3000), (2, 3), (3, 3), (4, 3)])


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_conversations_round_trip_through_stored_trees(spark, tmp_path, part_turns):
    grow(spark, ROWS, part_turns).write.parquet(f"{tmp_path}/trees")
    report = build_chat_report(
        decode_trees(
            spark.read.parquet(f"{tmp_path}/trees"), tokenizer_path(TOKENIZER_FILE)
        )
    )
    assert_same_rows(
        report,
        [
            (conv_id, *reference_report(turns))
            for conv_id, turns in group_sorted_turns(ROWS).items()
        ],
    )


def test_splitting_long_conversation_preserves_ids_positions_and_loss_mask(spark):
    # Every part of conversation 7 starts like conversation 8, but only the first part may share a node with it.
    rows = [
        *ROWS,
        *(
            (conv_id, turn, "user", "Again.")
            for conv_id, n in ((7, 9), (8, 2))
            for turn in range(n)
        ),
    ]
    reassembled = {}
    trees = grow(spark, rows, part_turns=2).toArrow().to_pylist()
    members = [(member, tree) for tree in trees for member in tree["conversations"]]
    for member, tree in sorted(members, key=lambda pair: pair[0]["part"]):
        assert member["part"] == 0 or tree["conversations"] == [member]
        tokens = list(zip(tree["position_ids"], zip(tree["ids"], tree["loss_mask"])))
        reassembled.setdefault(member["conv_id"], []).extend(
            tokens[pos] for pos in attended_positions(tree["nodes"][member["node"]])
        )
    assert reassembled == {
        conv_id: list(enumerate(reference_tokens(turns)))
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    assert [7, 8] in [
        [member["conv_id"] for member in tree["conversations"]] for tree in trees
    ]


def test_all_steps_reuse_one_shuffle_of_turns(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    make_turns_df(
        spark, [*EDGE_CASE_TURNS[-5:], *generate_branching_turns(3, 20)]
    ).write.parquet(f"{tmp_path}/turns")
    plan = final_plan(
        build_prefix_trees(
            spark.read.parquet(f"{tmp_path}/turns"), tokenizer_path(TOKENIZER_FILE)
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange rangepartitioning") == 1


def test_empty_input_returns_no_rows_and_lossy_tokenizer_is_rejected(spark):
    assert (
        collect_tuples(
            build_chat_report(
                decode_trees(grow(spark, []), tokenizer_path(TOKENIZER_FILE))
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        build_prefix_trees(
            make_turns_df(spark, []), tokenizer_path("word_bpe_49k.json")
        )
