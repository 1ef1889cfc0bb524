"""Test conversation repair against brute-force edit enumeration and a reference automaton. All turns are synthetic."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product
from operator import add

import pytest

from leadflume.llm import turn_alignment
from leadflume.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from leadflume.llm.conversations import split_conversations
from leadflume.llm.turn_alignment import END, START, EditCosts, align_turns
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    group_sorted_turns,
    generate_malformed_turns,
    make_turns_df,
)
from tests.support import assert_same_rows, final_plan, collect_tuples

ROWS = [
    *EDGE_CASE_TURNS,
    *generate_malformed_turns(1, [*range(1, 12)] * 12 + [40, 130]),
]
GRAMMAR = re.compile("(s?(ua)+)?")
ENDING = re.compile("[sa]?(ua)*")
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


@cache
def every_script(roles, faults, inserted=0):
    """Return (cost, audit, roles) for each edit script yielding a valid suffix, with at most two inserts in a row."""
    scripts = [] if roles else [(0, "", "")]
    branches = (
        [([(3, "I", role) for role in "ua"], every_script(roles, faults, inserted + 1))]
        if inserted < 2
        else []
    )
    if roles:
        edits, truncation_cost = [(4, "D", "")], 3 * (faults[0] == "t")
        if faults[0] not in "bd":
            edits += [
                (truncation_cost, "K", roles[0]),
                *((truncation_cost + 3, "R", role) for role in "ua"),
            ]
        branches.append((edits, every_script(roles[1:], faults[1:])))
    for edits, suffixes in branches:
        scripts += [
            tuple(map(add, edit, suffix)) for edit, suffix in product(edits, suffixes)
        ]
    return [script for script in scripts if ENDING.fullmatch(script[2])]


def reference_alignment(roles, faults, costs=EditCosts()):
    """Return the minimum (cost, audit) using dynamic programming over the last emitted role."""

    def with_insertions(best):
        for last_role, (cost, audit) in best.items():
            for n_inserted in range(3):
                yield last_role, (
                    cost + n_inserted * costs.insert,
                    audit + n_inserted * "I",
                )
                last_role = ALLOWED_NEXT_ROLES[last_role][-1]

    best = {"": (0, "")}
    for role, fault in zip(roles, faults):
        candidates = {}
        for last_role, (cost, audit) in with_insertions(best):
            candidates.setdefault(last_role, []).append(
                (cost + costs.delete, audit + "D")
            )
            cost += costs.truncated * (fault == "t")
            if fault not in "bd":
                candidates.setdefault(ALLOWED_NEXT_ROLES[last_role][-1], []).append(
                    (cost + costs.rerole, audit + "R")
                )
                if role in ALLOWED_NEXT_ROLES[last_role]:
                    candidates.setdefault(role, []).append((cost, audit + "K"))
        best = {
            last_role: min(alignments) for last_role, alignments in candidates.items()
        }
    return min(
        alignment
        for last_role, alignment in with_insertions(best)
        if last_role in ("", "a")
    )


def reference_repair(turns):
    """Return a conversation's expected report fields, starting at `gaps`, and its repaired (role, text) turns."""
    roles = "".join(role[:1] or "?" for _, role, _ in turns)
    faults = ""
    seen = set()
    for _, role, text in turns:
        stripped = re.sub("[ \t-\r]", "", text)
        faults += (
            "b"
            if not stripped
            else "d" if (role, text) in seen else "-" if stripped[-1] in ".!?" else "t"
        )
        seen.add((role, text))
    cost, audit = reference_alignment(roles, faults)

    repaired, remaining = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(remaining)
        if edit != "D":
            expected_role = (
                "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
            )
            repaired.append((role if edit == "K" else expected_role, text))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        prev_role + next_role not in ("su", "ua", "au")
        for prev_role, next_role in zip(roles, roles[1:])
    )
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (gaps, *map(faults.count, "bdt"), n_illegal, cost, audit, digest), repaired


def run_alignment(roles, faults, costs=EditCosts()):
    return align_turns(roles, faults, START, True, costs)[END][:2]


@pytest.mark.parametrize("n_turns", [0, 1, 2, 3])
def test_alignment_minimizes_cost_and_breaks_ties_lexicographically(n_turns):
    for roles, faults in product(
        *(map("".join, product(codes, repeat=n_turns)) for codes in ("sua?", "-bt"))
    ):
        valid = [
            script[:2]
            for script in every_script(roles, faults)
            if GRAMMAR.fullmatch(script[2])
        ]
        assert (
            run_alignment(roles, faults)
            == reference_alignment(roles, faults)
            == min(valid)
        ), (roles, faults)


@pytest.mark.parametrize("block_turns", [1, 5, 24, 1000])
@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(7, 2, 1, 5)]
)
def test_banded_blockwise_alignment_matches_reference(monkeypatch, block_turns, costs):
    monkeypatch.setattr(turn_alignment, "BLOCK_TURNS", block_turns)
    rng = random.Random(block_turns)
    for _ in range(60):
        n_turns, noise = rng.randrange(1, 70), rng.random() ** 2
        roles = "".join(
            rng.choice("suua?") if rng.random() < noise else "ua"[n % 2]
            for n in range(n_turns)
        )
        faults = "".join(
            rng.choice("bdtt") if rng.random() < noise else "-" for _ in range(n_turns)
        )
        assert run_alignment(roles, faults, costs) == reference_alignment(
            roles, faults, costs
        ), (roles, faults)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (4, "user", "Well?"),
        (5, "user", "And"),
    ]
    repairs = repair_conversations(make_turns_df(spark, [(7, *row) for row in rows]))
    assert collect_tuples(
        repairs.select("gaps", "illegal", "faults", "cost", "audit")
    ) == [(2, 3, "--d-t", 11, "KKDRD")]
    expected = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi!"),
        (7, 2, "assistant", "Well?"),
    ]
    assert collect_tuples(explode_repaired_turns(repairs)) == expected


@pytest.mark.parametrize("part_turns", [1024, 4])
def test_repairs_match_reference_regardless_of_part_size(spark, part_turns):
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_sorted_turns(ROWS).items()
    }
    repairs = repair_conversations(make_turns_df(spark, ROWS), part_turns=part_turns)
    assert_same_rows(
        build_repair_report(repairs),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    turns = [
        (conv_id, index, *turn)
        for conv_id, (_, repaired) in expected.items()
        for index, turn in enumerate(repaired)
    ]
    assert_same_rows(explode_repaired_turns(repairs), turns)


def test_large_conversation_is_split_across_partitions_even_with_duplicate_rows(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*generate_malformed_turns(2, [3000]), *[(100, 50, "user", "Again.")] * 3000]
    parts = (
        split_conversations(make_turns_df(spark, rows), 100)
        .selectExpr("part", "turns", "spark_partition_id()")
        .collect()
    )
    assert {len(part.turns) for part in parts} == {100} and len(
        {part[2] for part in parts}
    ) == 8
    assert [
        tuple(turn) for part in sorted(parts) for turn in part.turns
    ] == group_sorted_turns(rows)[100]
    report = build_repair_report(repair_conversations(make_turns_df(spark, rows)))
    assert collect_tuples(report) == [
        (100, *reference_repair(group_sorted_turns(rows)[100])[0])
    ]


def test_conversation_with_few_very_long_turns_is_split_into_parts(spark):
    rows = [
        (1, index // 3, "user", "x" * size)
        for index, size in enumerate([40_000] * 6 + [900_000, 5, 5, 17_000])
    ]
    parts = sorted(
        collect_tuples(
            split_conversations(make_turns_df(spark, rows), 8).select(
                "part", "n_parts", "turns"
            )
        )
    )
    assert [(*part_info, len(turns)) for *part_info, turns in parts] == [
        (0, 4, 2),
        (1, 4, 3),
        (2, 4, 3),
        (3, 4, 2),
    ]
    assert [
        tuple(turn.values()) for *_, turns in parts for turn in turns
    ] == group_sorted_turns(rows)[1]


def test_texts_are_shuffled_once(spark):
    assert (
        final_plan(repair_conversations(make_turns_df(spark, ROWS[-50:]))).count(
            "Exchange"
        )
        == 1
    )


def test_empty_input_returns_no_rows_and_invalid_parameters_are_rejected(spark):
    assert (
        collect_tuples(
            build_repair_report(repair_conversations(make_turns_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
    with pytest.raises(ValueError):
        repair_conversations(make_turns_df(spark, []), part_turns=1)
