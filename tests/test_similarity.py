"""Tests for the similarity join against brute force, and for place name repair. The misspellings are synthetic."""

import random

import pytest

from leadflume import Extracts
from leadflume.operators.similarity import candidate_pairs, similar_pairs
from leadflume.plans.place_repair import publish_repairs
from tests.support import (
    assert_same_rows,
    make_df,
    initial_plan,
    read_rows,
    write_extracts,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def column(spark, values):
    return make_df(spark, "name string", [(value,) for value in values])


def misspell(rng, word, alphabet):
    for _ in range(rng.randrange(5)):
        position = rng.randint(0, len(word))
        word = (
            word[:position]
            + rng.choice(["", *alphabet])
            + word[position + rng.randrange(2) :]
        )
    return word


@pytest.mark.parametrize(("limit", "gram_length"), [(0, 2), (1, 1), (2, 2), (3, 3)])
def test_similarity_join_matches_brute_force(spark, limit, gram_length):
    rng = random.Random(limit)
    alphabet = "abcAÉé 😀\n"
    targets = [
        "".join(rng.choices(alphabet, k=length % 14)) for length in range(70)
    ] + ["a" * 30]
    texts = [misspell(rng, rng.choice(targets), alphabet) for _ in range(300)] + [
        "",
        "zz",
    ]
    distances = {
        (text, target, edit_distance(text.lower(), target.lower()))
        for text in texts
        for target in targets
    }
    pairs = similar_pairs(
        column(spark, [*texts, None]),
        column(spark, [*targets, None]),
        limit,
        gram_length,
    )
    assert_same_rows(pairs, [row for row in distances if row[2] <= limit])
    assert not any(node in initial_plan(pairs) for node in ("Cartesian", "NestedLoop"))


def test_candidate_pairs_stay_selective_with_common_prefix(spark):
    rng = random.Random(1)
    names = column(
        spark,
        [
            "US_" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))
            for _ in range(1000)
        ],
    )
    assert candidate_pairs(names, names, 2, 2).count() < 0.06 * 1000**2
    with pytest.raises(ValueError):
        candidate_pairs(names, names, -1, 2)


def test_repair_updates_only_unambiguous_places_and_preserves_other_values(
    spark, tmp_path
):
    geo = [
        ("L_01", "Unit", "London"),
        ("L_02", "Unit", "London"),
        ("S_1", "Unit", "São Verano"),
        ("X", None, None),
    ]
    cities = ["London", "london ", "london ", "LONDON", "Sao Verano", "Paris", "", None]
    locations = ["L_01", "l_02", "L_03", "", None]
    visits = [
        (str(i), "2024-03-01", "london ", city) for i, city in enumerate(cities)
    ] * 2
    contacts = [
        {"contact_id": i, "location": location, "email": location}
        for i, location in enumerate(locations)
    ]
    extracts_dir = write_extracts(tmp_path, geo=geo, visits=visits, contacts=contacts)

    output_tables = publish_repairs(
        Extracts(spark, extracts_dir), f"{tmp_path}/out"
    ).tables()
    expected = [
        ("visits", "london ", 4, 1, 1, "London"),
        ("visits", "LONDON", 2, 0, 1, "London"),
        ("visits", "Sao Verano", 2, 1, 1, "São Verano"),
        ("visits", "Paris", 2, None, 0, None),
        ("visits", "", 2, None, 0, None),
        ("contacts", "l_02", 1, 0, 1, "L_02"),
        ("contacts", "L_03", 1, 1, 2, None),
        ("contacts", "", 1, 1, 1, "X"),
    ]
    assert_same_rows(output_tables["repairs"], expected)
    for table, col_name in (("visits", "city"), ("contacts", "location")):
        repairs = {row[1]: row[5] for row in expected if row[0] == table and row[5]}
        rows = [
            row | {col_name: repairs.get(row[col_name], row[col_name])}
            for row in read_rows(extracts_dir, table)
        ]
        assert_same_rows(output_tables[table], [tuple(row.values()) for row in rows])
