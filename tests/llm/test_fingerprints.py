"""Test paragraph sketches against exact set differences."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from leadflume.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import final_plan, make_df, collect_tuples

PAIRS_DDL = "old string, new string, Likeness string, row string, state string, `odd.name` string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text):
    lines = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), 42), signed=True) for line in lines
    }


def random_version(rng):
    return make_paragraphs(rng.choices(range(60), k=rng.randint(0, 50)))


SMALL_EDIT = (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001)))
REWRITE = (make_paragraphs(range(3000)), make_paragraphs(range(2000, 5000)))
PAIRS = [
    SMALL_EDIT,
    REWRITE,
    *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    *[("a\nb", "b\r\n\n a\nb")] * 2,
    *(
        (random_version(rng), random_version(rng))
        for rng in map(random.Random, range(60))
    ),
]


@pytest.fixture(scope="module")
def compared(spark):
    result = compare_versions(
        make_df(spark, PAIRS_DDL, [(*pair, "x", "y", "z", None) for pair in PAIRS]),
        "old",
        "new",
    )
    return result.toArrow().to_pylist()


def test_peeling_recovers_exact_paragraph_diff(compared):
    assert [(row["old"], row["new"], row["row"], row["state"]) for row in compared] == [
        (*p, "y", "z") for p in PAIRS
    ]
    for row in compared:
        old = digests(row["old"])
        new = digests(row["new"])
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        assert row["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)


def test_sketch_size_scales_with_diff_size_not_text_length(compared):
    small_edit, rewrite = compared[:2]
    assert small_edit["n_cells"] == 24 and 4000 < rewrite["n_cells"] < 40_000
    assert {len(row["old_fingerprint"]) for row in compared} == {24 * 40}


def test_large_rewrite_is_fully_decoded(spark):
    old = make_paragraphs(range(30_000))
    new = make_paragraphs(range(15_000, 45_000))
    (row,) = compare_versions(
        make_df(spark, "old string, new string", [(old, new)]), "old", "new"
    ).collect()
    assert (row.removed, row.added) == (
        sorted(digests(old) - digests(new)),
        sorted(digests(new) - digests(old)),
    )


def test_compares_stored_fingerprints_without_source_text(spark, compared):
    fingerprints_df = make_df(
        spark, "old string, new string", [SMALL_EDIT, REWRITE]
    ).select(fingerprint(F.col("old")).alias("a"), fingerprint(F.col("new")).alias("b"))
    valid_pairs = collect_tuples(fingerprints_df)
    assert valid_pairs == [
        (row["old_fingerprint"], row["new_fingerprint"]) for row in compared[:2]
    ]
    invalid_pairs = [
        (None, valid_pairs[0][0]),
        (valid_pairs[0][0], "0" * 120),
        ("", ""),
    ]
    result = compare_fingerprints(
        make_df(spark, "a string, b string", valid_pairs + invalid_pairs), "a", "b"
    )
    expected = (compared[0]["removed"], compared[0]["added"], 19_998 / 20_001)
    assert collect_tuples(result.select("removed", "added", "likeness")) == [
        expected,
        *[(None, None, None)] * 4,
    ]


def test_comparison_runs_on_empty_input_without_python_udfs_or_shuffle(spark):
    empty_df = compare_versions(
        spark.range(3).where("id > 5").selectExpr("string(id) AS text"), "text", "text"
    )
    assert not any(
        node in final_plan(empty_df) for node in ("Python", "Arrow", "Exchange")
    )
