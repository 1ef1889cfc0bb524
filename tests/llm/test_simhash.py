"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from leadflume.llm import queries
from leadflume.llm.hamming import (
    ALL_LANES_MASK,
    to_bit_planes,
    compare_blocks,
    find_near_duplicate_edges,
)
from leadflume.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node


def near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def random_bit_flips(rng, fingerprint, n, max_flips):
    return [
        fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(n)
    ]


def drifting_versions():
    """Generate versions of a text where consecutive ones differ by a few words but the first and last are far apart."""
    words = generate_prose(9, 1500).split()
    return [
        " ".join(["changed"] * min(step, 1) + words[3 * step :]) for step in range(60)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_compare_blocks_matches_popcount(radius):
    values = random_bit_flips(random.Random(radius), 0xF0F0F0F0F0F0F0F0, 128, 6)
    fingerprints = np.array(values, np.uint64)
    probes = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], 128)
    matches = compare_blocks(
        to_bit_planes(fingerprints),
        probes,
        blocks,
        np.full(256, ALL_LANES_MASK),
        radius,
    )
    expected = {
        (i, j)
        for i, a in enumerate(values)
        for j, b in enumerate(values)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(matches[0] // 2, matches[1])) == expected


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(3, 4096), (3, 32), (5, 128), (0, 2)]
)
def test_connected_components_match_brute_force_for_any_bucket_size(
    spark, settings, radius, bucket_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(1)
    values = random_bit_flips(rng, 0, 900, 5)
    values += [
        value
        for _ in range(150)
        for value in random_bit_flips(rng, rng.getrandbits(64), 3, 3)
    ]
    signed_values = {value - (value >> 63 << 64) for value in values}
    edges = collect_tuples(
        find_near_duplicate_edges(
            make_df(spark, "fingerprint long", [(value,) for value in signed_values]),
            radius,
            bucket_size,
        )
    )
    assert reference_components(signed_values, edges) == reference_components(
        signed_values, near_pairs(signed_values, radius)
    )


@pytest.fixture(scope="module")
def copied(tmp_path_factory):
    """Write a corpus where a third of the rows share one text. Return its path and (doc_id, fingerprint, group) rows."""
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(drifting_versions(), 200),
        *((n, generate_prose(7).upper()) for n in range(300, 345)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_by_fingerprint = reference_components(
        fingerprints, near_pairs(fingerprints, 3)
    )
    assert any(
        (a ^ b).bit_count() > 3
        for group in group_by_fingerprint.values()
        for a, b in combinations(group, 2)
    )
    folder = write_corpus(
        tmp_path_factory.mktemp("copied"),
        [(*row, None) for row in rows],
        extra=CONFLICTING_COLUMNS,
    )
    return folder, [
        (doc_id, fingerprint, group_by_fingerprint[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def min_id_by_group(members):
    members_with_id = [member for member in members if member[0] is not None]
    return {
        target_group: min(
            doc_id for doc_id, _, group in members_with_id if group == target_group
        )
        for *_, target_group in members
    }


def test_assigns_each_row_the_min_doc_id_of_its_group(spark, copied):
    folder, members = copied
    min_ids = min_id_by_group(members)
    expected = [
        (doc_id, f"{fingerprint:016x}", min_ids[group])
        for doc_id, fingerprint, group in members
    ]
    assert_same_rows(queries.near_duplicates(spark, folder), expected)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, copied):
    folder, members = copied
    docs = queries.read_documents(spark, folder)
    deduplicated_rows = collect_tuples(drop_near_duplicates(docs))
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        min_id_by_group(members).values()
    )
    assert set(deduplicated_rows) <= set(collect_tuples(docs))


def test_deduplication_shuffles_text_only_once(spark, copied, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(queries.read_documents(spark, copied[0]))
    plan = spark._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        sum("row#" in columns or "text#" in columns for columns in shuffle_inputs) == 1
    )


def test_empty_corpus_returns_no_groups(spark, no_corpus):
    assert collect_tuples(queries.near_duplicates(spark, no_corpus)) == []
