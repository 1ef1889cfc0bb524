"""Tests for the quality classifier: held-out accuracy, calibration and parity with a reference implementation."""

import zlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from leadflume.llm import queries
from leadflume.llm.network import fit_mlp, fit_temperature
from leadflume.llm.quality_classifier import fit_quality_classifier
from leadflume.llm.word_vectors import (
    SIGNS,
    index_vector_positions,
    learn_word_vectors,
    hash_word_terms,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)
from tests.support import read_rows, collect_tuples


def test_classifies_held_out_sample_documents_accurately(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = [
        row
        for row in queries.quality_scores(spark, sample).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= 0.9
        )
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in rows]) < 0.02


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    rows = [
        (
            doc_id,
            generate_prose(doc_id) if doc_id % 3 else generate_low_quality_text(doc_id),
            "en",
        )
        for doc_id in range(150)
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(150)]
    true_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    flipped_labels = [
        (doc_id, label ^ held_out[doc_id]) for doc_id, label in true_labels
    ]
    baseline_scores, flipped_scores = (
        sorted(
            collect_tuples(
                queries.quality_scores(
                    spark, write_corpus(tmp_path_factory.mktemp("labelled"), *inputs)
                )
            )
        )
        for inputs in ((rows, true_labels), (rows[::-1], flipped_labels[::-1]))
    )
    assert baseline_scores == flipped_scores
    assert [(row[1], row[3]) for row in baseline_scores] == [
        (is_held_out, label) for is_held_out, (_, label) in zip(held_out, true_labels)
    ]


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            ["my cat sleeps", "my dog sleeps", "big red door", "big old door"] * 5
        ),
    )
    vectors = learn_word_vectors(docs.coalesce(1))
    cat, dog, red = vectors.pool(pa.array(["cat", "dog", "red"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog > cat @ red + 0.2
    assert np.array_equal(vectors.table, learn_word_vectors(docs.repartition(3)).table)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (1500, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_mlp(points[:1000], labels[:1000])
    assert (
        np.mean((network.probabilities(points[1000:]) >= 0.5) == labels[1000:]) > 0.93
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_mlp_predicts_smoothed_label_mean_when_a_class_is_missing(labels, score):
    network = fit_mlp(np.ones((len(labels), 4)), np.array(labels, float))
    assert network.probabilities(np.eye(4)) == pytest.approx(score)


def test_edge_case_scores_depend_only_on_text(spark, odd_corpus, no_corpus):
    rows = collect_tuples(queries.quality_scores(spark, odd_corpus))
    score_by_text = {}
    assert [row[0] for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    for (_, text), (_, held_out, score, predicted) in zip(EDGE_CASE_ROWS, rows):
        assert held_out is not None and 0 <= score <= 1 and predicted == (score >= 0.5)
        assert score_by_text.setdefault((text or "").strip(), score) == score
    assert collect_tuples(queries.quality_scores(spark, no_corpus)) == []


def test_quality_scores_match_reference_implementation(spark, tmp_path):
    texts = [
        generate_prose(doc_id, 40) if doc_id % 3 else generate_low_quality_text(doc_id)
        for doc_id in range(30)
    ] + ["one", generate_prose(99, 5000)]
    labels = [
        (doc_id, int(doc_id % 3 > 0))
        for doc_id in range(30)
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    folder = write_corpus(tmp_path, [(*row, None) for row in enumerate(texts)], labels)
    docs = queries.read_documents(spark, folder)
    model = fit_quality_classifier(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    network = model.network
    shape = model.vectors.table.shape

    @cache
    def get_term_ids(word):
        return [
            int(buckets[0])
            for buckets in hash_word_terms(pa.array([word]), shape[0])[1]
        ]

    def normalize(vector):
        return vector / max(np.linalg.norm(vector), 1e-6)

    index_vectors, context_vectors = np.zeros((2, *shape))
    for positions, sign in zip(index_vector_positions(*shape), SIGNS):
        index_vectors[np.arange(shape[0]), positions] = sign
    for text in texts:
        for left_ids, right_ids in pairwise(map(get_term_ids, text.split())):
            context_vectors[left_ids] += index_vectors[right_ids]
            context_vectors[right_ids] += index_vectors[left_ids]
    common_direction = normalize(context_vectors.sum(axis=0))

    def reference_score(text):
        features = []
        for term_ids in zip(*map(get_term_ids, text.split())):
            vectors = [
                normalize(
                    normalize(
                        context_vectors[i]
                        - context_vectors[i] @ common_direction * common_direction
                    )
                    + normalize(index_vectors[i])
                )
                for i in term_ids
            ]
            mean = np.mean(vectors, axis=0)
            adjacent_similarity = sum(a @ b for a, b in pairwise(vectors)) / len(
                term_ids
            )
            features += [
                *mean,
                np.linalg.norm(mean),
                len(term_ids) ** -0.5,
                adjacent_similarity,
            ]
        hidden = np.maximum(
            (features - network.centre) @ network.hidden_weights + network.hidden_bias,
            0,
        )
        return 1 / (
            1
            + np.exp(
                -(hidden @ network.output_weights + network.output_bias[0])
                / network.temperature
            )
        )

    actual = [row.score for row in queries.quality_scores(spark, folder).collect()]
    assert actual == pytest.approx(list(map(reference_score, texts)), abs=1e-5)
