"""Tests for the quality rules: counts against reference SQL, and the CRF line labeller against brute force."""

import re
import unicodedata
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from leadflume.llm import queries
from leadflume.llm.crf import ChainModel, compute_expected_counts
from leadflume.llm.quality_rules import (
    RULE_MODEL,
    assess_quality,
    text_without_boilerplate,
    fit_line_model,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_tuples


def random_chain(seed, length):
    rng = np.random.default_rng(seed)
    return ChainModel(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(length, 3)
    )


def score(model, features, labels):
    return labels @ features @ model.weights + sum(
        model.transitions[pair] for pair in pairwise(labels)
    )


@pytest.mark.parametrize("length", range(1, 9))
def test_viterbi_finds_highest_scoring_label_sequence(length):
    model, features = random_chain(length, length)
    best_labels = max(
        product((0, 1), repeat=length),
        key=lambda labels: score(model, features, labels),
    )
    decoded = model.decode(
        np.vstack([features, features]), np.array([0, length, length, 2 * length])
    )
    assert decoded.tolist() == list(best_labels) * 2


def test_constrained_forward_backward_matches_brute_force():
    model, features = random_chain(0, 7)
    sequence_mask = np.arange(7)[:, None] < 5
    allowed_labels = np.ones((7, 1, 2), bool)
    allowed_labels[2, 0, 0] = False
    label_sequences = [labels for labels in product((0, 1), repeat=5) if labels[2] == 1]
    potentials = np.exp(
        [score(model, features[:5], labels) for labels in label_sequences]
    )
    feature_sums, transition_counts = compute_expected_counts(
        model, features[:, None], sequence_mask, allowed_labels
    )
    assert feature_sums == pytest.approx(
        potentials @ label_sequences @ features[:5] / potentials.sum()
    )
    for pair in product((0, 1), repeat=2):
        counts = [list(pairwise(labels)).count(pair) for labels in label_sequences]
        assert transition_counts[pair] == pytest.approx(
            potentials @ counts / potentials.sum()
        )


@pytest.mark.parametrize("corpus", ["odd_corpus", "no_corpus", "sample"])
def test_counts_match_reference_sql(spark, request, corpus):
    folder = request.getfixturevalue(corpus)
    rows = collect_tuples(queries.quality_verdicts(spark, folder))
    assert_same_rows(
        [row[:7] for row in rows], run_reference_sql(folder, "base_quality_counts")
    )
    assert all(
        kept == (not base_failed and content_ratio >= 0.5)
        for *_, base_failed, kept, content_ratio, _ in rows
    )


def test_verdicts_agree_with_unseen_labels(spark, sample):
    verdicts = dict(
        queries.quality_verdicts(spark, sample)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labelled_verdicts = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in read_rows(sample, "labels")
        if row["doc_id"] in verdicts
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    verdict == label
                    for quality, verdict in labelled_verdicts
                    if quality == label
                ]
            )
            >= 0.98
        )


def test_ambiguous_line_takes_label_of_adjacent_lines(spark):
    menu = ["Home | News | Shop", "Our long story", "Help | Terms | Jobs"]
    article = [generate_prose(1, 27), "Their own story", "", generate_prose(2, 27)]
    assessed_df = assess_quality(
        make_documents_df(spark, [(1, "\n".join(menu + article))])
    )
    labels, content, kept = assessed_df.select(
        "line_is_content", text_without_boilerplate(), "kept"
    ).first()
    assert (
        labels == [False, False, False, True, True, None, True]
        and content == "\n".join(article)
        and kept
    )


def test_base_rule_thresholds_are_inclusive(spark):
    distinct = [f"w{i}" for i in range(50)]
    half_repeated = [*distinct[:15], "x", *distinct[:15], *distinct[21:]]
    rows = enumerate(
        " ".join(words)
        for words in (distinct[:49], distinct, half_repeated, half_repeated[:-1])
    )
    assessed_df = assess_quality(make_documents_df(spark, rows)).select(
        "n_words", "n_repeat_words", "base_failed"
    )
    assert collect_tuples(assessed_df) == [
        (49, 0, True),
        (50, 0, False),
        (60, 30, False),
        (59, 30, True),
    ]


def test_training_on_labelled_lines_overrides_rule_weights(spark):
    def make_page(seed):
        return "\n".join(
            [
                generate_prose(seed, 27).upper(),
                generate_low_quality_text(4 * seed)[:200],
                generate_prose(seed + 100, 54).upper(),
            ]
        )

    train_df = make_df(
        spark,
        "text string, marks array<boolean>",
        [(make_page(n), [True, False, True]) for n in range(80)],
    )
    test_df = make_documents_df(spark, [(1, make_page(500))])
    assert filter_by_quality(test_df).isEmpty()
    model = fit_line_model(train_df, "marks")
    assert assess_quality(test_df, model).first().line_is_content == [
        True,
        False,
        True,
        True,
    ]


def test_filter_returns_passing_rows_unchanged(spark, odd_corpus, no_corpus):
    docs = queries.read_documents(spark, odd_corpus)
    assert_same_rows(
        filter_by_quality(docs), docs.where("size(split(text, ' ')) > 100")
    )
    assert fit_line_model(queries.read_documents(spark, no_corpus)) is RULE_MODEL


def test_invalid_utf8_byte_counts_as_one_character(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'6120FF62' AS string) AS text")
    assert collect_tuples(
        assess_quality(malformed_df).select("n_words", "word_chars")
    ) == [(2, 3)]


def reference_verdict(model, text):
    """Compute the expected verdict row without Spark. Enumerates all label sequences, so `text` must have few lines."""
    lines = text.split("\n")
    words = [
        (line_idx, word)
        for line_idx, line in enumerate(lines)
        for word in re.findall("[^ \t-\r]+", line)
    ]
    trigrams = [
        tuple(word for _, word in words[start : start + 3])
        for start in range(len(words) - 2)
    ]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    nonblank_indices = sorted({line_idx for line_idx, _ in words})
    char_counts = []
    features = []
    for line_idx in nonblank_indices:
        line_words = [
            word for word_line_idx, word in words if word_line_idx == line_idx
        ]
        chars, category_counts = "".join(line_words), Counter(
            map(unicodedata.category, "".join(line_words))
        )
        n_letters = sum(
            count
            for category, count in category_counts.items()
            if category[0] == "L" or category in ("Mn", "Mc")
        )
        char_counts.append(len(chars))
        features.append(
            [
                1,
                min(len(chars) / 80, 1),
                chars[-1] in ".!?",
                min(2 * len(re.findall("[#*$%&|<>]", chars)) / len(line_words), 1),
                max(category_counts["Lu"] + category_counts["Lt"] - 1, 0)
                / max(n_letters, 1),
                max(len(chars) - n_letters - 1, 0) / len(chars),
                lines[line_idx] in lines[:line_idx],
                sum(words[position][0] == line_idx for position in repeated_positions)
                / len(line_words),
                sum(left == right for left, right in pairwise(line_words))
                / len(line_words),
            ]
        )
    feature_matrix = np.array(features, float).reshape(-1, 9)
    labels = max(
        product((True, False), repeat=len(nonblank_indices)),
        key=lambda candidate: score(model, feature_matrix, np.array(candidate, int)),
    )
    content_ratio = float(np.dot(char_counts, labels)) / max(sum(char_counts), 1)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    counts = (
        len(words),
        sum(char_counts),
        len(re.findall("[#*$%&|<>]", text)),
        int(feature_matrix[:, 6].sum()),
        len(repeated_positions),
    )
    return (
        *counts,
        base_failed,
        not base_failed and content_ratio >= 0.5,
        content_ratio,
        [*map(dict(zip(nonblank_indices, labels)).get, range(len(lines)))],
    )


def test_quality_verdicts_match_reference_implementation(spark, tmp_path):
    lines = [
        *(generate_prose(seed, 5 * seed + 2) for seed in range(5)),
        *(generate_low_quality_text(seed)[:90] for seed in range(4)),
        "",
        "Hi",
    ]
    rng = np.random.default_rng(1)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("\n".join(rng.choice(lines, rng.integers(1, 9))) for _ in range(80)),
    ]
    folder = write_corpus(tmp_path, [(*row, None) for row in enumerate(texts)])
    model = fit_line_model(queries.read_documents(spark, folder))
    expected = [
        (doc_id, *reference_verdict(model, text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_tuples(queries.quality_verdicts(spark, folder)) == expected
