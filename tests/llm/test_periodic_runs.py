"""Test periodic run detection against a brute-force scan of every period. All texts are synthetic."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from leadflume.llm.periodic_runs import (
    RunThresholds,
    collapse_runs,
    find_runs,
    summarize_runs,
)
from leadflume.llm.queries import read_documents
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, initial_plan, collect_tuples

WORD = re.compile("[^ \t-\r]+")


def reference_runs(words, limits=RunThresholds()):
    """Return (start, length, period) for every run, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    runs = []
    for period in range(1, len(words) // limits.min_repeats + 1):
        match_mask = (word_ids[:-period] == word_ids[period:]).tobytes()
        min_match = b"\1" * (
            max(limits.min_words, limits.min_repeats * period) - period
        )
        start = 0
        while (
            match_mask.count(1) >= len(min_match)
            and (start := match_mask.find(min_match, start)) >= 0
        ):
            end = (match_mask + b"\0").index(0, start)
            span = word_ids[start : end + period]
            if not any(
                (span[:-shorter_period] == span[shorter_period:]).all()
                for shorter_period in range(1, period)
            ):
                runs.append((start, len(span), period))
            start = end
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_report(words):
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_fields,
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(collapsed.encode()).hexdigest(),
    )


def detected_runs(words, limits=RunThresholds()):
    return [
        (start, end - start, period)
        for start, end, period in find_runs(np.array(words), len(words), limits)
    ]


def generate_nested_repeats(rng, vocab_size, depth):
    """Generate word IDs with nested repeats, some just below the repeat threshold."""
    words = [rng.randrange(vocab_size) for _ in range(rng.randint(1, 7))]
    for _ in range(depth):
        length = int(len(words) * rng.choice([1, 2, 2.9, 3, 3, 3.4, 5]))
        words = [rng.randrange(vocab_size) for _ in range(rng.randrange(3))] + (
            words * 5
        )[:length]
    return words


def test_detects_minimum_length_run_for_each_period_but_not_shorter():
    for period in range(1, 420):
        length = max(24, 3 * period)
        for unit in (list(range(period)), [0] * (period - 1) + [1]):
            for words in ((unit * 24)[:length], [-1, *(unit * 24)[:length], -2]):
                assert (len(words) - length) // 2 in [
                    run[0]
                    for run in detected_runs(words)
                    if run[1:] == (length, period)
                ]
        assert detected_runs([-1, *(list(range(period)) * 24)[: length - 1], -2]) == []


@pytest.mark.parametrize(
    "limits", [RunThresholds(), RunThresholds(3, 3), RunThresholds(100, 4)]
)
def test_nested_and_overlapping_runs_match_reference(limits):
    rng = random.Random(1)
    for _ in range(150):
        words = generate_nested_repeats(rng, rng.choice([2, 3, 50]), rng.randint(1, 5))
        assert detected_runs(words, limits) == reference_runs(words, limits)


def test_handles_highly_repetitive_and_polynomial_hash_collision_inputs():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 6000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    for words in (fibonacci, thue_morse, thue_morse * 3, [0] * 5000):
        assert detected_runs(words) == reference_runs(words)


def test_spans_and_collapsed_text_preserve_whitespace(spark):
    text = "Été:\n" + "où\tça  va " * 9 + "où\n\nfin "
    (row,) = collapse_runs(make_documents_df(spark, [(1, text)])).collect()
    assert [tuple(run) for run in row.runs] == [(1, 28, 3, 5, len(text) - 6)]
    assert row.collapsed == "Été:\noù\tça  va\n\nfin "


def test_reports_match_reference_and_runs_do_not_span_documents(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{word}é" for word in generate_nested_repeats(rng, 3, 4))
        for _ in range(60)
    ]
    texts += [
        *["echo " * 23] * 3,
        "echo" + " echo" * 23,
        "echo",
        (generate_prose(1, 5000) + "\n") * 3,
        "a " * 30 + "b " * 30,
    ]
    rows = [*enumerate(texts, 1000), *EDGE_CASE_ROWS]
    report = summarize_runs(collapse_runs(make_documents_df(spark, rows).coalesce(1)))
    assert_same_rows(
        report,
        [
            (doc_id, *reference_report(WORD.findall(text or "")))
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in initial_plan(report)


def test_multimillion_word_text_is_fully_scanned(spark):
    unit = " ".join(map(str, range(700_001)))
    (row,) = summarize_runs(
        collapse_runs(
            make_documents_df(spark, [(1, f"first {unit} {unit} {unit} last")])
        )
    ).collect()
    assert row[1:6] == (1, 1, 2_100_003, 700_001, 3000)


def test_extra_columns_pass_through_and_empty_input_returns_no_rows(
    spark, odd_corpus, no_corpus
):
    docs = read_documents(spark, odd_corpus).selectExpr(
        "*", "1 AS Runs", "2 AS collapsed", "3 AS best"
    )
    row = collapse_runs(docs).first()
    assert (row.runs, row.collapsed) == ([], "") and all(
        row[name] == name for name in CONFLICTING_COLUMNS
    )
    assert len(collect_tuples(summarize_runs(collapse_runs(docs)))) == len(
        EDGE_CASE_ROWS
    )
    assert (
        collect_tuples(summarize_runs(collapse_runs(read_documents(spark, no_corpus))))
        == []
    )
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=2)
