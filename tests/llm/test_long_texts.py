"""Test that each operator fully processes a text of tens of megabytes within its documented memory limit."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from leadflume.llm import quality_rules
from leadflume.llm.language_id import fit_language_filters
from leadflume.llm.word_vectors import learn_word_vectors
from tests.llm.corpus import generate_prose
from tests.support import make_df

START = generate_prose(1, 30_000) + "\n"
END = generate_prose(2, 30_000, "de") + "\n"
TEXT = START * 40 + END * 60


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, "text string, lang string", [(START, "en"), (END, "de")])


def run_within_memory_limit(bytes_per_character, compute):
    texts = pa.array([TEXT])
    tracemalloc.start()
    try:
        result = compute(texts)
        assert len(TEXT) > 20e6 and tracemalloc.get_traced_memory()[
            1
        ] < bytes_per_character * len(TEXT)
    finally:
        tracemalloc.stop()
    return result


def test_language_identification(examples):
    assert run_within_memory_limit(25, fit_language_filters(examples).predict)[
        "lang_pred"
    ] == ["de"]


def test_pooled_word_vectors(examples):
    vectors = learn_word_vectors(examples)
    start_vector, end_vector = vectors.pool(pa.array([START, END]))[:, :48]
    assert run_within_memory_limit(35, vectors.pool)[0, :48] == pytest.approx(
        0.4 * start_vector + 0.6 * end_vector, abs=1e-4
    )


def test_quality_rules():
    metrics = run_within_memory_limit(
        35,
        partial(
            quality_rules._assess_batch,
            quality_rules.RULE_MODEL,
            quality_rules.QualityThresholds(),
        ),
    )
    assert metrics["n_words"] == metrics["n_repeat_words"] == [3_000_000]
