"""Test language identification against exact n-gram sets and check held-out accuracy."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadflume.llm import language_id, queries
from leadflume.llm.language_id import (
    fit_language_filters,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
    write_corpus,
)
from tests.support import make_df, read_rows, collect_tuples

TRAINING = [
    (generate_prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(10)
]


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, lang string", rows)


def ngrams(text):
    normalized = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        normalized[start : start + n]
        for n in range(2, 6)
        for start in range(len(normalized) - n + 1)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(make_labelled_df(spark, TRAINING))


def test_identifies_languages_of_held_out_sample_documents(spark, sample):
    languages = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = queries.predicted_languages(spark, sample).collect()
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    ]
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


@pytest.mark.parametrize(("slot_bits", "error"), [(20, 0.002), (13, 0.05)])
def test_scores_match_exact_sets_even_at_high_false_positive_rates(
    spark, slot_bits, error
):
    model = fit_language_filters(make_labelled_df(spark, TRAINING), slot_bits=slot_bits)
    assert (model.false_positive_rates.min() > 0.2) == (slot_bits == 13)
    mixed_text = generate_prose(50, 1800) + " " + generate_prose(50, 1000, "ru")
    english_ngrams = {
        ngram for text, lang in TRAINING if lang == "en" for ngram in ngrams(text)
    }
    predictions = model.predict(pa.array([mixed_text]))
    assert predictions["lang_pred"] == ["en"]
    assert predictions["score"] == pytest.approx(
        np.mean([ngram in english_ngrams for ngram in ngrams(mixed_text)]), abs=error
    )


def test_scores_are_independent_of_hash_batch_size(filters, monkeypatch):
    texts = pa.array(
        [generate_prose(80, 30), "", "x", generate_prose(81, 30, "ru") + " καλημέρα"]
    )
    expected = filters.predict(texts)["score"]
    monkeypatch.setattr(language_id, "NGRAMS_AT_ONCE", 7)
    assert np.array_equal(filters.predict(texts)["score"], expected)


def test_supports_multibyte_masks_and_breaks_ties_by_language_frequency(spark):
    rows = [(letter * 5, letter) for letter in "abcdefghijklmnopqrs"] + [
        ("zzzzz", "rare"),
        *[("zzzzz", "usual")] * 2,
    ]
    predictions = identify_languages(
        make_labelled_df(spark, rows),
        fit_language_filters(make_labelled_df(spark, rows)),
    )
    assert [row.lang_pred for row in predictions.collect()] == [
        *"abcdefghijklmnopqrs",
        *["usual"] * 3,
    ]


def test_supports_hundreds_of_languages(spark):
    rows = [(chr(0x4E00 + i) * 6, f"language {i}") for i in range(600)]
    predictions = identify_languages(
        make_labelled_df(spark, rows),
        fit_language_filters(make_labelled_df(spark, rows)),
    )
    assert collect_tuples(predictions.select("text", "lang_pred")) == rows


def test_learns_language_from_heavily_duplicated_texts(spark):
    german_df = make_labelled_df(
        spark, [(generate_prose(seed, 20, "de"), "de") for seed in range(5)]
    )
    duplicated_df = german_df.selectExpr("*", "explode(sequence(1, 40000))").drop("col")
    model = fit_language_filters(
        make_labelled_df(spark, TRAINING[:10]).union(duplicated_df)
    )
    assert (
        collect_tuples(
            identify_languages(german_df, model).select("lang_pred", "score")
        )
        == [("de", 1)] * 5
    )


def test_query_matches_exact_ngram_sets(spark, tmp_path):
    rows = [
        (doc_id, f"{text} {generate_prose(doc_id, doc_id, 'de')}", lang)
        for doc_id, (text, lang) in enumerate(TRAINING)
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(rows))
    ]
    vocabs = {lang: set() for lang in SYLLABLES}
    for doc_id, text, lang in rows:
        vocabs[lang].update(() if held_out[doc_id] else ngrams(text))
    for doc_id, *actual in collect_tuples(
        queries.predicted_languages(spark, write_corpus(tmp_path, rows))
    ):
        score, lang = max(
            (np.mean([n in vocab for n in ngrams(rows[doc_id][1])]), lang)
            for lang, vocab in vocabs.items()
        )
        assert actual == [held_out[doc_id], lang, pytest.approx(score, abs=0.005)]


def test_unseen_languages_in_same_script_are_dropped(spark, sample):
    docs = queries.read_documents(spark, sample)
    english_df = docs.where("lang = 'en'")
    model = fit_language_filters(english_df.where("doc_id % 2 = 0"))
    retained_counts = dict(
        filter_by_language(docs, model).groupBy("lang").count().collect()
    )
    assert (
        retained_counts.pop("en") >= 0.99 * english_df.count()
        and sum(retained_counts.values()) <= 0.01 * docs.count()
    )


def test_empty_model_keeps_all_texts_containing_letters(spark):
    docs = make_labelled_df(
        spark, [(text, None) for text in (generate_prose(1), "λέξη", "123", "", None)]
    )
    assert collect_tuples(filter_by_language(docs, fit_language_filters(docs))) == [
        (generate_prose(1), None),
        ("λέξη", None),
    ]


def test_unknown_and_unwanted_languages_are_dropped(spark, filters):
    docs = make_documents_df(
        spark,
        enumerate(
            [
                generate_prose(70),
                generate_prose(70, lang="de"),
                "καλημέρα κόσμε",
                "123",
                None,
            ]
        ),
    )
    assert [row.doc_id for row in filter_by_language(docs, filters).collect()] == [0, 1]
    assert collect_tuples(filter_by_language(docs, filters, wanted=["de"])) == [
        (1, generate_prose(70, lang="de"))
    ]


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_prose(n),
            "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else None,
        )
        for n in range(20)
    ]
    predictions = queries.predicted_languages(spark, write_corpus(tmp_path, rows))
    assert {row[2:] for row in collect_tuples(predictions)} == {("und", 0)}


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, no_corpus):
    rows = collect_tuples(queries.predicted_languages(spark, odd_corpus))
    expected = [
        (doc_id, "en" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [(doc_id, lang) for doc_id, _, lang, _ in rows] == expected
    assert all(0 <= score <= (lang != "und") for _, _, lang, score in rows)
    assert collect_tuples(queries.predicted_languages(spark, no_corpus)) == []
