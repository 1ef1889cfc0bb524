"""Test the five corpus pipeline stages, running each on the output of the previous stage."""

import corpus_pipeline
from leadflume.llm.queries import read_documents
from leadflume.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    expected_ids,
    generate_low_quality_text,
    pack_int32,
    generate_prose,
    write_corpus,
)
from tests.support import collect_tuples

# The email address and card number are synthetic.
PII_TEXT = (
    generate_prose(20)
    + " Write to ann@example.org about 4111111111111111 by 1 May 2020."
)
ROWS = [
    *((doc_id, generate_prose(doc_id + 30), "en") for doc_id in range(1000, 1010)),
    (1020, "καλημέρα κόσμε " + " ".join(f"λέξη{i}" for i in range(60)), None),
    (1021, generate_low_quality_text(0), "en"),
    (1022, generate_prose(1030).replace("\n", "\n\n"), "en"),
    (1023, PII_TEXT, None),
    *((doc_id, text, "en") for doc_id, text in EDGE_CASE_ROWS),
]


def test_each_stage_produces_expected_output(spark, tmp_path, pseudonym_key):
    corpus_dir = write_corpus(tmp_path, ROWS, extra=CONFLICTING_COLUMNS)
    docs = read_documents(spark, corpus_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_documents(spark, corpus_dir).dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    language_filtered, quality_filtered, deduplicated, redacted, pieces = results

    for rows, dropped_id in (
        (language_filtered, 1020),
        (quality_filtered, 1021),
        (deduplicated, 1022),
    ):
        assert {row.doc_id for row in rows} & {*range(1000, 1024)} == {
            *range(1000, 1010),
            *range(dropped_id + 1, 1024),
        }
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        == len(redacted)
        == len(quality_filtered) - 3
    )

    (changed,) = set(redacted) - set(deduplicated)
    assert changed.doc_id == 1023 and changed.n_chars == len(changed.text)
    assert (
        changed.text.startswith(generate_prose(20))
        and "example" not in changed.text
        and "41111111" not in changed.text
    )
    assert [row.ids for row in pieces if row.doc_id == 1023] == [
        pack_int32(expected_ids(changed.text))
    ]
    assert sum(row.length for row in pieces) == sum(
        len(expected_ids(row.text)) for row in redacted
    )


def test_empty_corpus_returns_no_pieces(spark, no_corpus, pseudonym_key):
    pieces = corpus_pipeline.run_pipeline(spark, no_corpus)
    assert pieces.columns[:7] == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_tuples(pieces) == []


def test_packs_corpus_without_language_labels(spark, tmp_path, pseudonym_key):
    rows = [
        *((doc_id, generate_prose(doc_id), None) for doc_id in range(8)),
        (8, generate_prose(0), None),
        (9, None, None),
    ]
    pieces = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, rows))
    assert sorted(collect_tuples(pieces.select("doc_id", "ids"))) == [
        (n, pack_int32(expected_ids(generate_prose(n)))) for n in range(8)
    ]
