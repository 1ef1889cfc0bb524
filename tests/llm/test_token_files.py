"""Tests that token ids match the tokenizers library and round-trip through token files."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from leadflume.llm import queries
from leadflume.llm.token_files import (
    PlaneLayout,
    read_chunk_index,
    read_token_documents,
    read_token_range,
    write_token_files,
)
from leadflume.llm.tokens import encode_documents, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    checksum,
    make_documents_df,
    expected_ids,
    pack_int32,
    generate_prose,
    tokenizer,
)
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'as1é日😀 \u0085 　 \x1c«",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer().to_str()


def encode_to_id_lists(texts, tokenizer_json):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    encoded_batches = encode_documents([batch], tokenizer_json, 0)
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoded_batches
        for start, end in zip(offsets, offsets[1:])
    ]


@examples(deadline=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_encoding_distinct_fragments_matches_whole_text_encoding(definition, texts):
    assert encode_to_id_lists(texts, definition) == list(map(expected_ids, texts))


def test_encoding_preserves_empty_texts_around_oversized_text(definition):
    texts = ["", "word " * 220_000, "", ""]
    assert encode_to_id_lists(texts, definition) == list(map(expected_ids, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_file = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:-1]
    assert encode_to_id_lists(texts, tokenizer(tokenizer_file).to_str()) == [
        expected_ids(text, tokenizer_file) for text in texts
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n_ids", [1, 7, 8, 1001])
def test_planes_hold_one_bit_or_byte_of_every_id(plane_bits, n_ids):
    ids = np.random.default_rng(0).integers(2**32, size=n_ids).astype("<u4")
    layout = PlaneLayout(2000, plane_bits)
    planes = layout.to_planes(ids)
    for plane_idx, plane in enumerate(planes):
        values = plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)
        assert np.array_equal(values, ids >> plane_idx * plane_bits & 2**plane_bits - 1)
    assert np.array_equal(layout.from_planes(planes, n_ids), ids)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_and_ranges_round_trip_across_blocks_and_shards(
    spark, settings, tmp_path, plane_bits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i * 37 % 41, generate_prose(i, i * 3)) for i in range(41)]
    folder = str(tmp_path)
    layout = PlaneLayout(100, plane_bits)
    write_token_files(
        make_documents_df(spark, rows),
        folder,
        tokenizer_path(queries.TOKENIZER_FILE),
        layout=layout,
    )
    token_stream = [token for _, text in sorted(rows) for token in expected_ids(text)]

    stored_rows = sorted(collect_tuples(read_token_documents(spark, folder)))
    assert [(doc_id, ids) for doc_id, _, _, ids in stored_rows] == [
        (doc_id, pack_int32(expected_ids(text))) for doc_id, text in sorted(rows)
    ]
    assert all(
        ids == pack_int32(token_stream[start : start + length])
        for _, start, length, ids in stored_rows
    )
    chunk_index = read_chunk_index(spark, folder).orderBy("start").collect()
    assert len(chunk_index) > 3
    assert [chunk.start + chunk.n_ids for chunk in chunk_index] == [
        chunk.start for chunk in chunk_index[1:]
    ] + [len(token_stream)]
    for start, stop in [(150, 151), (99, len(token_stream) + 5), (7, 7)]:
        slices = sorted(collect_tuples(read_token_range(spark, folder, start, stop)))
        assert b"".join(ids for _, ids in slices) == pack_int32(
            token_stream[start:stop]
        )


def test_token_files_use_standard_zstd_frames_and_reject_overwrite(spark, tmp_path):
    docs = make_documents_df(spark, [(1, generate_prose(0, 5000))])
    ids = expected_ids(generate_prose(0, 5000))
    write_token_files(docs, str(tmp_path), tokenizer_path(queries.TOKENIZER_FILE))
    with pytest.raises(AnalysisException):
        write_token_files(docs, str(tmp_path), tokenizer_path(queries.TOKENIZER_FILE))
    (chunk,) = pq.read_table(tmp_path / "chunks").to_pylist()
    assert zstandard.decompress(chunk["frames"][: chunk["frame_bounds"][1]]) == bytes(
        token % 256 for token in ids
    )
    assert len(chunk["frames"]) < 2 * len(ids)


def test_stores_all_edge_case_rows_in_doc_id_order(spark, odd_corpus, no_corpus):
    rows = sorted(
        collect_tuples(queries.stored_tokens(spark, odd_corpus)), key=lambda row: row[1]
    )
    expected = [
        (doc_id, len(ids := expected_ids(text)), checksum(ids))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(doc_id, length, crc) for doc_id, _, length, crc in rows], expected
    )
    assert [row[0] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row[1] for row in rows] == [0, *np.cumsum([row[2] for row in rows[:-1]])]
    assert collect_tuples(queries.stored_tokens(spark, no_corpus)) == []
