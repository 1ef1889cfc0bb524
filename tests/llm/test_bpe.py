"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from leadflume.llm import bpe, queries
from leadflume.llm.bpe_vocabulary import Vocabulary
from leadflume.llm.tokens import SPLIT_PATTERN, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, pack_int32
from tests.support import make_df, read_rows, collect_tuples, sample_dir

TEXT_FRAGMENTS = [
    *" \n\t.,'-=0aesé日😀 \u0085 \x1c\x1f²",
    "'s",
    "'re",
    "the",
    "ing",
    "  ",
    "...",
    "000",
]


def make_tiktoken_encoding(vocabulary, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def write_ranks(path, merged_tokens):
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    path.write_bytes(
        b"\n".join(
            base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def assert_matches_tiktoken(spark, texts, vocabulary, pattern=SPLIT_PATTERN):
    encoded_df = bpe.encode(
        make_documents_df(spark, enumerate(texts)), vocabulary, pattern
    )
    reference_encoding = make_tiktoken_encoding(vocabulary, pattern)
    rows = collect_tuples(
        encoded_df.select("ids", bpe.decode(F.col("ids"), vocabulary))
    )
    assert rows == [
        (reference_encoding.encode_ordinary(text), text.encode()) for text in texts
    ]


@pytest.mark.parametrize(
    "name", [queries.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    texts = [
        *(row["text"] for row in read_rows(sample_dir("sf0.001"), "documents")),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(500)),
        *(
            fragment * length
            for fragment in TEXT_FRAGMENTS
            for length in (2, 3, 5, 8, 33, 100)
        ),
        "".join(f"a{chr(code_point)}'s " for code_point in range(0, 0xD800, 7)),
        "ab" * 20_000,
        "".join(rng.choices("etaoinshr", k=1500)),
    ]
    assert_matches_tiktoken(spark, texts, Vocabulary.read(tokenizer_path(name)))


@pytest.mark.parametrize(
    "name", [queries.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_windowed_encoding_of_long_words_matches_tiktoken(spark, name):
    rng = random.Random(1)
    texts = [
        *(
            "".join(rng.choices("0123456789", k=length))
            for length in (256, 257, 287, 288, 289, 1025, 30_000)
        ),
        *(
            "".join(rng.choices(alphabet, k=3000))
            for alphabet in ("acgt", "01", "-=", "\n ")
        ),
        *(
            f"{prefix}{fragment * 2001}{fragment}"
            for prefix in ("", " ", "17")
            for fragment in ("a", "0", "-", "ab")
        ),
        " " + "a" * 200_000,
    ]
    assert_matches_tiktoken(spark, texts, Vocabulary.read(tokenizer_path(name)))


def test_merges_by_rank_then_position_with_custom_pattern(spark, tmp_path):
    vocabulary = Vocabulary.read(
        write_ranks(tmp_path / "ranks", [b"bc", b"ab", b"aa", b"aaa", b"a "])
    )
    assert make_tiktoken_encoding(vocabulary, r"[^,]+|,").encode_ordinary(
        "abc,aaaaa"
    ) == [97, 256, 44, 258, 259]
    assert_matches_tiktoken(
        spark, ["abc,aaaaa", "", "aab aaaa a a"], vocabulary, r"[^,]+|,"
    )
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([257, 9999, None, -1, 200],)]
    )
    assert collect_tuples(ids_df.select(bpe.decode(F.col("ids"), vocabulary))) == [
        (None,),
        (b"",),
        (b"ab\xc8",),
    ]


def test_vocabulary_rejects_tokens_unreachable_by_merges(tmp_path):
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary.read(write_ranks(tmp_path / "ranks", [b"abc"]))


def test_token_digests_handles_edge_cases_and_empty_corpus(
    spark, odd_corpus, no_corpus
):
    encode = make_tiktoken_encoding(
        Vocabulary.read(tokenizer_path(queries.BPE_RANKS_FILE))
    ).encode_ordinary
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encode(text or "")
        text_bytes = (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_int32(ids)).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
    assert collect_tuples(queries.token_digests(spark, odd_corpus)) == expected
    assert collect_tuples(queries.token_digests(spark, no_corpus)) == []
