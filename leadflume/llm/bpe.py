"""Byte-level BPE implemented as column expressions, matching the output of the tiktoken library.

Each task deduplicates the words in a block of texts. Higher-order functions then apply the ranked merges to each
word's bytes, looking pairs up in a literal map, and reassemble the documents from the encoded words. There is no
shuffle: a frequent word is encoded once per block, whereas joining words to a table of all distinct words would
shuffle several times the corpus size. Decoding concatenates the bytes of each token id from a literal array.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from leadflume.llm.bpe_vocabulary import MergeBoundaries, Vocabulary
from leadflume.llm.expressions import large_literal, let, repeat_until
from leadflume.llm.tasks import (
    Columns,
    rebatch_by_size,
    select_id_and_text,
    map_batches,
    iter_text_slices,
    coalesce_small_partitions,
)
from leadflume.llm.tokens import (
    SPLIT_PATTERN,
    deduplicate_fragments,
    raw_bytes,
    gather_and_concat,
)

# Spark map lookups are linear scans, so the rank map is split into as many small buckets as there are ids. A pair goes
# in bucket (left * PAIR_STRIDE + right) % vocab_size, where the left id alone identifies it.
PAIR_STRIDE = 257

# Words longer than this are encoded in windows two strides wide. With the last stride, any word fits in one window.
LONG_WORD_BYTES = 256
WINDOW_STRIDES = [32, 512, 2**30 - 1]
NO_ID = -1

# A block is one Spark row. Larger blocks re-encode frequent words less often, but use more JVM and Python memory.
BLOCK_BYTES = 16 * 1024 * 1024
BLOCK_SCHEMA = (
    "doc_ids array<long>, word_numbers array<array<int>>, words array<array<smallint>>"
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, encoding every match of `pattern` in `text` independently.

    Null or empty text produces no ids, and special token strings are treated as ordinary text. Overlapping occurrences
    of a merge are applied leftmost first. Null and duplicate document ids are preserved; other columns are dropped.
    A very long text gets its own block, and empty input produces empty output.
    """
    # Every task has to load the vocabulary, which takes longer than encoding a very small file.
    texts = select_id_and_text(coalesce_small_partitions(docs, BLOCK_BYTES // 4))
    blocks = map_batches(
        texts,
        partial(_build_word_blocks, pattern, MergeBoundaries(vocabulary)),
        BLOCK_SCHEMA,
    )

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(doc_id: Column, word_indices: Column) -> Column:
            ids = F.flatten(
                F.transform(word_indices, lambda index: encoded_words[index])
            )
            return F.struct(doc_id.alias("doc_id"), ids.alias("ids"))

        return F.zip_with("doc_ids", "word_numbers", assemble_document)

    return blocks.select(
        F.inline(
            let(
                F.transform("words", lambda word: encode_word(word, vocabulary)),
                assemble_documents,
            )
        )
    )


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode one word, given as an array of byte values, into token ids.

    Each distinct merge takes a full pass over the word. Long words, such as a page of digits, are therefore encoded
    in short windows, which produces the same ids.
    """
    vocab_size = len(vocabulary.pieces)
    buckets = [{} for _ in range(vocab_size)]
    for (left, right), rank in vocabulary.merges.items():
        buckets[(left * PAIR_STRIDE + right) % vocab_size][left] = rank

    def encode_with_ranks(rank_map: Column) -> Column:
        apply_merges = partial(_fold_merges, vocabulary, rank_map)
        windowed_ids = _fold_in_windows(
            word, partial(apply_merges, is_long=True), vocabulary
        )
        return _if(
            F.size(word) > LONG_WORD_BYTES,
            windowed_ids,
            apply_merges(word, is_long=False),
        )

    return let(
        large_literal(buckets, "array<map<string, int>>").cast("array<map<int, int>>"),
        encode_with_ranks,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids into bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
    return concatenate_pieces(ids, vocabulary.pieces)


def concatenate_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate `pieces[id]` for each id into one binary value.

    Aggregating with `concat` would copy the result once per id. Casts between binary and string preserve the bytes,
    even when a piece is a partial character, so `array_join` can do it in one pass.
    """
    piece_table = large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(piece_table, token_id)), ""
    ).cast("binary")


def _fold_merges(
    vocabulary: Vocabulary, rank_map: Column, word: Column, is_long: bool
) -> Column:
    """Merge all occurrences of the lowest-ranked pair at each step, so a run of one character takes only a few steps.

    A word of n bytes needs fewer than n steps; exiting early after the last merge is only worthwhile if `is_long`.
    """
    byte_ids = large_literal(
        [vocabulary.pieces.index(bytes([byte])) for byte in range(256)], "array<int>"
    )
    self_pair_ranks = [
        rank for (left, right), rank in vocabulary.merges.items() if left == right
    ]

    def get_rank(left: Column, right: Column) -> Column:
        return rank_map[(left * PAIR_STRIDE + right) % len(vocabulary.pieces)][left]

    def apply_best_merge(ids: Column, ranks: Column, min_rank: Column) -> Column:
        merged_without_overlaps = let(
            _drop_overlapping_merges(ranks, min_rank),
            lambda filtered_ranks: _merged(ids, filtered_ranks, min_rank),
        )
        merged = _if(
            min_rank.isin(self_pair_ranks),
            merged_without_overlaps,
            _merged(ids, ranks, min_rank),
        )
        return _if(
            min_rank.isNull(),
            _make_state(ids, done=True),
            _make_state(merged, done=False),
        )

    def step(state: Column) -> Column:
        ids = state["ids"]
        pair_ranks = F.zip_with(ids, F.slice(ids, 2, F.size(ids)), get_rank)
        return let(
            pair_ranks,
            lambda ranks: let(
                F.array_min(ranks), partial(apply_best_merge, ids, ranks)
            ),
        )

    initial_state = _make_state(
        F.transform(word, lambda byte: byte_ids[byte]), done=False
    )
    if is_long:
        return repeat_until(
            initial_state, step, lambda state: state["done"], F.size(word)
        )["ids"]
    return F.aggregate(
        word, initial_state, lambda state, _: _if(state["done"], state, step(state))
    )["ids"]


def _fold_in_windows(
    word: Column, apply_merges: Callable[[Column], Column], vocabulary: Vocabulary
) -> Column:
    """Encode half-overlapping windows and splice them, using the first of `WINDOW_STRIDES` that succeeds."""
    piece_lengths = large_literal(
        [len(piece) for piece in vocabulary.pieces], "array<int>"
    )

    def pad_to_byte_length(token_id: Column) -> Column:
        return F.concat(
            F.array(token_id), F.array_repeat(F.lit(NO_ID), piece_lengths[token_id] - 1)
        )

    def try_stride(ids: Column, stride: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word) - stride * 2, F.lit(0)), stride
        )

        def encode_window(start: Column) -> Column:
            is_last = F.size(word) - start - stride < stride * 2
            # `slice` would copy the whole word for every window.
            indices = F.sequence(
                start, _if(is_last, F.size(word), start + stride * 2) - 1
            )
            return F.flatten(
                F.transform(
                    let(F.transform(indices, lambda index: word[index]), apply_merges),
                    pad_to_byte_length,
                )
            )

        return F.coalesce(
            ids,
            let(
                F.transform(starts, encode_window),
                lambda windows: _splice_windows(windows, stride),
            ),
        )

    return F.aggregate(
        F.lit(WINDOW_STRIDES), F.lit(None).cast("array<int>"), try_stride
    )


def _splice_windows(windows: Column, stride: Column) -> Column:
    """Splice `windows`, which store each id at its byte offset. Return null if any two adjacent windows share no token.

    A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text.
    Switching windows at a token that both have at the same offset preserves this invariant.
    """

    def find_splice_point(window: Column, index: Column) -> Column:
        overlap = F.slice(windows[index - 1], stride + 1, stride)
        is_shared = F.zip_with(
            overlap,
            window,
            lambda previous_id, current_id: (previous_id == current_id)
            & (current_id != NO_ID),
        )
        return _if(index == 0, F.lit(1), F.array_position(is_shared, True).cast("int"))

    def concat_windows(splice_points: Column) -> Column:
        def trim_window(window: Column, index: Column) -> Column:
            end = F.coalesce(
                stride + F.get(splice_points, index + 1), F.size(window) + 1
            )
            return F.slice(window, splice_points[index], end - splice_points[index])

        return F.when(
            F.array_min(splice_points) > 0,
            F.array_remove(F.flatten(F.transform(windows, trim_window)), NO_ID),
        )

    return let(F.transform(windows, find_splice_point), concat_windows)


def _make_state(ids: Column, done: bool) -> Column:
    return F.struct(ids.alias("ids"), F.lit(done).alias("done"))


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL `if`, which is cheaper than `when` inside lambdas, where Spark uses interpreted evaluation."""
    return F.call_function("if", condition, then, otherwise)


def _merged(ids: Column, ranks: Column, min_rank: Column) -> Column:
    """Replace each pair in `ids` whose rank is `min_rank` with the merged id, which equals that rank."""

    def get_replacement(rank: Column, index: Column) -> Column:
        return _if(
            rank == min_rank,
            min_rank,
            _if(F.get(ranks, index - 1) == min_rank, F.lit(NO_ID), ids[index]),
        )

    return F.array_remove(F.transform(ranks, get_replacement), NO_ID)


def _drop_overlapping_merges(ranks: Column, min_rank: Column) -> Column:
    """Drop every second match in each run of `min_rank`, since pairs of identical ids can overlap."""
    match_flags = F.array_join(
        F.transform(ranks, lambda rank: F.when(rank == min_rank, "x").otherwise("-")),
        "",
    )
    non_overlapping_flags = F.replace(match_flags, F.lit("xx"), F.lit("x-"))
    return F.transform(
        F.split(non_overlapping_flags, ""), lambda flag: F.when(flag == "x", min_rank)
    )


def _build_word_blocks(
    pattern: str, seams: MergeBoundaries, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per block, with its distinct words as bytes and each text as a list of word indices.

    BPE encoding takes far longer than dictionary encoding, so unused memory is released before each wait on the JVM.
    """
    for block in rebatch_by_size(batches, BLOCK_BYTES):
        pa.default_memory_pool().release_unused()
        row = {
            "doc_ids": block["doc_id"],
            **_dictionary_encode_words(block["text"], pattern, seams),
        }
        del block
        pa.default_memory_pool().release_unused()
        yield {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in row.items()
        }
        del row
    pa.default_memory_pool().release_unused()


def _dictionary_encode_words(
    texts: pa.Array, pattern: str, seams: MergeBoundaries
) -> dict[str, pa.ListArray]:
    fragments, index_chunks = (
        deduplicate_fragments(texts)
        if pattern == SPLIT_PATTERN
        else _wrap_unsplit_texts(texts)
    )
    pa.default_memory_pool().release_unused()
    matches, match_indices = _dictionary_encode_matches(fragments, pattern)
    split_matches = pa.chunked_array(
        [seams.cut(matches[text_slice]) for text_slice in iter_text_slices(matches)],
        pa.list_(pa.binary()),
    )
    words, word_indices = _dictionary_encode_lists(split_matches.combine_chunks())
    fragment_word_indices = gather_and_concat(match_indices, word_indices)
    data, offsets = raw_bytes(words)
    for i, fragment_indices in enumerate(index_chunks):
        index_chunks[i] = gather_and_concat(fragment_indices, fragment_word_indices)
    return {
        "word_numbers": pa.concat_arrays(index_chunks),
        "words": pa.ListArray.from_arrays(offsets, data.astype(np.int16)),
    }


def _wrap_unsplit_texts(texts: pa.Array) -> tuple[pa.Array, list[pa.ListArray]]:
    return texts, [
        pa.ListArray.from_arrays(np.arange(len(texts) + 1), np.arange(len(texts)))
    ]


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    encoded = lists.values.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(lists.offsets, encoded.indices)


def _dictionary_encode_matches(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, pa.ListArray]:
    """Dictionary-encode regex matches, using tokenizers because its Unicode letters and digits match tiktoken's."""
    split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    list_type = pa.list_(pa.string())

    def find_matches(text: str) -> list[str]:
        is_single_word = pattern == SPLIT_PATTERN and text.removeprefix(" ").isalpha()
        return [text] if is_single_word else [match for match, _ in split(text)]

    match_chunks = [
        pa.array(
            map(find_matches, texts[text_slice].to_numpy(zero_copy_only=False)),
            list_type,
        )
        for text_slice in iter_text_slices(texts)
    ]
    return _dictionary_encode_lists(
        pa.chunked_array(match_chunks, list_type).combine_chunks()
    )
