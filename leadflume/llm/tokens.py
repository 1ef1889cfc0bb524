"""Token ids of whole texts, with the work for repeated words done once.

Byte-level tokenizers split a text by `SPLIT_PATTERN` and encode each match on its own. Some places are a border between
matches whatever surrounds them, and those can be found in the raw bytes with array operations. Cutting there gives
short fragments, mostly single words, of which a batch of texts has about a tenth as many distinct as in all.
"""

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from leadflume.llm.tasks import lengths_to_offsets, iter_text_slices

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# Texts share their distinct fragments within a block, and are spelled out again a part at a time.
BLOCK_BYTES = 32 * 1024 * 1024
PART_BYTES = 1024 * 1024
FRAGMENTS_PER_CALL = 512


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# The bytes that a white space character can start with in UTF-8.
IS_WHITESPACE_LEAD_BYTE = _byte_mask(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
IS_LOWERCASE_BYTE = _byte_mask(b"abcdefghijklmnopqrstuvwxyz")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass the folder of vocabulary files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values, without a copy, and the bounds of each among them."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_by_mask(
    is_cut: np.ndarray, content: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.ListArray:
    """Each value of `raw_bytes` as a list of parts. `is_cut` has an entry before each byte and one at the end."""
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    parts = pa.Array.from_buffers(
        kind, len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(content)]
    )
    return pa.ListArray.from_arrays(np.searchsorted(cuts, bounds), parts)


def deduplicate_fragments(texts: pa.Array) -> tuple[pa.Array, list[pa.ListArray]]:
    """The distinct fragments of `texts`, and every text as a list of positions among them, in consecutive parts."""
    parts = [
        _split_into_fragments(texts[part])
        for part in iter_text_slices(texts, PART_BYTES)
    ]
    encoded = pa.chunked_array(
        [part.values for part in parts], pa.string()
    ).dictionary_encode()
    distinct = (
        encoded.chunks[-1].dictionary
        if encoded.num_chunks
        else pa.array([], pa.string())
    )
    positions = pa.chunked_array(
        [chunk.indices for chunk in encoded.chunks], pa.int32()
    )
    bounds = lengths_to_offsets([len(part.values) for part in parts])
    return distinct, [
        pa.ListArray.from_arrays(part.offsets, positions[start:end].combine_chunks())
        for part, start, end in zip(parts, bounds, bounds[1:])
    ]


def gather_and_concat(positions: pa.ListArray, entries: pa.ListArray) -> pa.ListArray:
    """For each list of positions, the concatenation of the `entries` at them."""
    taken = entries.take(positions.values)
    return pa.ListArray.from_arrays(taken.offsets.take(positions.offsets), taken.values)


def encode_documents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode batches of (doc_id, text) with the tokenizer whose JSON is `definition`, and end each text with `end_id`.

    Yields the documents in their order, about a megabyte at a time: their doc_ids, all their ids, and the bounds of
    each among those. The strings of special tokens are ordinary text.
    """
    encoder = _get_encoder(definition)
    for batch in batches:
        done = 0
        for block in iter_text_slices(batch["text"], BLOCK_BYTES):
            for lists in encoder.encode(batch["text"][block]):
                bounds = lists.offsets.to_numpy()
                ids = np.insert(lists.values.to_numpy(), bounds[1:], end_id).astype(
                    ID_TYPE, copy=False
                )
                yield batch["doc_id"].slice(done, len(lists)), ids, bounds + np.arange(
                    len(bounds)
                )
                done += len(lists)


def encode_texts(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of one or more texts, and the bounds of each text among them. Special tokens are ordinary text."""
    lists = pa.concat_arrays(list(_get_encoder(definition).encode(texts)))
    return lists.values.to_numpy(), lists.offsets.to_numpy()


@cache
def token_pieces(definition: str) -> pa.Array:
    """The bytes that each id stands for. Raises a ValueError unless the tokenizer is byte-level, and so lossless."""
    tokenizer = Tokenizer.from_str(definition)
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(
            "only a plain byte-level tokenizer gives every text back unchanged"
        )
    # A byte is spelled as its Latin-1 character if that is visible, and the others in order from U+0100 on.
    alphabet = set(map(ord, ByteLevel.alphabet()))
    hidden = dict(enumerate(sorted(set(range(256)) - alphabet), 256))
    spellings = (
        tokenizer.id_to_token(number) or ""
        for number in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [
            spelling.translate(hidden).encode("latin-1", "replace")
            for spelling in spellings
        ],
        pa.binary(),
    )


def ids_to_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of `ids` between `bounds` as binary values, four little-endian bytes to an id."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class _Encoder:
    """A tokenizer of the tokenizers library. Any but a plain byte-level one is given whole texts, not fragments."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._by_fragments = _is_plain_byte_level(
            tokenizer
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        if self._by_fragments:
            fragments, parts = deduplicate_fragments(texts)
            ids = self._encode_fragments(fragments)
            return (gather_and_concat(positions, ids) for positions in parts)
        return (
            self._encode_whole(texts[part])
            for part in iter_text_slices(texts, PART_BYTES)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Many fragments go into one call, and their ids are told apart again by the bytes that they stand for."""
        runs = [np.empty(0, np.uint32)]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            words = (
                fragments.slice(start, FRAGMENTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            runs.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(runs)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(fragments)),
        )
        return pa.ListArray.from_arrays(bounds, ids)


_get_encoder = cache(_Encoder)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_into_fragments(texts: pa.Array) -> pa.ListArray:
    """Each text cut before a space that no white space follows, and before a point or comma after a small letter."""
    content, bounds = raw_bytes(texts)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    marks = np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(","))) + 1
    is_cut = np.zeros(len(content) + 1, bool)
    is_cut[spaces[~IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]]]] = True
    is_cut[marks[IS_LOWERCASE_BYTE[content[marks - 1]]]] = True
    return split_by_mask(is_cut, content, bounds, pa.string())
