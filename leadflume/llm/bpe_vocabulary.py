"""Load the ranked merges of a byte-level BPE from a tiktoken-format file."""

import base64
from dataclasses import dataclass
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa

from leadflume.llm.tokens import split_by_mask, raw_bytes

# A prime, so that every byte around a merge boundary affects its hash slot.
MERGE_BOUNDARY_SLOTS = 1_048_573


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and a map from each mergeable id pair to the merged id, which is also its rank."""

    pieces: tuple[bytes, ...]
    merges: dict[tuple[int, int], int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a base64 token and its rank from each line. Raise ValueError if they are not a valid byte-level BPE."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a rank for some single bytes")
        piece_by_rank = {rank: piece for piece, rank in ranks.items()}
        merges = {
            _find_last_merge(piece, ranks): rank
            for piece, rank in ranks.items()
            if len(piece) > 1
        }
        return cls(
            tuple(
                piece_by_rank.get(rank, b"") for rank in range(max(piece_by_rank) + 1)
            ),
            merges,
        )


class MergeBoundaries:
    """The byte contexts of all merge boundaries, with up to two bytes on each side.

    No merge can cross a position whose context is not in this set, so the two sides can be encoded independently. The
    resulting parts are shorter and repeat more often than whole words, especially in scripts written without spaces.
    Contexts are stored in hashed bitmaps, where a false positive only causes a missed split.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._known = {
            widths: np.zeros(MERGE_BOUNDARY_SLOTS, bool)
            for widths in product((1, 2), repeat=2)
        }
        for left, right in vocabulary.merges:
            left_suffix = vocabulary.pieces[left][-2:]
            right_prefix = vocabulary.pieces[right][:2]
            self._known[len(left_suffix), len(right_prefix)][
                int.from_bytes(left_suffix + right_prefix) % MERGE_BOUNDARY_SLOTS
            ] = True

    def cut(self, words: pa.Array) -> pa.ListArray:
        """Split each word into a list of parts that can be encoded independently."""
        data, offsets = raw_bytes(words)
        padded = np.pad(data, 2)
        contexts = np.zeros(len(data) + 1, np.uint32)
        for i in range(4):
            contexts = contexts << 8 | padded[i : i + len(contexts)]
        may_merge = np.zeros(len(contexts), bool)
        for (left_width, right_width), bitmap in self._known.items():
            may_merge |= bitmap[
                (contexts << 8 * (2 - left_width) >> 8 * (4 - left_width - right_width))
                % MERGE_BOUNDARY_SLOTS
            ]
        return split_by_mask(~may_merge, data, offsets, pa.binary())


def _find_last_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two ids left after applying lower-ranked merges to `piece`. No other pair can ever produce it."""
    parts = [bytes([byte]) for byte in piece]
    piece_rank = ranks[piece]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, piece_rank), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= piece_rank:
            raise ValueError(f"{piece!r} is not a merge of two pieces of lower rank")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
