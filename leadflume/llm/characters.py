"""Represent a batch of texts as flat code point arrays for vectorized counting."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadflume.llm.tasks import lengths_to_offsets

# Every character belongs to exactly one class. Caseless letters count as lowercase.
SPACE, LOWER, UPPER, MARK, DIGIT, SYMBOL, STOP, OTHER = (1 << bit for bit in range(8))
LETTER = LOWER | UPPER

CATEGORY_CLASSES = {
    "Ll": LOWER,
    "Lm": LOWER,
    "Lo": LOWER,
    "Lu": UPPER,
    "Lt": UPPER,
    "Mn": MARK,
    "Mc": MARK,
    "Nd": DIGIT,
}
LISTED_CLASSES = {SPACE: " \t\n\v\f\r", SYMBOL: "#*$%&|<>", STOP: ".!?…。！？؟।"}


@cache
def _build_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (CATEGORY_CLASSES.get(category, OTHER) for category in categories), np.uint8
    )
    for char_class, chars in LISTED_CLASSES.items():
        table[list(map(ord, chars))] = char_class
    return table


class Characters:
    """Code points (`codes`) and `classes` for a batch of texts, each plus a newline. Text i starts at `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        self.codes = np.frombuffer(
            "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        self.classes = _build_class_table().take(self.codes)
        self.bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)

    def are(self, class_mask: int) -> np.ndarray:
        """Return whether each character belongs to any class in `class_mask`."""
        return (self.classes & class_mask) != 0

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offsets of words delimited by ASCII whitespace."""
        edges = np.flatnonzero(np.diff(self.are(SPACE), prepend=True))
        return edges[::2].copy(), edges[1::2].copy()


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` per segment. `offsets` must run from 0 to `len(values)`. Empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_nonempty), np.int64)
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
