"""Detect and collapse periodic runs (consecutive repeats of a word sequence) of any period.

Short periods are found by comparing the text with itself at each lag. Longer periods are searched one scale at a time
using minimizers (Roberts et al., 2004), which keep only the minimum n-gram hash in each sliding window. Within a run,
windows one period apart are identical, so their minimizers are also equal and one period apart. Each such pair is a
seed that is extended in both directions by comparing the words directly.

Each scale hashes n-grams as long as its maximum period. Within a run these recur only at multiples of the period, so a
minimizer only needs to be paired with its next occurrence. The window is the widest that fits twice in the shortest run
at that scale, so no run is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    build_text_udf_columns,
    sanitize_text,
)
from leadflume.llm.tokens import raw_bytes

# Periods shorter than this are scanned directly.
INITIAL_SCALE = 16
# Odd 64-bit multipliers that mix two hashes into one.
HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

RUN_SCHEMA = (
    "struct<start: long, length: long, period: long, char_start: long, char_end: long>"
)

# (start word index, exclusive end word index, period)
PeriodicRun = tuple[int, int, int]


@dataclass(frozen=True)
class RunThresholds:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run must have at least three periods")

    def shortest(self, period: int) -> int:
        """Return the minimum run length, in words, for the given period."""
        return max(self.min_words, self.min_repeats * period)


def collapse_runs(
    docs: DataFrame, limits: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add the `runs` in each document's full `text` and a `collapsed` text with one period per run, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of words that meets
    `limits` for its smallest `period`. Each has a `start` and `length` in words and a span in code points, with
    zero-based offsets. Runs can overlap and are sorted by start, then period. A word is removed, along with the
    preceding whitespace, if it is inside any run and past that run's first period. All other text is unchanged.

    Null or empty text has no runs and collapses to an empty string. A task needs about 10 bytes of memory per byte of
    its longest text. Duplicate rows get identical results, existing columns with the same names are overwritten, and
    empty input produces empty output.
    """
    udf_columns = build_text_udf_columns(
        docs.sparkSession,
        partial(_collapse_batch, limits),
        f"runs array<{RUN_SCHEMA}>, changed_text string",
    )
    return docs.withColumns(
        {
            "runs": udf_columns["runs"],
            "collapsed": F.coalesce(udf_columns["changed_text"], sanitize_text()),
        }
    )


def summarize_runs(collapsed_df: DataFrame) -> DataFrame:
    """Summarize the output of `collapse_runs` for each document.

    Return `n_runs`, the most repetitive run, and SHA-256 digests of the runs and the remaining words. The most
    repetitive run has the highest length-to-period ratio, with ties going to the first one listed. Its columns are
    null if the document has no runs.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    normalized_text = F.trim(
        F.regexp_replace("collapsed", r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")
    )
    return collapsed_df.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def find_runs(
    words: np.ndarray, max_text_words: int, limits: RunThresholds
) -> list[PeriodicRun]:
    """Find all runs in an array of word IDs in which each text has at most `max_text_words` words."""
    max_period = max_text_words // limits.min_repeats
    lags = range(1, min(INITIAL_SCALE, max_period + 1))
    candidates = [
        run
        for lag in lags
        for run in _find_runs_at_lag(words, lag, limits.shortest(lag))
    ]
    for seeds in _seeds_by_scale(words, max_period, limits):
        extended = _extend_seeds(words, seeds)
        candidates += [
            (start, end, period)
            for start, end, period in extended
            if end - start >= limits.shortest(period)
        ]

    # Keep the smallest period per span. If a span this long has two periods, their GCD is a period and was also found.
    period_by_span = {
        (start, end): period for start, end, period in sorted(candidates, reverse=True)
    }
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def _find_runs_at_lag(
    words: np.ndarray, lag: int, min_length: int
) -> Iterator[PeriodicRun]:
    matches = np.flatnonzero(words[:-lag] == words[lag:])
    breaks = np.flatnonzero(np.diff(matches, prepend=-2, append=-2) != 1)
    starts = matches[breaks[: len(matches) and -1]]
    lengths = np.diff(breaks) + lag
    for i in np.flatnonzero(lengths >= min_length):
        yield int(starts[i]), int(starts[i] + lengths[i]), lag


def _seeds_by_scale(
    words: np.ndarray, max_period: int, limits: RunThresholds
) -> Iterator[list[tuple[int, int]]]:
    """Yield each scale's seeds: (distance, first position) of consecutive equal minimizers within its period range."""
    hashes = words.astype(np.uint64)
    ngram_size = 1
    scale_min = INITIAL_SCALE
    while scale_min <= max_period:
        scale_max = scale_min * 3 // 2
        for step in _doubling_steps(ngram_size, scale_max):
            hashes = hashes[:-step] * HASH_MULTIPLIERS[0] + hashes[step:]
            hashes ^= hashes >> 32
            hashes *= HASH_MULTIPLIERS[1]
        positions = _find_minimizers(
            hashes, window=(limits.min_repeats - 1) * scale_min - scale_max + 1
        )
        positions = positions[np.argsort(hashes[positions], kind="stable")]
        distances = np.diff(positions)
        is_seed = (
            (hashes[positions[:-1]] == hashes[positions[1:]])
            & (distances >= scale_min)
            & (distances <= scale_max)
        )
        yield sorted(zip(distances[is_seed].tolist(), positions[:-1][is_seed].tolist()))
        ngram_size, scale_min = scale_max, scale_max + 1


def _find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minimum hashes, taking the leftmost on ties.

    Each position is packed into the low bits of its hash.
    """
    position_bits = len(hashes).bit_length()
    minima = (hashes >> position_bits << position_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window):
        minima = np.minimum(minima[:-step], minima[step:])
    distinct = np.append(minima[:-1][minima[:-1] != minima[1:]], minima[-1:])
    return (distinct & (2**position_bits - 1)).astype(np.int64)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _extend_seeds(
    words: np.ndarray, seeds: list[tuple[int, int]]
) -> Iterator[PeriodicRun]:
    """Extend each seed to the maximal span with its period, skipping seeds already covered by the previous span."""
    covered_until = (0, 0)
    for period, position in seeds:
        if (period, position) >= covered_until:
            start = position - _common_prefix_length(
                words[:position][::-1], words[: position + period][::-1]
            )
            end = (
                position
                + period
                + _common_prefix_length(words[position:], words[position + period :])
            )
            covered_until = (period, end - period)
            yield start, end, period


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length, limit = 0, min(len(first), len(second))
    while length < limit:
        chunk = slice(length, min(2 * length + 256, limit))
        if len(mismatches := np.flatnonzero(first[chunk] != second[chunk])):
            return length + int(mismatches[0])
        length = chunk.stop
    return length


def _collapse_batch(limits: RunThresholds, texts: pa.Array) -> Columns:
    content, text_bounds = raw_bytes(texts)
    starts, ends, word_ids = _tokenize_words(content, text_bounds)
    word_bounds = np.searchsorted(starts, text_bounds)
    # Prefix each text with a unique sentinel ID so that runs cannot cross text boundaries.
    words = np.insert(word_ids, word_bounds[:-1], -1 - np.arange(len(texts)))
    sentinel_positions = word_bounds[:-1] + np.arange(len(texts))

    runs_by_text = {}
    for start, end, period in find_runs(words, int(np.diff(word_bounds).max()), limits):
        text_idx = int(np.searchsorted(sentinel_positions, start)) - 1
        text_start = int(sentinel_positions[text_idx]) + 1
        runs_by_text.setdefault(text_idx, []).append(
            (start - text_start, end - text_start, period)
        )

    runs = [[]] * len(texts)
    changed_texts = [None] * len(texts)
    for text_idx, text_runs in runs_by_text.items():
        word_slice = slice(word_bounds[text_idx], word_bounds[text_idx + 1])
        offset = text_bounds[text_idx]
        text_bytes = content[offset : text_bounds[text_idx + 1]]
        word_ends = ends[word_slice] - offset
        runs[text_idx] = _add_char_spans(
            text_bytes, starts[word_slice] - offset, word_ends, text_runs
        )
        changed_texts[text_idx] = _remove_repeats(text_bytes, word_ends, text_runs)
    return {"runs": runs, "changed_text": changed_texts}


def _tokenize_words(
    content: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start byte offset, exclusive end byte offset and dictionary-encoded ID."""
    in_word = IS_WORD_BYTE[content]
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(content[in_word]),
    ]
    word_array = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return starts, ends, word_array.dictionary_encode().indices.to_numpy()


def _add_char_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: list[PeriodicRun]
) -> list[tuple]:
    spans = np.array([(starts[start], ends[end - 1]) for start, end, _ in runs])
    spans -= np.searchsorted(np.flatnonzero(content & 0xC0 == 0x80), spans)
    return [
        (start, end - start, period, *span)
        for (start, end, period), span in zip(runs, spans.tolist())
    ]


def _remove_repeats(
    content: np.ndarray, ends: np.ndarray, runs: list[PeriodicRun]
) -> bytes:
    keep_mask = np.ones(len(content), bool)
    for start, end, period in runs:
        keep_mask[ends[start + period - 1] : ends[end - 1]] = False
    return content[keep_mask].tobytes()
