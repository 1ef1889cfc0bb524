"""Quality filtering: hard thresholds on document statistics, followed by line-level boilerplate detection.

A conditional random field (CRF) labels each line as content or boilerplate using its features and the labels of its
neighbours, so a heading inside prose is content while the same words inside a menu are not. A document is kept if a
large enough share of its characters is in content lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.llm.characters import (
    LETTER,
    MARK,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    Characters,
    segment_ids,
    segment_sums,
)
from leadflume.llm.crf import UNLABELLED, ChainModel, fit_chain_model
from leadflume.llm.sampling import bounded_sample
from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_batches,
    iter_text_slices,
    build_text_udf_columns,
    sanitize_text,
)

# Initial feature weights before training; positive values favour content. Every feature is in [0, 1].
RULE_WEIGHTS = {
    "constant": -1.5,
    "length": 5.0,
    "ends_sentence": 1.5,
    "symbols_per_word": -12.0,
    "capitals": -7.0,
    "non_letters": -6.0,
    "repeated_line": -7.0,
    "repeated_words": -2.0,
    "stutter": -9.0,
}
RULE_MODEL = ChainModel(
    np.array(list(RULE_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

# The `length` feature saturates at this many non-whitespace characters.
LONG_LINE_LENGTH = 80
# When no labels are provided, lines whose absolute rule score reaches this threshold are pseudo-labelled.
CONFIDENT_SCORE = 3.0
TRAINING_RUN_LINES = 32

ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class LineStats:
    """Per-line statistics for a batch of texts. The lines of text i start at index `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        starts, ends = characters.words
        line_offsets = np.concatenate(
            [[0], np.flatnonzero(characters.codes == ord("\n")) + 1]
        )
        line_word_offsets = np.searchsorted(starts, line_offsets)
        word_ids = _string_ids(
            characters.codes[~characters.are(SPACE)], lengths_to_offsets(ends - starts)
        )
        text_ids = segment_ids(np.searchsorted(starts, characters.bounds))
        line_ids = segment_ids(line_word_offsets)
        repeats_previous_word = (np.diff(word_ids, prepend=-1) == 0) & (
            np.diff(line_ids, prepend=-1) == 0
        )

        self.bounds = np.searchsorted(line_offsets, characters.bounds)
        self.words = np.diff(line_word_offsets)
        self.filled = self.words > 0
        self.word_chars = segment_sums(ends - starts, line_word_offsets)
        self.symbols = segment_sums(characters.are(SYMBOL), line_offsets)
        self.repeat_words = segment_sums(
            _repeated_window_mask(word_ids, text_ids), line_word_offsets
        )
        self.duplicate = self.filled & _duplicate_mask(
            _string_ids(characters.codes, line_offsets), segment_ids(self.bounds)
        )
        self._letters = segment_sums(characters.are(LETTER | MARK), line_offsets)
        self._capitals = segment_sums(characters.are(UPPER), line_offsets)
        self._echoes = segment_sums(repeats_previous_word, line_word_offsets)
        self._last_classes = characters.classes[
            ends[line_word_offsets[1:][self.filled] - 1] - 1
        ]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(values, self.bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per non-blank line, with columns in `RULE_WEIGHTS` order."""
        non_blank = self.filled
        words = self.words[non_blank]
        chars = self.word_chars[non_blank]
        letters = self._letters[non_blank]
        columns = {
            "constant": np.ones(len(words)),
            "length": np.minimum(chars / LONG_LINE_LENGTH, 1),
            "ends_sentence": self._last_classes == STOP,
            "symbols_per_word": np.minimum(2 * self.symbols[non_blank] / words, 1),
            "capitals": np.maximum(self._capitals[non_blank] - 1, 0)
            / np.maximum(letters, 1),
            "non_letters": np.maximum(chars - letters - 1, 0) / chars,
            "repeated_line": self.duplicate[non_blank],
            "repeated_words": self.repeat_words[non_blank] / words,
            "stutter": self._echoes[non_blank] / words,
        }
        return np.column_stack([columns[name] for name in RULE_WEIGHTS])


def fit_line_model(
    docs: DataFrame, label_col: str | None = None, sample_size: int = 2000
) -> ChainModel:
    """Train the line CRF on at most `sample_size` sequences of up to 32 lines, sampled from as many distinct documents.

    `label_col` names an array column with one value per line: true for content, false for boilerplate, and null or
    missing if unknown. If omitted, high-confidence predictions from the rule weights serve as pseudo-labels, from
    which the model learns this corpus's label transitions. Returns `RULE_MODEL` if there is no training data.
    """
    labels = F.col(label_col) if label_col else F.lit(None)
    examples = docs.select(
        sanitize_text().alias("text"), labels.cast("array<boolean>").alias("labels")
    )
    sample = bounded_sample(examples, sample_size)
    sequences = map_batches(
        sample, _extract_training_runs, "features binary, labels binary"
    )
    chains = [
        (
            np.frombuffer(feature_bytes).reshape(-1, len(RULE_WEIGHTS)),
            np.frombuffer(label_bytes, np.int8),
        )
        for feature_bytes, label_bytes in sequences.orderBy(
            F.xxhash64("features", "labels")
        ).take(sample_size)
    ]
    return fit_chain_model(chains, RULE_MODEL)


def assess_quality(
    docs: DataFrame,
    model: ChainModel = RULE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add statistics, line labels and the `kept` flag for each `text`, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. `word_chars` counts the code points in words,
    `n_symbols` the characters #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by a repeated word trigram. `base_failed` flags documents with too few words or
    too many repeated ones. `line_is_content` has one value per line (null for blank lines), and `content_share` is
    the fraction of `word_chars` in content lines. Ties resolve to labelling a line as content and keeping a document.

    Null and empty texts have zero counts and are not kept. Long texts are not truncated and need about 35 bytes of
    task memory per character. Duplicate rows get identical results, existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    return docs.withColumns(_build_assessment_columns(docs, model, thresholds))


def filter_by_quality(
    docs: DataFrame,
    model: ChainModel = RULE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that `assess_quality` marks as `kept`, unchanged."""
    return docs.where(_build_assessment_columns(docs, model, thresholds)["kept"])


def text_without_boilerplate() -> Column:
    """Return `text` with boilerplate lines removed. Requires the output of `assess_quality`."""
    labels = F.col("line_is_content")
    lines = F.zip_with(
        F.split(sanitize_text(), "\n"),
        labels,
        lambda line, label: F.when(~label.eqNullSafe(False), line),
    )
    return F.array_join(lines, "\n")


def _build_assessment_columns(
    docs: DataFrame, model: ChainModel, thresholds: QualityThresholds
) -> dict[str, Column]:
    return build_text_udf_columns(
        docs.sparkSession, partial(_assess_batch, model, thresholds), ASSESSMENT_SCHEMA
    )


def _assess_batch(
    model: ChainModel, thresholds: QualityThresholds, texts: pa.Array
) -> Columns:
    stats = LineStats(texts)
    is_content = np.zeros_like(stats.filled)
    is_content[stats.filled] = model.decode(
        stats.features(), lengths_to_offsets(stats.per_text(stats.filled))
    )
    n_words, n_chars, n_repeat_words = map(
        stats.per_text, (stats.words, stats.word_chars, stats.repeat_words)
    )
    content_share = stats.per_text(stats.word_chars * is_content) / np.maximum(
        n_chars, 1
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": stats.per_text(stats.symbols),
        "n_dup_lines": stats.per_text(stats.duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= thresholds.min_content_share),
        "content_share": content_share,
        "line_is_content": pa.ListArray.from_arrays(
            stats.bounds, pa.array(is_content, mask=~stats.filled)
        ),
    }


def _extract_training_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for batch_slice in iter_text_slices(batch["text"]):
            stats = LineStats(batch["text"][batch_slice])
            features = stats.features()
            labels = _resolve_training_labels(
                stats, features, batch["labels"][batch_slice].to_pylist()
            )
            offsets = lengths_to_offsets(stats.per_text(stats.filled))
            runs = [
                slice(run_start, min(run_start + TRAINING_RUN_LINES, end))
                for start, end in zip(offsets, offsets[1:])
                for run_start in range(start, end, TRAINING_RUN_LINES)
            ]
            yield {
                "features": [features[run].tobytes() for run in runs],
                "labels": [labels[run].tobytes() for run in runs],
            }


def _resolve_training_labels(
    stats: LineStats,
    features: np.ndarray,
    provided_labels: list[list[bool | None] | None],
) -> np.ndarray:
    scores = features @ RULE_MODEL.weights
    labels = np.full(len(stats.filled), UNLABELLED, np.int8)
    labels[stats.filled] = np.where(
        abs(scores) >= CONFIDENT_SCORE, scores > 0, UNLABELLED
    )
    for doc_labels, overrides in zip(
        np.split(labels, stats.bounds[1:-1]), provided_labels
    ):
        if overrides is not None:
            doc_labels[:] = UNLABELLED
            doc_labels[: len(overrides)] = [
                UNLABELLED if label is None else label
                for label in overrides[: len(doc_labels)]
            ]
    return labels[stats.filled]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _string_ids(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode segments of code points, so identical segments get the same id."""
    buffers = [
        None,
        pa.py_buffer(offsets * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    return _dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    )


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(first * (second.max(initial=0) + 1) + second))


def _duplicate_mask(ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(ids), bool)
    is_duplicate[np.unique(_pair_ids(text_ids, ids), return_index=True)[1]] = False
    return is_duplicate


def _repeated_window_mask(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    window_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    window_ids = text_ids[window_starts]
    for offset in range(3):
        window_ids = _pair_ids(window_ids, word_ids[window_starts + offset])
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        window_starts = window_starts[is_repeated]
        window_ids = window_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[window_starts[:, None] + np.arange(3)] = True
    return mask
