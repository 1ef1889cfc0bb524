"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams in its sample. All filters use the same hash functions and are
interleaved, so each slot holds one bit per language. The AND of an n-gram's slots is then a bitmask of the languages
that contain it. Counting each bit over a text's masks gives the hits per language, which are then corrected for each
filter's false positive rate.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.llm.characters import LETTER, MARK, Characters, segment_ids, segment_sums
from leadflume.llm.sampling import bounded_sample
from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_batches,
    map_groups,
    iter_text_slices,
    build_text_udf_columns,
    sanitize_text,
)
from leadflume.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
COUNTING_BATCH_BYTES = 1024 * 1024
NGRAMS_AT_ONCE = 2**20

# This many slots per n-gram gives a false positive rate of about 1 in 70.
SLOTS_PER_NGRAM = 16
MIN_SLOT_BITS = 16

# One in five sampled texts is held out and scored with filters built from the rest. A language accepts a text if its
# unknown n-gram rate is at most 1.5 times the 98th percentile of the held-out rates, plus 0.05.
HOLD_OUT_EVERY = 5
USUAL_SHARE = 0.98
UNKNOWN_FACTOR = 1.5
UNKNOWN_MARGIN = 0.05
# If the held-out texts are too few or too varied for calibration, a fallback threshold still rejects other scripts.
MIN_HELD_OUT, LENIENT_SCORE = 4, 0.3

# Odd 64-bit multipliers: one for the rolling n-gram hash, and one per Bloom filter hash function.
ROLLING_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLOT_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most common first. Each row of `masks` packs the slots of eight languages.

    A text is rejected if it scores below the `min_scores` threshold of its best-matching language.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    min_scores: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's best language, its corrected n-gram hit rate, and whether that meets the threshold."""
        characters = _lowercase_and_pad(texts)
        has_letter = segment_sums(characters.are(LETTER), characters.bounds) > 0
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "accepted": has_letter,
            }
        hits, ngram_counts = self._hits(characters)
        fp_rates = self.false_positive_rates
        hit_rates = np.clip(
            (hits / np.maximum(ngram_counts, 1) - fp_rates)
            / np.maximum(1 - fp_rates, 1e-9),
            0,
            1,
        )
        best_indices = hit_rates.argmax(axis=1)
        scores = hit_rates.max(axis=1) * has_letter
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[
                np.where(has_letter, best_indices, -1)
            ],
            "score": scores,
            "accepted": has_letter & (scores >= self.min_scores[best_indices]),
        }

    def _hits(self, characters: Characters) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hits per language and its total n-gram count."""
        n_texts = len(characters.bounds) - 1
        popcounts = np.zeros((len(self.masks), n_texts, 8))
        ngram_counts = np.zeros(n_texts)
        for text_ids, hashes in _hash_ngrams(characters):
            slots = _bloom_indices(hashes, self.masks.shape[1])
            bin_offsets = text_ids * 256
            for counts, masks in zip(popcounts, self.masks):
                hit_masks = reduce(np.bitwise_and, map(masks.take, slots))
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=n_texts * 256
                ).reshape(n_texts, 256)
                counts += mask_counts @ BITS_OF_BYTE
            ngram_counts += mask_counts.sum(axis=1)
        return np.hstack(popcounts)[:, : len(self.languages)], ngram_counts[:, None]


def fit_language_filters(
    labelled_df: DataFrame, texts_per_language: int = 2000, slot_bits: int | None = None
) -> LanguageFilters:
    """Fit filters on `text` and `lang`, sampling up to `texts_per_language` distinct, untruncated texts per language.

    Rows with a null `lang` are ignored; if none remain, the model has no languages. The number of languages is
    unlimited, and every sampled n-gram is inserted. The model uses 2 ** `slot_bits` bits per language, sized by default
    for the language with the most n-grams. Each language's score threshold is calibrated on held-out texts.
    """
    clean_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    languages = tuple(
        lang
        for lang, _ in clean_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .collect()
    )
    if not languages:
        return _merge_filters({})

    is_held_out = F.pmod(F.hash("text"), F.lit(HOLD_OUT_EVERY)) == 0
    sample_df = materialize(
        bounded_sample(clean_df, texts_per_language, "lang").withColumn(
            "held_out", is_held_out
        )
    )
    batch_ngrams_df = map_batches(
        sample_df, _extract_distinct_ngrams, "lang string, ngram long, held_out boolean"
    )
    ngrams_df = materialize(
        batch_ngrams_df.groupBy("lang", "ngram").agg(
            F.bool_and("held_out").alias("held_out")
        )
    )
    if slot_bits is None:
        (max_ngrams,) = ngrams_df.groupBy("lang").count().agg(F.max("count")).first()
        slot_bits = max(
            (SLOTS_PER_NGRAM * (max_ngrams or 0)).bit_length(), MIN_SLOT_BITS
        )

    filters_df = map_groups(
        ngrams_df,
        "lang",
        partial(_build_bloom_filters, 2**slot_bits),
        "lang string, full binary, trial binary",
    )
    full_filters, trial_filters = (
        dict.fromkeys(languages, bytes(2**slot_bits // 8)) for _ in range(2)
    )
    for row in filters_df.collect():
        full_filters[row.lang], trial_filters[row.lang] = row.full, row.trial
    return replace(
        _merge_filters(full_filters),
        min_scores=_calibrate_min_scores(
            sample_df.where("held_out"), _merge_filters(trial_filters)
        ),
    )


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), using only the `text` column and without a shuffle.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    Long texts are not truncated and need about 25 bytes of task memory per character. Ties go to the language with more
    training rows, then to the first by name. Duplicate rows get identical results, existing output columns are
    overwritten, and empty input produces empty output.
    """
    return docs_df.withColumns(
        build_text_udf_columns(
            docs_df.sparkSession, filters.predict, "lang_pred string, score double"
        )
    )


def filter_by_language(
    docs_df: DataFrame,
    filters: LanguageFilters,
    min_score: float | None = None,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of the model's languages, optionally restricted to `wanted`.

    A text must score at least `min_score`, which defaults to its language's calibrated threshold. If the model has no
    languages, no threshold applies and every text containing a letter is accepted.
    """
    if min_score is not None:
        filters = replace(
            filters, min_scores=np.full(len(filters.languages), min_score)
        )
    predictions = build_text_udf_columns(
        docs_df.sparkSession, filters.predict, "lang_pred string, accepted boolean"
    )
    return docs_df.where(
        predictions["accepted"]
        if wanted is None
        else predictions["accepted"] & predictions["lang_pred"].isin(*wanted)
    )


def _merge_filters(packed_filters: dict[str, bytes]) -> LanguageFilters:
    n_slots = 8 * max(map(len, packed_filters.values()), default=0)
    masks = np.zeros((-(-len(packed_filters) // 8), n_slots), np.uint8)
    fp_rates = np.zeros(len(packed_filters))
    for lang_index, filter_bytes in enumerate(packed_filters.values()):
        bits = np.unpackbits(np.frombuffer(filter_bytes, np.uint8))
        masks[lang_index // 8] |= bits << (7 - lang_index % 8)
        fp_rates[lang_index] = bits.mean() ** len(SLOT_MULTIPLIERS)
    return LanguageFilters(
        tuple(packed_filters),
        masks,
        fp_rates,
        np.full(len(packed_filters), LENIENT_SCORE),
    )


def _calibrate_min_scores(held_out: DataFrame, trial: LanguageFilters) -> np.ndarray:
    # Use `when` instead of a row filter, which would score every text twice and start a second Python worker per task.
    unknown_rate = F.when(F.col("lang_pred") == F.col("lang"), 1 - F.col("score"))
    unknown_quantile = F.when(
        F.count(unknown_rate) >= MIN_HELD_OUT, F.percentile(unknown_rate, USUAL_SHARE)
    )
    thresholds_df = (
        identify_languages(held_out, trial)
        .groupBy("lang")
        .agg(1 - UNKNOWN_FACTOR * unknown_quantile - UNKNOWN_MARGIN)
    )
    thresholds = dict(thresholds_df.collect())
    return np.array(
        [max(thresholds.get(lang) or 0, LENIENT_SCORE) for lang in trial.languages]
    )


def _extract_distinct_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for lang, is_held_out in product(batch["lang"].unique(), (False, True)):
            texts = batch["text"].filter(
                pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["held_out"], is_held_out),
                )
            )
            for text_slice in iter_text_slices(texts, COUNTING_BATCH_BYTES):
                for _, hashes in _hash_ngrams(_lowercase_and_pad(texts[text_slice])):
                    ngrams = pa.array(hashes.view(np.int64)).unique()
                    yield {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": ngrams,
                        "held_out": [is_held_out] * len(ngrams),
                    }


def _build_bloom_filters(n_slots: int, ngrams: pa.Table) -> Columns:
    """Build one language's full filter, and a calibration (`trial`) filter without n-grams unique to held-out texts."""
    full_bits, trial_bits = np.zeros((2, n_slots), bool)
    for slots in _bloom_indices(ngrams["ngram"].to_numpy().view(np.uint64), n_slots):
        full_bits[slots] = trial_bits[slots[~ngrams["held_out"].to_numpy()]] = True
    packed_filters = {
        "full": [np.packbits(full_bits).tobytes()],
        "trial": [np.packbits(trial_bits).tobytes()],
    }
    return {"lang": [ngrams["lang"][0].as_py()], **packed_filters}


def _lowercase_and_pad(texts: pa.Array) -> Characters:
    return Characters(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "))


def _hash_ngrams(characters: Characters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text ids, hashes) for batches of equal-length n-grams. Runs of non-word characters collapse to one space."""
    in_word = characters.are(LETTER | MARK)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[characters.bounds[:-1]] = True
    offsets = lengths_to_offsets(segment_sums(keep_mask, characters.bounds))
    all_codes = np.where(in_word, characters.codes, ord(" "))[keep_mask]
    for start in range(0, len(all_codes), NGRAMS_AT_ONCE):
        hashes = codes = all_codes[
            start : start + NGRAMS_AT_ONCE + MAX_NGRAM_LENGTH
        ].astype(np.uint64)
        text_ids = segment_ids(np.clip(offsets, start, start + len(codes)))
        for last_index in range(1, MAX_NGRAM_LENGTH):
            hashes = hashes[:-1] * ROLLING_MULTIPLIER + codes[last_index:]
            is_counted = text_ids[:-last_index] == text_ids[last_index:]
            is_counted[NGRAMS_AT_ONCE:] = False
            yield text_ids[last_index:][is_counted], hashes[is_counted]


def _bloom_indices(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = np.uint64(65 - n_slots.bit_length())
    return [
        ((hashes * multiplier) >> shift).view(np.int64)
        for multiplier in SLOT_MULTIPLIERS
    ]
