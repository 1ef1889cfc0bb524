"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Card, bank account, social security and phone numbers, IP addresses and dates are validated and replaced with another
valid value in the same format. Email addresses and credentials keep their pattern of letters and digits.

A pseudonym depends only on the key and the value, not on its separators or document. Equal values therefore stay
linkable across a corpus and distinct values stay distinct, with no lookup table to shuffle or secure.

Names and street addresses are not detected because they have no format to validate. Multiline values such as key files
are not detected either, nor are dates with a two-digit year or written as eight bare digits, which are
indistinguishable from other numbers.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.llm.feistel import Cipher
from leadflume.llm.pii_formats import PII_FORMATS, normalize_separators
from leadflume.llm.tasks import Columns, build_text_udf_columns, sanitize_text
from leadflume.sources.shipping import ship_library

PII_KINDS = frozenset(pii_format.kind for pii_format in PII_FORMATS)
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Any line that matches a PII format also matches this pattern.
PII_PREFILTER_PATTERN = re.compile(r"""[0-9@=_"]|:\s*'|AKIA|AIza|xox""")

Replacement = tuple[int, int, str, str]


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize the given `kinds` of PII in each document's full `text`, without a shuffle.

    Add `pii_spans` with the `kind`, `start` and `end` of each pseudonym, using zero-based code point offsets into the
    new text. Text without PII is unchanged, null text stays null, and neither has any spans. Numbers that fail
    validation are unchanged. There is no length limit on texts, credentials or addresses. Duplicate rows get identical
    results, an existing `pii_spans` column is overwritten, and empty input produces empty output.

    Anyone with the `key` can reverse the pseudonyms, so keep it as secret as the data. There is no default key.
    """
    return docs.withColumns(_build_pseudonym_columns(docs.sparkSession, key, kinds))


def pseudonymized_text(
    spark: SparkSession, key: bytes, kinds: Collection[str] = PII_KINDS
) -> Column:
    """Return only the `text` column of `pseudonymize`, for callers that do not need the spans."""
    return _build_pseudonym_columns(spark, key, kinds)["text"]


def derive_key_from_texts(docs: DataFrame) -> bytes:
    """Derive a key from an order-independent digest of all original texts, for pseudonyms not meant to be reversed.

    Computing the key requires every original PII value, so it is as hard to guess as all of them together. Reruns
    produce the same pseudonyms, but a different corpus, or a change to a single text, produces unrelated ones.
    """
    digests_df = docs.select(F.sha2(sanitize_text(), 256).alias("digest"))
    digest_parts = (
        F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28,0)")
        for start in (1, 17, 33, 49)
    )
    return sha256(
        " ".join(map(str, digests_df.agg(*map(F.sum, digest_parts)).first())).encode()
    ).digest()


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using `text` and `pii_spans`, then drop `pii_spans`.

    Dates are restored to the same day, but their formatting may differ. Leading zeros and month abbreviations are lost
    if the pseudonym could not represent them, and "Sept" is restored as "Sep".
    """
    ship_library(docs.sparkSession)
    cipher = Cipher(key, step=-1)

    @F.arrow_udf("string")
    def restore_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        restored = (
            depseudonymize_text(text.as_py(), text_spans.as_py(), cipher)
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(restored, pa.string())

    return docs.withColumn(
        "text", restore_texts(F.make_valid_utf8("text"), "pii_spans")
    ).drop("pii_spans")


def pseudonymize_text(
    text: str, cipher: Cipher, kinds: Collection[str] = PII_KINDS
) -> tuple[str, list[dict]]:
    """Pseudonymize a single string and return the new text and the spans of its pseudonyms."""
    replacements, line_start = [], 0
    for line in text.split("\n"):
        if PII_PREFILTER_PATTERN.search(line):
            line_replacements = sorted(_find_replacements(line, cipher, kinds))
            replacements += [
                (line_start + start, line_start + end, *rest)
                for start, end, *rest in line_replacements
            ]
        line_start += len(line) + 1
    return _apply_replacements(text, replacements)


def depseudonymize_text(
    text: str | None, spans: list[dict] | None, cipher: Cipher
) -> str | None:
    """Restore the original values at `spans` in a single string. `cipher` should be the inverse cipher (`step=-1`)."""
    if not text or not spans:
        return text
    permute_by_kind = {
        pii_format.kind: pii_format.permute for pii_format in PII_FORMATS
    }
    replacements = []
    for kind, start, end in (
        (span["kind"], span["start"], span["end"]) for span in spans
    ):
        replacements.append(
            (start, end, kind, permute_by_kind[kind](text[start:end], cipher))
        )
    return _apply_replacements(text, replacements)[0]


def _build_pseudonym_columns(
    spark: SparkSession, key: bytes, kinds: Collection[str]
) -> dict[str, Column]:
    if not key or not PII_KINDS.issuperset(kinds):
        raise ValueError(
            f"pass a key that is not empty, and kinds out of {sorted(PII_KINDS)}"
        )
    pseudonymize_batch = partial(_pseudonymize_batch, Cipher(key), frozenset(kinds))
    udf_columns = build_text_udf_columns(
        spark, pseudonymize_batch, f"changed_text string, spans {SPANS_SCHEMA}"
    )
    return {
        "text": F.coalesce(udf_columns["changed_text"], "text"),
        "pii_spans": udf_columns["spans"],
    }


def _pseudonymize_batch(
    cipher: Cipher, kinds: Collection[str], texts: pa.Array
) -> Columns:
    changed_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    for text_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN.pattern)
    ).to_pylist():
        text, text_spans = pseudonymize_text(texts[text_idx].as_py(), cipher, kinds)
        if text_spans:
            changed_texts[text_idx], spans[text_idx] = text, text_spans
    return {"changed_text": changed_texts, "spans": spans}


def _find_replacements(
    line: str, cipher: Cipher, kinds: Collection[str]
) -> Iterator[Replacement]:
    """Yield non-overlapping PII replacements for a line.

    A Unicode dash or space may be part of a value or separate two values, so the line is searched both with and
    without separator normalization.
    """
    replaced_mask = bytearray(len(line) + 1)
    for pii_format, line_variant in product(
        PII_FORMATS, dict.fromkeys([line, normalize_separators(line)])
    ):
        position = 0
        while pii_format.kind in kinds and (
            match := pii_format.pattern.search(line_variant, position)
        ):
            start = match.start("value")
            candidate = match["value"]
            # A valid value may start inside an invalid candidate, but not inside a value that was already replaced.
            position = (
                replaced_mask.find(0, start)
                if replaced_mask[start]
                else match.start() + 1
            )
            for length in pii_format.lengths(candidate):
                is_disjoint = replaced_mask.find(1, start, start + length) < 0
                if is_disjoint and (
                    pseudonym := pii_format.permute(
                        line[start : start + length], cipher
                    )
                ):
                    position = start + length
                    replaced_mask[start:position] = b"\1" * length
                    yield start, position, pii_format.kind, pseudonym
                    break


def _apply_replacements(
    text: str, replacements: Iterable[Replacement]
) -> tuple[str, list[dict]]:
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, value in replacements:
        parts += [text[prev_end:start], value]
        spans.append(
            {"kind": kind, "start": start + shift, "end": start + shift + len(value)}
        )
        prev_end = end
        shift = shift + len(value) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans
