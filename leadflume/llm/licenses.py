"""Detect license notices and SPDX tags in text and score how much they restrict reuse.

Text is normalized to a word sequence so that matching ignores case, punctuation, comment markers and line breaks.
An Aho-Corasick automaton then finds all phrases in a single pass. The expression after an `SPDX-License-Identifier:`
tag is parsed from the original text.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadflume.llm.license_expressions import (
    RESERVED,
    MalformedExpression,
    LicenseTerms,
    evaluate_postfix,
    restriction_of,
    to_postfix,
)
from leadflume.llm.tasks import Columns, build_text_udf_columns

SPDX_TAG = "spdx license identifier"
SPDX_TAG_SEPARATOR = re.compile(rb"[\"']?[ \t]*:[ \t\"']*")
UNPARSEABLE_TERMS = LicenseTerms(frozenset({"unreadable-expression"}), RESERVED)

# Common phrases that name or grant a license, mapped to its label.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "apache license 2": "apache-2",
    "apache license version 2": "apache-2",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl-1",
    "mozilla public license": "mpl",
    "mozilla public license v 2": "mpl-2",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu gpl": "gpl",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "cc by license": "cc-by",
    "cc by licence": "cc-by",
    **{f"cc by {version}": "cc-by" for version in ("1 0", "2 0", "2 5", "3 0", "4 0")},
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivative": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "alle rechte vorbehalten": "all-rights-reserved",
    "tous droits réservés": "all-rights-reserved",
    "todos los derechos reservados": "all-rights-reserved",
}

NOTICE_SCHEMA = "struct<phrase: string, word: long, start: long, end: long, labels: array<string>, restriction: double>"
SCAN_SCHEMA = f"n_words long, licenses array<string>, restriction double, notices array<{NOTICE_SCHEMA}>"

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan each document's full `text` and add license columns, without a shuffle.

    `n_words` counts words, defined as runs of ASCII letters, digits and non-ASCII characters. `notices` lists every
    phrase or tag match in order, including overlapping ones. Each has its `phrase`, first `word` index, `start` and
    `end` code point offsets (all zero-based), `labels` and `restriction`.

    `licenses` holds the sorted, distinct labels of the notices that are not nested in a longer one. All of those
    notices apply, so `restriction` is their maximum: from 0.1 for public domain to 1 for all rights reserved, unknown
    licenses and unparseable expressions. It is 0 when there are no notices, including for null or empty text.

    Long texts are not truncated, so a task needs about 25 bytes of memory per character. Duplicate rows get identical
    results, existing columns with the same names are overwritten, and empty input produces empty output.
    """
    return docs.withColumns(
        build_text_udf_columns(
            docs.sparkSession, partial(_scan_batch, tuple(phrases.items())), SCAN_SCHEMA
        )
    )


@cache
def _build_automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (*phrases, (SPDX_TAG, None)):
        words = phrase.encode().translate(NORMALIZATION_TABLE).split()
        automaton.add_word(_join_and_pad(words), (phrase, len(words), label))
    automaton.make_automaton()
    return automaton


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_batch(phrases: tuple[tuple[str, str], ...], texts: pa.Array) -> Columns:
    automaton = _build_automaton(phrases)
    columns = {"n_words": [], "licenses": [], "restriction": [], "notices": []}
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.translate(NORMALIZATION_TABLE).split()
        matches = list(_find_phrase_matches(automaton, _join_and_pad(words)))
        notices = sorted(
            _extract_notices(text, matches),
            key=lambda notice: (notice["start"], -notice["end"]),
        )
        top_level_notices = list(_drop_nested_notices(notices))
        columns["n_words"].append(len(words))
        columns["licenses"].append(
            sorted(
                {label for notice in top_level_notices for label in notice["labels"]}
            )
        )
        columns["restriction"].append(
            max((notice["restriction"] for notice in top_level_notices), default=0.0)
        )
        columns["notices"].append(notices)
    return columns


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[str, str | None, int, int]]:
    """Yield (phrase, label, first word index, last word index) for each match."""
    prev_end, n_words = 0, 0
    for match_end, (phrase, length, label) in automaton.iter(padded_text):
        n_words += padded_text.count(" ", prev_end, match_end)
        prev_end = match_end
        yield phrase, label, n_words - length, n_words - 1


def _extract_notices(
    text: bytes, matches: list[tuple[str, str | None, int, int]]
) -> Iterator[dict]:
    if not matches:
        return
    in_word = np.frombuffer(text.translate(NORMALIZATION_TABLE), np.uint8) != ord(" ")
    word_spans = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    for phrase, label, first_word, last_word in matches:
        start, end = int(word_spans[first_word, 0]), int(word_spans[last_word, 1])
        if label is not None:
            terms = LicenseTerms(frozenset({label}), restriction_of(label))
        elif separator := SPDX_TAG_SEPARATOR.match(text, end):
            terms, end = _parse_expression(text, separator.end())
        else:
            continue
        start, end = (
            offset - int(np.searchsorted(continuation_bytes, offset))
            for offset in (start, end)
        )
        location = {"phrase": phrase, "word": first_word, "start": start, "end": end}
        yield {
            **location,
            "labels": sorted(terms.labels),
            "restriction": terms.restriction,
        }


def _parse_expression(text: bytes, start: int) -> tuple[LicenseTerms, int]:
    try:
        postfix, end = to_postfix(text, start)
        return evaluate_postfix(postfix), end
    except MalformedExpression:
        return UNPARSEABLE_TERMS, start


def _drop_nested_notices(notices: list[dict]) -> Iterator[dict]:
    max_end = 0
    for notice in notices:
        if notice["end"] > max_end:
            max_end = notice["end"]
            yield notice
