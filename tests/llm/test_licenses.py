"""Test license notices against SQL and naive search, and expressions against Python's parser. All data is synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflume.llm import queries
from leadflume.llm.license_expressions import (
    MalformedExpression,
    evaluate_postfix,
    restriction_of,
    to_postfix,
)
from leadflume.llm.licenses import NOTICE_PHRASES, scan_licenses
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples

LEVELS = {"Unlicense": 0.1, "MIT": 0.2, "LGPL": 0.4, "AGPL": 0.6, "Unheard": 1.0}
EXPRESSIONS = st.recursive(
    st.sampled_from(list(LEVELS)),
    lambda inner: st.tuples(inner, st.sampled_from([" and ", " or "]), inner).map(
        "".join
    )
    | inner.map("({})".format),
)
NOTICES = {
    "Released UNDER THE\n * MIT-License.": ("mit", 0.2),
    "Licensed under the Apache License, Version 2.0": ("apache-2", 0.2),
    "apache license version 20": ("apache", 0.2),
    "CC BY-NC 4.0, cc_by_nc": ("cc-by-nc", 0.8),
    "CC BY-NC-SA": ("cc-by-nc,cc-by-nc-sa", 0.8),
    "écc by nc, under the mit licensee, CC BY NC": ("", 0.0),
    "GNU General Public License, version 3. All rights reserved": (
        "all-rights-reserved,gpl-3",
        1.0,
    ),
    "/* SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT */": ("cc-by-nc,mit", 0.2),
    "# SPDX-License-Identifier: (MIT OR\nZlib)": ("unreadable-expression", 1.0),
    "Creative Commons Attribution-NoDerivs 3.0": ("cc-by-nd", 0.8),
    "I was put on cc by my manager": ("", 0.0),
    "Photo: CC BY 4.0": ("cc-by", 0.2),
    "SPDX-License-Identifier: MIT and is free": ("mit", 0.2),
    "SPDX-License-Identifier: MIT and (GPL-3.0 or LicenseRef-Own)": (
        "gpl-3,licenseref-own,mit",
        0.6,
    ),
    "about the SPDX license identifier tag": ("", 0.0),
    generate_prose(1, 60_000) + " under the mit license": ("mit", 0.2),
}


def evaluate_expression(expression):
    return evaluate_postfix(to_postfix(expression.encode())[0])


@settings(deadline=None, derandomize=True)
@given(EXPRESSIONS)
def test_restriction_is_minimum_level_satisfying_expression(expression):
    def is_satisfied(limit):
        return eval(
            expression, {name: level <= limit for name, level in LEVELS.items()}
        )

    spdx_expression = expression.replace(" and ", " AND ").replace(" or ", " OR ")
    assert evaluate_expression(spdx_expression).restriction == min(
        filter(is_satisfied, LEVELS.values())
    )


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("GPL-2.0-or-later", {"gpl-2"}, 0.6),
        ("GPL-2.0+ WITH Classpath-exception-2.0 AND MIT", {"gpl-2", "mit"}, 0.4),
        ("GPL-3.0-only WITH Unheard-exception", {"gpl-3"}, 0.6),
        ("Apache-2.0 WITH LLVM-exception. See the file", {"apache-2"}, 0.2),
        ("LGPL-2.1) and more", {"lgpl-2.1"}, 0.4),
        ("(" * 5000 + "MIT" + ")" * 5000, {"mit"}, 0.2),
    ],
    ids=range(6),
)
def test_parses_versions_exceptions_and_expression_boundaries(
    expression, labels, restriction
):
    assert (
        evaluate_expression(expression).labels,
        evaluate_expression(expression).restriction,
    ) == (labels, restriction)


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "(MIT", "()", "(MIT OR ISC) WITH x", "a WITH b WITH c"],
)
def test_malformed_expressions_are_rejected(expression):
    with pytest.raises(MalformedExpression):
        evaluate_expression(expression)


def test_notice_offsets_index_into_original_text(spark):
    text = "Ünï 😀 // SPDX-License-Identifier: MIT OR ISC */ Tous droits\nréservés."
    notices = scan_licenses(make_documents_df(spark, [(1, text)])).first().notices
    assert [text[notice.start : notice.end] for notice in notices] == [
        "SPDX-License-Identifier: MIT OR ISC",
        "Tous droits\nréservés",
    ]


def test_reports_labels_and_positions_for_edge_case_notices(spark, tmp_path):
    rows = [
        (doc_id, text, None) for doc_id, text in [*enumerate(NOTICES), *EDGE_CASE_ROWS]
    ]
    corpus_dir = write_corpus(tmp_path, rows, extra=CONFLICTING_COLUMNS)
    report = collect_tuples(queries.license_report(spark, corpus_dir))
    assert_same_rows(
        [row[:6] for row in report],
        run_reference_sql(corpus_dir, "base_license_places"),
    )
    assert [row[6:] for row in report] == [
        *NOTICES.values(),
        *[("", 0.0)] * len(EDGE_CASE_ROWS),
    ]


@pytest.mark.parametrize("corpus", ["no_corpus", "sample"])
def test_positions_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    report = queries.license_report(spark, corpus_dir).drop("labels", "score")
    assert_same_rows(report, run_reference_sql(corpus_dir, "base_license_places"))


def reference_report(text):
    words = re.findall(
        "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    spans = [
        (start, start + len(phrase.split()), phrase)
        for start in range(len(words))
        for phrase in NOTICE_PHRASES
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    outermost = [
        span
        for span in spans
        if not any(
            other != span and other[0] <= span[0] and span[1] <= other[1]
            for other in spans
        )
    ]
    labels = {NOTICE_PHRASES[phrase] for *_, phrase in outermost}
    starts = [start for start, _, phrase in spans if phrase in queries.BASE_PHRASES]
    base_labels = {
        NOTICE_PHRASES[phrase] for *_, phrase in spans if phrase in queries.BASE_PHRASES
    }
    stats = (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
    )
    score = max(map(restriction_of, labels), default=0.0)
    return (
        *stats,
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | labels)),
        score,
    )


def test_report_matches_brute_force_phrase_search(spark, tmp_path):
    rng, texts = random.Random(1), []
    for _ in range(300):
        phrases = rng.choices(
            [*NOTICE_PHRASES, *queries.BASE_PHRASES * 9, "é", "x1"], k=rng.randrange(5)
        )
        words = [word for word in " ".join(phrases).split() if rng.random() < 0.9]
        texts.append(
            "".join(
                rng.choice([word, word.title()]) + rng.choice([*"  -_\n", ", "])
                for word in words
            )
        )
    report = queries.license_report(
        spark, write_corpus(tmp_path, [(*row, None) for row in enumerate(texts)])
    )
    assert_same_rows(
        report, [(doc_id, *reference_report(text)) for doc_id, text in enumerate(texts)]
    )
