"""Tests for licence notice detection against a naive search, and for SPDX expression parsing and scoring."""

import re

import pytest

from fareground.llm import jobs
from fareground.llm.licence_scan import BASE_PHRASES, LicenceScanner, scan_licences
from fareground.llm.licence_terms import to_postfix
from tests.llm.corpora import make_documents, read_texts, write_corpus
from tests.support import assert_same_rows

NOTICES = [
    "CC-BY cc by cc_by; cc bye, acc by",
    "(c) ALL rights\n * reserved. The GNU Lesser General Public License",
    "cc by écc by general public licenses cc cc by",
    "all rights reserved " * 5000,
]


def reference_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = {
        i: label
        for phrase, label in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_notices_match_naive_search(spark, corpus_dir, tmp_path):
    rows = [*read_texts(corpus_dir), *enumerate(NOTICES, 5000)]
    actual = jobs.licence_notices(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:6] for row in actual], [reference_scan(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)


@pytest.mark.parametrize(
    ("line", "postfix"),
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c */", "a b or c and"),
        ("a and b and c.", "a b and c and"),
        ("((gpl-2.0+)) see the file copying", "gpl-2.0+"),
        *((line, None) for line in ["", "a or", "(a or b", "and a", "()", "(a b)"]),
    ],
)
def test_converts_expressions_to_postfix(line, postfix):
    assert to_postfix(line) == (postfix and postfix.split())


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("// SPDX-License-Identifier: MIT OR GPL-3.0-only", "gpl-3.0-only mit", 0.1),
        (
            "SPDX-License-Identifier: (MIT OR ISC) AND CC-BY-NC-4.0",
            "cc-by cc-by-nc cc-by-nc-4.0 isc mit",
            0.9,
        ),
        (
            "SPDX-License-Identifier: MIT OR CC-BY-SA-4.0",
            "cc-by cc-by-sa cc-by-sa-4.0 mit",
            0.1,
        ),
        (
            "SPDX-License-Identifier: GPL-2.0+ WITH Font-exception-2.0",
            "font-exception-2.0 gpl-2.0+",
            0.45,
        ),
        ("SPDX-License-Identifier: MIT. All rights reserved", "mit reserved", 1.0),
        (
            "SPDX-License-Identifier: ISC SPDX-License-Identifier: LicenseRef-Own",
            "isc licenseref-own",
            0.8,
        ),
        ("SPDX-License-Identifier:\nMIT", "malformed-tag", 0.8),
        ("the GNU Lesser General Public License", "gpl lgpl", 0.4),
        ("a permit licensed by nobody", "", 0.0),
    ],
)
def test_labels_and_scores(text, labels, score):
    result = LicenceScanner().scan(text.encode())
    assert result["labels"] == labels.split() and result["score"] == pytest.approx(
        score
    )


def test_scan_ignores_colliding_input_columns(spark):
    (row,) = scan_licences(
        make_documents(spark, [(1, "Under the MIT License")])
    ).collect()
    assert row == (1, 4, ["mit"], 0.1, [(2, "mit license", ["mit"], 0.1)])
