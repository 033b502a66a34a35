"""Detect licence notices and SPDX tags in documents in a single pass, without a shuffle.

All phrases share one Aho-Corasick automaton, so the scan cost does not grow with the number of phrases.
Matching operates on words: runs of digits, letters and non-ASCII characters, with A-Z lowercased.
Punctuation, line breaks and comment markers inside a notice are therefore ignored.
"""

from collections.abc import Callable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fareground.llm.batches import bytes_udf, word_offsets
from fareground.llm.licence_terms import (
    UNKNOWN_RESTRICTION_SCORE,
    evaluate,
    restriction_score,
    to_postfix,
)
from fareground.llm.rows import doc_id, text_or_empty

# Common notice phrases mapped to their licence labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = {
    **BASE_PHRASES,
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, labels array<string>, score double,"
    "notices array<struct<word: long, phrase: string, labels: array<string>, restriction: double>>"
)


def _normalize_words(text: bytes) -> str:
    """Return the text's words separated and surrounded by single spaces, decoded as one character per byte."""
    data = np.frombuffer(b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = data != 0x20
    return " " + data[1:][in_word[1:] | in_word[:-1]].tobytes().decode("latin-1")


class LicenceScanner:
    """Scans one text at a time for licence notices."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES):
        self._phrases = phrases
        self._automaton = ahocorasick.Automaton()
        for phrase in (*phrases, SPDX_TAG):
            normalized = _normalize_words(phrase.encode())
            self._automaton.add_word(normalized, (phrase, normalized.count(" ") - 1))
        self._automaton.make_automaton()

    def _places(self, text: bytes) -> Iterator[tuple[int, int, str]]:
        normalized = _normalize_words(text)
        prev_end = 0
        n_words = 0
        for end, (phrase, length) in self._automaton.iter(normalized):
            prev_end, n_words = end, n_words + normalized.count(" ", prev_end, end)
            yield n_words - length, n_words, phrase

    def _terms(self, phrase: str, tag_text: bytes) -> tuple[float, set[str]]:
        if phrase != SPDX_TAG:
            return restriction_score(self._phrases[phrase]), {self._phrases[phrase]}
        line = (
            tag_text.partition(b"\n")[0]
            .lower()
            .decode("latin-1")
            .removeprefix(SPDX_TAG.split()[-1])
        )
        postfix = to_postfix(line.lstrip(":=\"' \t"))
        return (
            evaluate(postfix)
            if postfix
            else (UNKNOWN_RESTRICTION_SCORE, {MALFORMED_TAG})
        )

    def scan(self, text: bytes) -> dict:
        """Scan one text and return its values for the ``scan_licences`` result columns."""
        offsets = word_offsets(text.translate(_NORMALIZATION_TABLE))
        matches = sorted(self._places(text), key=lambda match: (match[0], -match[1]))
        tag_ends = iter(
            [
                *[offsets[first] for first, _, phrase in matches if phrase == SPDX_TAG][
                    1:
                ],
                len(text),
            ]
        )
        notices, score, covered_end = [], 0.0, 0
        for first, stop, phrase in matches:
            start, end = offsets[stop - 1], offsets[stop]
            tag_text = text[start : next(tag_ends)] if phrase == SPDX_TAG else b""
            restriction, labels = self._terms(phrase, tag_text)
            notices.append(
                {
                    "word": first,
                    "phrase": phrase,
                    "labels": sorted(labels),
                    "restriction": restriction,
                }
            )
            if phrase == SPDX_TAG or start >= covered_end:
                score = max(score, restriction)
            if phrase == SPDX_TAG:
                tag_line = tag_text.partition(b"\n")[0].lower()
                end = start + max(
                    tag_line.find(label.encode()) + len(label) for label in labels
                )
            covered_end = max(covered_end, end)
        labels = sorted({label for notice in notices for label in notice["labels"]})
        return {
            "n_words": len(offsets) - 1,
            "labels": labels,
            "score": score,
            "notices": notices,
        }


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``labels``, ``score`` and all ``notices`` for each row.

    Each notice holds its zero-based starting ``word``, ``phrase``, ``labels`` and ``restriction``. An SPDX
    tag's labels are the identifiers in its expression, or ``MALFORMED_TAG``. The score is the maximum
    restriction, or 0 if there are no notices. A phrase nested in a longer phrase or in an expression is
    reported but excluded from the score, so the Lesser General Public License is not scored as the GPL.
    """

    def init_scanner() -> Callable[[pa.Array], pa.Array]:
        scanner = LicenceScanner(phrases)
        return lambda texts: pa.array(
            [scanner.scan(text) for text in texts.to_pylist()], result_type
        )

    result_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))
    return docs.select(
        doc_id(), bytes_udf(init_scanner, _SCAN_SCHEMA)(text_or_empty()).alias("scan")
    ).select("doc_id", "scan.*")
