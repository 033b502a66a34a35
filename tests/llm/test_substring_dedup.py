"""Test substring deduplication against a brute-force count of all word n-grams."""

import hashlib
import random
from collections import Counter

import pytest

from fareground.llm import jobs, jobs_sql
from fareground.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    WORD,
    make_documents,
    apply_random_edits,
    random_text,
    read_texts,
)
from tests.support import assert_same_rows, executed_plan, query, session_settings


def reference_substring_dedup(rows, window):
    docs = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    counts = Counter(
        " ".join(words[i : i + window])
        for _, words in docs
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in docs:
        starts = (
            i
            for i in range(len(words) - window + 1)
            if counts[" ".join(words[i : i + window])] > 1
        )
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_substring_dedup_matches_brute_force(spark, corpus_dir):
    expected = reference_substring_dedup(read_texts(corpus_dir), 35)
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(jobs.repeated_passages(spark, corpus_dir).collect(), digests)
    assert_same_rows(query(corpus_dir, jobs_sql.SUBSTRING_DEDUP_WORDS)[0], digests)


@pytest.mark.parametrize(
    ("window", "shard_words"), [(1, 10**5), (9, 10**5), (9, 400), (35, 400)]
)
def test_removes_overlapping_repeats_with_and_without_skew(spark, window, shard_words):
    rng = random.Random(window)
    template = random_text(rng, 150)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(40)]
    texts += [
        apply_random_edits(rng, template, 3)[rng.randrange(200) :] for _ in range(40)
    ] + [random_text(rng, 50), "ho " * 36, None]
    rows = [*enumerate(texts), (41, texts[41])]
    actual = remove_repeated_substrings(
        make_documents(spark, rows), window, shard_words
    ).collect()
    normalized = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(WORD.findall(row.text)))
        for row in actual
    ]
    assert_same_rows(normalized, reference_substring_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "Head\n\nsame  old words\ttail \n"),
        (2, "same old\nwords"),
        (3, " Same old words "),
    ]
    actual = sorted(
        remove_repeated_substrings(make_documents(spark, rows), window=3)
        .select("doc_id", "text", "spans")
        .collect()
    )
    assert actual == [
        (1, "Head\n\ntail \n", [(1, 4)]),
        (2, "", [(0, 3)]),
        (3, " Same old words ", []),
    ]


def test_text_column_is_scanned_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(jobs.repeated_passages(spark, sample_dir))
    assert (
        sum("FileScan" in line and "text:string" in line for line in plan.splitlines())
        == 1
    )
