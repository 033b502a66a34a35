"""Tests for exact deduplication against a reference implementation that groups by full text."""

import hashlib
import random
from collections import defaultdict

from fareground.llm import exact_dedup, jobs, jobs_sql
from fareground.llm.rows import keyed_texts
from tests.llm.corpora import (
    WORD,
    make_edge_case_texts,
    make_documents,
    id_order,
    check_and_collect_documents,
    read_texts,
)
from tests.support import assert_same_rows, query


def remove_whitespace(text):
    return "".join(WORD.findall(text or ""))


def reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups[remove_whitespace(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_duplicate_groups_match_full_text_comparison(spark, corpus_dir):
    actual = jobs.exact_duplicates(spark, corpus_dir).collect()
    assert_same_rows(actual, reference_groups(read_texts(corpus_dir)))
    assert_same_rows(actual, query(corpus_dir, jobs_sql.EXACT_DUPLICATE_GROUPS)[0])


def test_fingerprint_is_independent_of_chunk_size(spark):
    texts = keyed_texts(
        make_documents(
            spark, [row for row in make_edge_case_texts() if len(row[1] or "") < 10_000]
        )
    )
    chunked, unchunked = (
        exact_dedup.with_fingerprint(texts, chunk_size).collect()
        for chunk_size in (7, 20_000)
    )
    assert_same_rows(chunked, unchunked)


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices("ab ", k=rng.randrange(12))))
        for doc_id in range(400)
    ]
    actual_df = exact_dedup.find_duplicate_groups(
        make_documents(spark, rows), chunk_bytes=3, modulus=5
    ).drop("text_hash")
    assert_same_rows(actual_df.collect(), [row[:4] for row in reference_groups(rows)])


def test_drop_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_texts()
    deduplicated = check_and_collect_documents(
        exact_dedup.drop_duplicates(make_documents(spark, rows))
    )
    digests = [
        (doc_id, hashlib.sha256(remove_whitespace(text).encode()).hexdigest())
        for doc_id, text in deduplicated
    ]
    assert_same_rows(
        digests, [(row[0], row[4]) for row in reference_groups(rows) if row[3]]
    )
