"""Test SimHash clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fareground.frames import create_local_df
from fareground.llm import golay, jobs, simhash
from tests.llm.corpora import (
    WORD,
    make_edge_case_texts,
    make_documents,
    id_order,
    check_and_collect_documents,
    random_text,
    read_texts,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = WORD.findall((text or "").encode().lower().decode())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def reference_groups(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_word_has_one_or_six_fuzzy_keys():
    word_indices, keys = golay.fuzzy_keys(np.arange(1 << 11))
    assert dict(zip(*np.unique(np.bincount(word_indices), return_counts=True))) == {
        1: 1 + 23 + 253,
        6: 1771,
    }
    assert 0 <= keys.min() and keys.max() < 4096


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    def get_bucket_keys(fingerprint):
        initial_state = to_signed_int64([fingerprint]), np.zeros(1, np.int64)
        return {
            (table, key)
            for table in tables
            for key in golay.extend_keys(*initial_state, table)[1].tolist()
        }

    rng = random.Random(distance)
    tables = golay.covering_tables(distance)
    for fingerprint in (rng.getrandbits(64) for _ in range(400)):
        assert get_bucket_keys(fingerprint) & get_bucket_keys(
            flip_random_bits(rng, fingerprint, distance)
        )


def test_multi_block_text_matches_reference_fingerprint():
    text = random_text(random.Random(2), 200_000)
    assert int.from_bytes(
        simhash.compute_simhash(text.encode()), "little"
    ) == reference_fingerprint(text)


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in read_texts(corpus_dir)
    ]
    groups = reference_groups([fingerprint for _, fingerprint in rows], 4)
    assert max(map(len, groups.values())) > 1
    expected = []
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in groups[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(member_ids, key=id_order),
                len(member_ids),
            )
        )
    actual = jobs.near_duplicates(spark, corpus_dir).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert [row.doc_id == row.component_id for row in actual if row.kept] == [
        True
    ] * len(set(map(min, groups.values())))


@pytest.mark.parametrize("n_bits", [12, 22, 28, 40])
def test_large_dense_and_sparse_buckets_preserve_components(n_bits):
    fingerprints = np.unique(
        np.random.default_rng(n_bits).integers(1 << n_bits, size=900)
    ).tolist()
    buckets = [
        fingerprints[::2],
        fingerprints[1::2],
        fingerprints[5:39],
        fingerprints[50:83],
    ]
    pairs = (pair for bucket in buckets for pair in itertools.combinations(bucket, 2))
    edges = simhash.find_spanning_edges(
        np.concatenate(buckets), np.repeat(range(4), list(map(len, buckets))), 4
    )
    expected = find_components(
        fingerprints, (pair for pair in pairs if (pair[0] ^ pair[1]).bit_count() <= 4)
    )
    assert find_components(fingerprints, zip(*edges)) == expected


def test_tiling_skewed_buckets_preserves_components(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = itertools.accumulate(
        range(60),
        lambda acc, _: flip_random_bits(rng, acc, rng.choice([4, 4, 5])),
        initial=0,
    )
    fingerprints = to_signed_int64(
        {
            *(flip_random_bits(rng, centre, rng.randint(3, 4)) for _ in range(300)),
            *chain,
        }
    ).tolist()
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    assert find_components(
        fingerprints, simhash.find_near_duplicate_edges(df, 4, block_size=40).collect()
    ) == reference_groups(fingerprints, 4)
    tile_counts_df = (
        simhash._assign_tiles(df, golay.covering_tables(4), 40)
        .groupBy("bucket", "tile")
        .count()
    )
    assert tile_counts_df.agg(F.max("count")).first()[0] <= 3 * 40


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_texts()
    groups = reference_groups([reference_fingerprint(text) for _, text in rows], 4)
    deduplicated = check_and_collect_documents(
        simhash.drop_near_duplicates(make_documents(spark, rows))
    )
    assert sorted(
        min(groups[reference_fingerprint(text)]) for _, text in deduplicated
    ) == sorted(set(map(min, groups.values())))
