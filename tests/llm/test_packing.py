"""Tests that packing includes every token exactly once and respects all three limits. Instruction data is synthetic."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareground.frames import create_local_df
from fareground.llm import corpus, jobs
from fareground.llm.packing import (
    Limits,
    split_examples,
    encode_examples,
    assemble_sequences,
    pack_vectors,
    assign_sequences,
)
from fareground.llm.tokenization import ids_to_bytes, tokenizer_file
from tests.llm.corpora import random_text, read_texts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(corpus.PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_preserves_all_tokens_with_low_padding(spark, corpus_dir, encode):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        ids = [*encode(text), 0]
        for start in range(0, len(ids), 1024):
            segment = ids[start : start + 1024]
            expected.append(
                (
                    doc_id,
                    start,
                    len(segment),
                    zlib.crc32(ids_to_bytes(*segment)),
                    len(ids),
                )
            )
    segments = jobs.packed_sequences(spark, corpus_dir).collect()
    assert_same_rows([segment[:5] for segment in segments], expected)

    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_instruction_packing_respects_limits_and_preserves_loss_mask(spark, encode):
    rng = random.Random(5)
    limits = Limits(tokens=64, segments=4, loss_tokens=24)
    rows = [
        (
            n,
            random_text(rng, rng.choice([0, 2, 6, 50])),
            random_text(rng, rng.choice([0, 1, 4, 30])),
        )
        for n in range(150)
    ]
    rows += [(150, None, None), (151, " a" * 128, "exact")]
    examples = create_local_df(spark, rows, "doc_id long, question string, text string")
    encoded = encode_examples(
        examples, tokenizer_file(corpus.PACKING_TOKENIZER), 0, prompt="question"
    )
    sequences = assemble_sequences(
        assign_sequences(split_examples(encoded, limits), limits, pool_size=100),
        limits,
        7,
    ).collect()

    segments_by_doc = defaultdict(dict)
    for _, packed, segments in sequences:
        ids, n_tokens = np.frombuffer(packed, "<u4").tolist(), sum(
            segment.length for segment in segments
        )
        assert ids[n_tokens:] == [7] * (64 - n_tokens) and len(ids) == 64
        assert (
            len(segments) <= 4
            and sum(segment.loss_tokens for segment in segments) <= 24
        )
        for offset, doc_id, start, length, loss_tokens in segments:
            segments_by_doc[doc_id][start] = [
                (ids[offset + i], i >= length - loss_tokens) for i in range(length)
            ]
    for doc_id, question, answer in rows:
        prompt_ids, response_ids = encode(question), [*encode(answer), 0]
        actual = list(
            itertools.chain.from_iterable(
                segment for _, segment in sorted(segments_by_doc[doc_id].items())
            )
        )
        assert actual == [(token_id, False) for token_id in prompt_ids] + [
            (token_id, True) for token_id in response_ids
        ]
        assert (
            len(segments_by_doc[doc_id]) == 1
            or len(actual) > 64
            or len(response_ids) > 24
        )


def test_dot_product_heuristic_packs_complementary_items_together():
    demands = np.array([[6, 1, 1], [6, 1, 1], [4, 1, 4], [4, 1, 4], [4, 1, 1]])
    bins, offsets = pack_vectors(demands, np.array([10, 3, 5]))
    assert bins.tolist() == [0, 1, 0, 1, 2] and offsets.tolist() == [4, 4, 0, 0, 0]


def test_rejects_non_positive_limits_and_oversized_items():
    with pytest.raises(ValueError, match="positive"):
        Limits(8, 0, 8)
    with pytest.raises(ValueError, match="larger"):
        pack_vectors(np.array([[9, 1, 1]]), np.array([8, 1, 8]))
