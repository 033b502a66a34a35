"""Tests that fitted sampling rates meet the domain targets, including for mixed-domain documents."""

import json
import random
from collections import Counter

import numpy as np
import pytest

from fareground.frames import create_local_df
from fareground.llm import corpus, jobs
from fareground.llm.domains import DomainClassifier
from fareground.llm.mixing import fit_mixture, target_shares
from tests.llm.corpora import make_documents, check_and_collect_documents, read_rows

VOCABULARIES = {
    "code": ["def", "return", "the"],
    "law": ["court", "shall", "the"],
    "news": ["said", "today", "the"],
}


def mixed_text(rng, weights, n_words=12):
    return " ".join(
        rng.choice(VOCABULARIES[domain])
        for domain in rng.choices(list(VOCABULARIES), weights, k=n_words)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(11)
    weights = {"code": [4, 1, 1], "law": [1, 4, 1], "news": [1, 1, 4]}
    rows = [
        (mixed_text(rng, weights[domain]), domain)
        for domain in weights
        for _ in range(60)
    ]
    return DomainClassifier.fit(
        create_local_df(spark, [*rows, ("def", None)], "text string, domain string")
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = [
        mixed_text(
            rng, rng.choice([[3, 1, 1], [3, 2, 0], [3, 0, 2], [1, 3, 1], [1, 1, 3]])
        )
        for _ in range(1500)
    ]
    return [
        *enumerate(texts),
        *[(7, texts[7])] * 20,
        (None, texts[0]),
        (-1, None),
        (-2, ""),
    ]


def test_posteriors_are_soft_and_default_to_priors(spark, classifier):
    texts = [
        (1, "def return " * 9),
        (1, "def return " * 9),
        (2, "court said"),
        (3, None),
        (4, "unheard of"),
    ]
    texts.append((5, " " * 70_000 + "shall\n" * 30_000))
    actual = {
        row.doc_id: row
        for row in classifier.posteriors(make_documents(spark, texts)).collect()
    }
    assert [(actual[n].n_rows, actual[n].n_tokens) for n in (1, 2, 3, 5)] == [
        (2, 18),
        (1, 2),
        (1, 0),
        (1, 30_000),
    ]
    assert actual[1].posterior[0] > 0.99
    assert actual[2].posterior == pytest.approx([1 / 9, 4 / 9, 4 / 9], abs=0.1)
    assert actual[3].posterior == actual[4].posterior == pytest.approx([1 / 3] * 3)


def test_expected_and_sampled_token_counts_meet_targets(spark, classifier, rows):
    docs = make_documents(spark, rows)
    mixture = fit_mixture(
        docs,
        classifier,
        {"code": 1, "law": 1, "news": 3},
        max_rate=3,
        total_tokens=15_000,
    )
    draws = mixture.draw().collect()
    assert all(0 <= row.rate <= 3 and abs(row.copies - row.rate) < 1 for row in draws)
    domain_tokens = np.array(
        [row.n_rows * row.n_tokens * np.array(row.posterior) for row in draws]
    )
    assert [row.rate for row in draws] @ domain_tokens == pytest.approx(
        [3000, 3000, 9000], abs=15
    )
    assert [row.copies for row in draws] @ domain_tokens == pytest.approx(
        [3000, 3000, 9000], abs=400
    )
    sampled_counts = Counter(
        doc_id for doc_id, _ in check_and_collect_documents(mixture.sample(docs))
    )
    assert sampled_counts == Counter(
        {row.doc_id: row.copies * row.n_rows for row in draws}
    )


def test_infeasible_targets_clamp_rates_and_log_warning(
    spark, classifier, rows, caplog
):
    mixture = fit_mixture(
        make_documents(spark, rows),
        classifier,
        {"code": 1, "law": 1},
        max_rate=2,
        total_tokens=10**6,
    )
    assert mixture.expected == pytest.approx(
        {domain: 2 * tokens for domain, tokens in mixture.available.items()}
    )
    assert "cannot meet" in caplog.text


def test_unlisted_domains_keep_their_share_and_missing_domains_get_zero():
    shares = target_shares(
        {"a": 10, "b": 70, "c": 20, "d": 0}, {"a": 1, "b": 3, "d": 5, "e": 5}
    )
    assert shares == pytest.approx({"a": 0.2, "b": 0.6, "c": 0.2, "d": 0})


def test_domain_mix_classifies_sample_data_and_meets_target_weights(spark, sample_dir):
    actual = jobs.domain_mix(spark, sample_dir).collect()
    total_tokens = sum(row.n_tokens for row in actual)
    languages = read_rows(sample_dir, "documents", "doc_id", "lang")
    for domain, weight in corpus.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * json.loads(row.posteriors)[domain]
            for row in actual
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=1e-3)
    predicted = {
        (row.doc_id, row.domain) for row in actual if row.domain != corpus.LOW_QUALITY
    }
    assert len(actual) == len(languages) and len(
        predicted & set(languages)
    ) > 0.95 * len(predicted) > 0.8 * len(actual)
