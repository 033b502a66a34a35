"""Test the kernel against a reference implementation and the model on held-out data. Sentences are synthetic."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fareground.frames import create_local_df
from fareground.llm import corpus, jobs, toxicity
from fareground.llm.sentence_svm import SentenceSvm
from fareground.llm.string_kernel import DECAY, DEGREE, LandmarkKernel
from tests.llm.corpora import (
    make_edge_case_texts,
    make_documents,
    check_and_collect_documents,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows

INSULTS = ["nitwit", "blockhead", "numskull"]


def labelled_sentences(n=600):
    rng = random.Random(9)
    labels = [i % 4 == 0 for i in range(n)]
    return [
        (
            f"{random_text(rng, 4)} {rng.choice(INSULTS) * is_toxic} {random_text(rng, 4)}.",
            int(is_toxic),
        )
        for is_toxic in labels
    ]


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*labelled_sentences())
    return SentenceSvm.fit([text.encode() for text in texts], labels, n_landmarks=64)


def reference_kernel(left, right):
    def vectorize(word):
        weights = Counter()
        for i, j, k in itertools.combinations(range(len(word)), 3):
            if j - i <= 3 and k - j <= 3:
                weights[word[i], word[j], word[k]] += DECAY ** (k - i - 2)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    left, right = vectorize(f" {left} "), vectorize(f" {right} ")
    return sum(left[key] * right[key] for key in left.keys() & right.keys()) ** DEGREE


def test_kernel_matches_reference():
    words = ["a", "nitwit", "nixtwit", "aaaaaa", "témoin", "twin", "語語x"]
    (matrix,) = LandmarkKernel(words[1:]).blocks(words)
    assert matrix == pytest.approx(
        np.array([[reference_kernel(a, b) for b in words[1:]] for a in words]), abs=1e-6
    )


@pytest.mark.parametrize(
    "insult",
    [
        "NITWIT!",
        "nixtwit",
        "blockkhead",
        "numsqkull",
        "block*head",
        "n.i.t.w.i.t",
        "n u m s k u l l",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    toxic_score, benign_score = model.scorer()(
        [f"kalo miren {insult} tusa".encode(), b"kalo miren window tusa"]
    )
    assert benign_score < 0.5 < toxic_score


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model, tmp_path):
    toxicity.save_model(spark, model, str(tmp_path / "model"))
    assert toxicity.load_model(spark, str(tmp_path / "model")) == model
    long_toxic_text = (
        f"{random_text(random.Random(10), 200_000)}. You numskull, you nitwit"
    )
    filtered_df = toxicity.drop_toxic(
        make_documents(
            spark, [*make_edge_case_texts(), (7, long_toxic_text), (None, "nitwit")]
        ),
        model,
    )
    assert_same_rows(check_and_collect_documents(filtered_df), make_edge_case_texts())


def test_held_out_f1_score_meets_threshold(spark, sample_dir):
    labels, scores = dict(
        read_rows(sample_dir, "labels", "doc_id", "toxic")
    ), jobs.toxicity_scores(spark, sample_dir)
    scores = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_model(name, relabel):
        rows = list(enumerate(labelled_sentences(100)))
        labels = [
            (
                doc_id,
                1,
                label if zlib.crc32(str(doc_id).encode()) % 5 else relabel(label),
            )
            for doc_id, (_, label) in rows
        ]
        texts = [(doc_id, text) for doc_id, (text, _) in rows]
        return corpus.train_toxicity_model(
            spark, write_corpus(tmp_path / name, documents=texts, labels=labels)
        )

    assert train_model("true", lambda label: label) == train_model(
        "flipped", lambda label: 1 - label
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [
        *labelled_sentences(),
        *[("copy", 1)] * 500,
        ("x" * 5000, 0),
        ("unlabelled", None),
        (None, 0),
    ]
    sample = toxicity.sample_training_data(
        create_local_df(spark, rows, "text string, toxic int"), 200, 4000
    )
    assert len(set(sample)) == len(sample)
    assert all(
        3900 < sum(len(text) for text, label in sample if label == target) <= 4000
        for target in (0, 1)
    )


@pytest.mark.parametrize("rows", [[], [(b"fine", 0)], [(b"", 1), (b"fine", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_words(rows):
    degenerate_model = SentenceSvm.fit(
        [text for text, _ in rows], [label for _, label in rows]
    )
    assert (degenerate_model.scorer()([b"", b"nitwit"]) < 0.5).all()
