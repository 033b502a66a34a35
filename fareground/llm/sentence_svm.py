"""Sentence-level support vector machine (SVM) with a subsequence kernel and Nystroem approximation.

The kernel between two sentences is the sum of ``string_kernel`` over all pairs of their distinct words. It
is approximated in the span of a set of landmark words (Williams and Seeger, 2001), where the SVM is linear.
A sentence's margin is then a sum over its words, so each distinct word is compared with the landmarks only
once.

A labelled text may contain one or more sentences. All sentences in a text labelled 0 are negative, and at
least one in a text labelled 1 is positive. The positive sentences are identified by multiple-instance
learning, which alternates between selecting them and refitting the model (Andrews et al., 2002).
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np

from fareground.llm.batches import run_starts, split_text_blocks
from fareground.llm.string_kernel import LandmarkKernel

N_LANDMARKS = 512

# Sentences and words that exceed these limits are split into chunks.
_SENTENCE_WORDS = 24
_WORD_BYTES = 256
_SENTENCE_END = b"."
_DELIMITER_TABLE = bytes.maketrans(b"!?\r\t\v\f,;/", b"..\n      ")
_PUNCTUATION = string.punctuation.encode()
_SPELT_OUT = re.compile(rb" [a-z] [a-z] [a-z](?: [a-z])+(?![^ ])")
_MAX_CACHED_WORDS = 300_000

_PRIOR_COUNT = 3
_STEM_LENGTHS = range(3, 9)

_COST = 1.0
_TRAINING_ROUNDS = 2
# Each round skips this fraction of the lowest-scoring positive texts, since they may be mislabelled.
_LABEL_NOISE_FRACTION = 0.08
_SENTENCES_PER_ROUND = 3000
# Augmented copies per toxic sentence, each with a random letter inserted into every suspect word.
_N_OBFUSCATIONS = 6


class _Vocabulary(dict):
    """Mapping from words to IDs, assigned in order of first appearance. ID 0 is the end-of-sentence token."""

    def __init__(self):
        super().__init__({_SENTENCE_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = word_id = len(self)
        return word_id

    def words(self, start_id: int = 0) -> list[str]:
        reversed_words = islice(reversed(self), len(self) - start_id)
        return [word.decode(errors="replace") for word in reversed_words][::-1]


def _tokenize(text: bytes) -> list[bytes]:
    """Split text into lowercase words without punctuation, with ``_SENTENCE_END`` after each sentence.

    Spelt-out words such as "w o r d" are merged into one token.
    """
    lines = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_DELIMITER_TABLE)
        .replace(b". ", b"\n")
    )
    normalized = b" %b ." % lines.translate(None, _PUNCTUATION).replace(b"\n", b" . ")
    tokens = _SPELT_OUT.sub(
        lambda match: b" " + match[0].replace(b" ", b""), normalized
    ).split()
    if max(map(len, tokens)) <= _WORD_BYTES:
        return tokens
    return [
        token[start : start + _WORD_BYTES]
        for token in tokens
        for start in range(0, len(token), _WORD_BYTES)
    ]


class _Sentences:
    """Tokenized texts stored as sorted, distinct (``sentence``, ``word``) ID pairs.

    ``text`` maps each sentence to the index of its source text.
    """

    def __init__(self, texts: Sequence[bytes], vocab: _Vocabulary):
        chunks = [np.empty(0, np.int64)]
        lengths = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            for block in split_text_blocks(text):
                chunks.append(
                    np.fromiter(map(vocab.__getitem__, _tokenize(block)), np.int64)
                )
                lengths[i] += len(chunks[-1])
        self.n_texts = len(texts)
        self.tokens = np.concatenate(chunks)
        self.n_tokens = lengths
        positions = np.flatnonzero(self.tokens)
        starts = run_starts(positions - np.arange(len(positions)))
        offsets = np.arange(len(positions)) - np.repeat(
            starts, np.diff(starts, append=len(positions))
        )
        is_sentence_start = offsets % _SENTENCE_WORDS == 0
        self.text = np.searchsorted(
            np.cumsum(lengths), positions[is_sentence_start], "right"
        )
        pairs = np.sort(np.cumsum(is_sentence_start) - 1 << 32 | self.tokens[positions])
        pairs = pairs[run_starts(pairs)]
        self.sentence = pairs >> 32
        self.word = pairs & 0xFFFFFFFF

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def distinct(self, labels: np.ndarray) -> np.ndarray:
        """Return sentence IDs, deduplicated by label and word set."""
        signatures = self.sums(np.random.default_rng(0).random(self.word.max() + 1))
        return np.unique(np.where(labels, signatures, -signatures), return_index=True)[
            1
        ]

    def best_of_each_text(
        self, sentence_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        sorted_ids = sentence_ids[
            np.lexsort((-scores[sentence_ids], self.text[sentence_ids]))
        ]
        return sorted_ids[run_starts(self.text[sorted_ids])]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: an intercept, the maximum margin and a length-normalised score."""
        max_margins = np.full(self.n_texts, -1.0)
        np.maximum.at(max_margins, self.text, margins.clip(max=2.0))
        total_scores = np.bincount(self.text, (margins + 0.5).clip(0, 4), self.n_texts)
        mean_scores = total_scores / np.bincount(
            self.text, minlength=self.n_texts
        ).clip(1)
        return np.column_stack(
            [np.ones(self.n_texts), max_margins, np.sqrt(mean_scores)]
        )

    def kernel_rows(
        self, ids: np.ndarray, get_word: Callable[[int], str], kernel: LandmarkKernel
    ) -> np.ndarray:
        """Return the kernel matrix between the given sentences and the landmarks. ``ids`` must be sorted."""
        pairs = np.flatnonzero(np.isin(self.sentence, ids))
        word_ids, inverse = np.unique(self.word[pairs], return_inverse=True)
        rows = chain.from_iterable(
            kernel.blocks([get_word(word_id) for word_id in word_ids])
        )
        matrix = np.fromiter(
            rows, (np.float32, (len(kernel.landmarks),)), len(word_ids)
        )
        return np.array(
            [
                matrix[idx].sum(axis=0)
                for idx in np.split(inverse, run_starts(self.sentence[pairs])[1:])
            ]
        )


def _word_log_ratios(
    sentences: _Sentences, labels: np.ndarray, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's smoothed log ratio of observed to expected positive counts, and its negative count.

    Counts are over distinct contexts (previous and next token), so duplicates and boilerplate count once.
    Counts are also pooled by stem, so rare word forms benefit from related ones.
    """
    tokens = sentences.tokens
    is_positive = np.repeat(labels, sentences.n_tokens)
    contexts = (
        tokens << 32
        | (np.roll(tokens, 1) * 0x9E3779B1 + np.roll(tokens, -1)) & 0xFFFFFFFF
    )
    by_label = (np.sort(contexts[mask]) for mask in (is_positive, ~is_positive))
    pos_counts, neg_counts = (
        np.bincount(keys[run_starts(keys)] >> 32, minlength=len(words))
        for keys in by_label
    )
    pos_rate = pos_counts.sum() / (pos_counts.sum() + neg_counts.sum())

    def log_ratio(groups: np.ndarray) -> np.ndarray:
        observed = np.bincount(groups, pos_counts)
        expected = np.bincount(groups, pos_counts + neg_counts) * pos_rate
        return np.log((observed + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))[groups]

    ratios = log_ratio(np.arange(len(words)))
    stems = (
        [word[:length] + "-" * (len(word) > length) for word in words]
        for length in _STEM_LENGTHS
    )
    pooled = np.max(
        [
            ratios,
            *(
                log_ratio(np.fromiter(map(_Vocabulary().__getitem__, s), int))
                for s in stems
            ),
        ],
        axis=0,
    )
    return np.where(ratios > 0, pooled, ratios), neg_counts


def _choose_landmarks(
    words: list[str], log_ratios: np.ndarray, neg_counts: np.ndarray, n: int
) -> list[str]:
    """Select the words with the highest log ratios, plus frequent benign words similar to them as hard negatives."""
    positives = 1 + np.argsort(-log_ratios[1:], kind="stable")[: max(1, n * 5 // 8)]
    others = np.setdiff1d(np.flatnonzero(neg_counts[1:] > 1) + 1, positives)
    kernel = LandmarkKernel([words[i] for i in positives])
    similarity = kernel.weighted_sums(
        [words[i] for i in others], log_ratios[positives].astype(np.float32) ** 2
    )
    hard_negatives = others[
        np.argsort(-similarity * np.log1p(neg_counts[others]), kind="stable")[
            : n - len(positives)
        ]
    ]
    return [words[i] for i in (*positives, *hard_negatives)]


def _minimize_newton(
    features: np.ndarray, loss: Callable[[np.ndarray], tuple], ridge: np.ndarray
) -> np.ndarray:
    """Minimise a convex ``loss`` plus a ridge penalty using Newton's method.

    ``loss`` maps model outputs to the total loss and its first and second derivatives for each output.
    """

    def objective(weights: np.ndarray) -> float:
        return loss(features @ weights)[0] + ridge @ weights**2 / 2

    weights = np.zeros(features.shape[1], features.dtype)
    while True:
        _, first_derivs, second_derivs = loss(features @ weights)
        hessian = np.diag(ridge)
        for rows in np.array_split(np.flatnonzero(second_derivs > 0), 8):
            scaled = features[rows] * np.sqrt(
                second_derivs[rows, None], dtype=features.dtype
            )
            hessian += scaled.T @ scaled
        gradient = features.T @ first_derivs.astype(features.dtype) + ridge * weights
        step = np.linalg.solve(hessian, gradient).astype(features.dtype)
        best = min(
            (weights - step / 2**halvings for halvings in range(8)), key=objective
        )
        if not objective(best) < objective(weights) * (1 - 1e-3):
            return min(weights, best, key=objective)
        weights = best


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias."""
    signs = np.where(labels, 1.0, -1.0)

    def squared_hinge_loss(margins: np.ndarray) -> tuple:
        slack = (1 - signs * margins).clip(0)
        return _COST * slack @ slack / 2, -_COST * signs * slack, _COST * (slack > 0)

    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    *weights, bias = _minimize_newton(
        design_matrix, squared_hinge_loss, np.append(np.ones(features.shape[1]), 1e-2)
    )
    return np.array(weights), float(bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def log_loss(logits: np.ndarray) -> tuple:
        probs = _sigmoid(logits)
        return (
            (np.logaddexp(0, logits) - labels * logits).sum(),
            probs - labels,
            probs * (1 - probs),
        )

    return _minimize_newton(features, log_loss, np.array([1e-3, 0.1, 0.1]))


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    position = rng.integers(1, max(2, len(word)))
    return word[:position] + string.ascii_lowercase[rng.integers(26)] + word[position:]


@dataclass(frozen=True)
class SentenceSvm:
    """Trained model: landmark weights and a bias for sentence margins, and calibration coefficients for text scores."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    calibration: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[int],
        n_landmarks: int = N_LANDMARKS,
    ) -> "SentenceSvm":
        """Train on UTF-8 texts. If either class has no words, the model always predicts the smoothed positive rate."""
        vocab = _Vocabulary()
        labels = np.array(labels, bool)
        rng = np.random.default_rng(0)
        sentences = _Sentences(texts, vocab)
        words = vocab.words()
        in_positive_text = labels[sentences.text]
        if in_positive_text.all() or not in_positive_text.any():
            return cls(
                (),
                (),
                -1.0,
                (float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 1))), 0.0, 0.0),
            )

        log_ratios, neg_counts = _word_log_ratios(sentences, labels, words)
        is_suspect = log_ratios > log_ratios.max() / 2
        kernel = LandmarkKernel(
            _choose_landmarks(words, log_ratios, neg_counts, n_landmarks)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.concatenate(list(kernel.blocks(kernel.landmarks)))
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

        def featurize(
            sentence_ids: np.ndarray, get_word: Callable[[int], str] = words.__getitem__
        ) -> np.ndarray:
            return (
                sentences.kernel_rows(
                    np.sort(sentence_ids[:_SENTENCES_PER_ROUND]), get_word, kernel
                )
                @ whitening
            )

        def obfuscate_if_suspect(word_id: int) -> str:
            return (
                _obfuscate_word(words[word_id], rng)
                if is_suspect[word_id]
                else words[word_id]
            )

        def augment(sentence_ids: np.ndarray) -> list[np.ndarray]:
            batches = np.array_split(
                np.tile(sentence_ids, _N_OBFUSCATIONS)[:_SENTENCES_PER_ROUND],
                _N_OBFUSCATIONS,
            )
            return [featurize(batch, obfuscate_if_suspect) for batch in batches]

        distinct_ids = rng.permutation(sentences.distinct(in_positive_text))
        pos_ids = distinct_ids[in_positive_text[distinct_ids]]
        neg_ids = distinct_ids[~in_positive_text[distinct_ids]]
        neg_features = [featurize(neg_ids)]
        margins = np.maximum.reduceat(
            log_ratios[sentences.word], run_starts(sentences.sentence)
        )
        margins = margins + sentences.sums(log_ratios.clip(0) ** 2) / _SENTENCE_WORDS
        margins -= margins.max()
        for _ in range(_TRAINING_ROUNDS):
            top_ids = sentences.best_of_each_text(pos_ids, margins)
            is_confident = margins[top_ids] >= np.quantile(
                margins[top_ids], _LABEL_NOISE_FRACTION, method="lower"
            )
            selected_ids = pos_ids[
                np.isin(pos_ids, top_ids[is_confident]) | (margins[pos_ids] > 0)
            ]
            neg_features.append(
                featurize(neg_ids[np.argsort(-margins[neg_ids], kind="stable")])
            )
            features = np.vstack(
                [*neg_features, featurize(selected_ids), *augment(selected_ids)]
            )
            coefficients, bias = _fit_svm(
                features, np.arange(len(features)) >= sum(map(len, neg_features))
            )
            weights = whitening @ coefficients
            margins = sentences.sums(kernel.weighted_sums(words, weights)) + bias
        calibration = _fit_calibration(sentences.evidence(margins), labels)
        return cls(
            kernel.landmarks, tuple(weights.tolist()), bias, tuple(calibration.tolist())
        )

    def scorer(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """Return a function that scores UTF-8 texts from 0 to 1, using a bounded cache of word scores."""
        if not self.landmarks:
            return lambda texts: _sigmoid(np.full(len(texts), self.calibration[0]))
        kernel, weights = LandmarkKernel(self.landmarks), np.array(
            self.weights, np.float32
        )
        vocab, cache = _Vocabulary(), np.zeros(1)

        def score(texts: Sequence[bytes]) -> np.ndarray:
            nonlocal vocab, cache
            if len(vocab) > _MAX_CACHED_WORDS:
                vocab, cache = _Vocabulary(), np.zeros(1)
            sentences = _Sentences(texts, vocab)
            cache = np.append(
                cache, kernel.weighted_sums(vocab.words(len(cache)), weights)
            )
            return _sigmoid(
                (
                    sentences.evidence(sentences.sums(cache) + self.bias)
                    * self.calibration
                ).sum(axis=1)
            )

        return score
