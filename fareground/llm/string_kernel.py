"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmark words.

Similarity is based on shared three-character subsequences, with word boundaries counted as characters. A
subsequence may skip up to two characters at each step, and each skipped character multiplies its weight by
``DECAY``, so a word with inserted characters stays similar to the original. The kernel is normalised and
raised to the power ``DEGREE``, which keeps it a valid kernel and downweights the many words that share only
a syllable.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from fareground.llm.batches import concat_ranges, run_starts

DECAY = 0.8
DEGREE = 3

_STEPS = (1, 2, 3)
_PADDING = 2 * max(_STEPS)
_WORDS_PER_BATCH = 256


def subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse vectors as parallel arrays of word index, three-byte subsequence and weight.

    Characters outside Latin-1 are hashed into 128 codes. Words must not contain whitespace.
    """
    codes = np.frombuffer(
        f" {'  '.join(words)} {' ' * _PADDING}".encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    codes = np.where(codes < 256, codes, 128 + codes % 128)
    char_to_word = np.repeat(
        np.arange(len(words) + 1), [*(len(word) + 2 for word in words), _PADDING]
    )
    n = len(codes) - _PADDING
    prefixes = char_to_word[:n] << 28 | codes[:n] << 20
    entries = []
    for step1, step2 in product(_STEPS, repeat=2):
        last = slice(step1 + step2, n + step1 + step2)
        # Pack the word index, three characters and skip count into one integer so a single sort orders them all.
        packed = (
            prefixes
            | codes[step1 : n + step1] << 12
            | codes[last] << 4
            | step1 + step2 - 2
        )
        entries.append(packed[char_to_word[last] == char_to_word[:n]])
    entries = np.sort(np.concatenate(entries))
    starts = run_starts(entries >> 4)
    weights = np.add.reduceat((DECAY ** np.arange(16))[entries & 15], starts)
    word_ids = entries[starts] >> 28
    subsequences = entries[starts] >> 4 & 0xFFFFFF
    return (
        word_ids,
        subsequences,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


class LandmarkKernel:
    """Kernel between words and landmarks, backed by an inverted index of the landmarks' subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = tuple(landmarks)
        landmark_ids, subsequences, weights = subsequence_features(self.landmarks)
        order = np.argsort(subsequences, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        # Posting lists are looked up by two-byte prefix, then by last byte. Row 0 is reserved for unknown prefixes.
        prefixes = np.unique(subsequences >> 8)
        self._rows = np.zeros(1 << 16, np.int32)
        self._rows[prefixes] = 256 * np.arange(1, len(prefixes) + 1)
        self._sizes = np.bincount(
            self._slots(subsequences), minlength=256 * (len(prefixes) + 1)
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def _slots(self, subsequences: np.ndarray) -> np.ndarray:
        return self._rows[subsequences >> 8] + (subsequences & 255)

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        n_landmarks = len(self.landmarks)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            word_ids, subsequences, weights = subsequence_features(batch)
            slots = self._slots(subsequences)
            sizes = self._sizes[slots]
            postings = concat_ranges(self._starts[slots], sizes)
            cells = np.repeat(word_ids * n_landmarks, sizes) + self._owners[postings]
            cosines = np.bincount(
                cells,
                np.repeat(weights, sizes) * self._weights[postings],
                len(batch) * n_landmarks,
            )
            cosines = powers = cosines.astype(np.float32).reshape(-1, n_landmarks)
            for _ in range(DEGREE - 1):
                powers = powers * cosines
            yield powers

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of kernel values over the landmarks."""
        return np.concatenate(
            [
                np.empty(0),
                *(np.einsum("wl,l->w", block, weights) for block in self.blocks(words)),
            ]
        )
