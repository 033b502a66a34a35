"""Fuzzy keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4096 codewords. A word's *fuzzy keys*
are the indices of the codewords that it and its one-bit neighbours decode to; there are either one or six. Two
words within Hamming distance 2 have a common neighbour, and therefore a common key.

A fingerprint is split into three segments. When two fingerprints are compared, a segment with no differing
bits matches exactly, and a segment with one or two shares a fuzzy key. A *table* specifies the match mode
for each segment, and together the tables cover every distribution of differing bits across the segments.
"""

from itertools import combinations, product
from operator import ge

import numpy as np

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0xC75
_LENGTH, _CHECK_BITS = 23, 11

# (bit offset, width) of each segment. Segments are shorter than a codeword, so they are zero-padded.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
KEY_BITS = 22

EXACT, FUZZY, IGNORED = 0, 1, 2
# At distance 9, every segment could differ by three bits, so a shared key is no longer guaranteed.
MAX_DISTANCE = 8

# The (segment, EXACT or FUZZY) pairs that make up a table's key.
Table = tuple[tuple[int, int], ...]


def _syndrome(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_key_xor_masks() -> np.ndarray:
    """Build the per-syndrome XOR masks that map a word's upper 12 bits to its fuzzy keys, padded with -1."""
    error_bits = [
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    error_by_syndrome = errors[np.argsort(_syndrome(errors))]
    bit_flips = errors[: _LENGTH + 1]
    masks = (
        bit_flips
        ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _syndrome(bit_flips)]
    ) >> _CHECK_BITS
    return np.array(
        [(sorted(set(row)) + [-1] * 5)[:6] for row in masks.tolist()], np.int16
    )


_PARITY_TABLE = _syndrome(np.arange(1 << _LENGTH - _CHECK_BITS) << _CHECK_BITS).astype(
    np.int16
)
_KEY_XOR_MASKS = _build_key_xor_masks()


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys of the 23-bit ``words`` as parallel arrays of (word index, key)."""
    upper_bits = words >> _CHECK_BITS
    masks = _KEY_XOR_MASKS[_PARITY_TABLE[upper_bits] ^ words & (1 << _CHECK_BITS) - 1]
    word_indices, mask_indices = np.nonzero(masks >= 0)
    return word_indices, upper_bits[word_indices] ^ masks[word_indices, mask_indices]


def covering_tables(max_distance: int) -> list[Table]:
    """Return tables such that fingerprints within Hamming distance ``max_distance`` share a key in at least one."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    splits = [
        split
        for split in product(range(max_distance + 1), repeat=len(SEGMENTS))
        if sum(split) == max_distance
    ]
    required = {
        tuple(min((n_errors + 1) // 2, IGNORED) for n_errors in split)
        for split in splits
    }
    least_strict = sorted(
        a for a in required if not any(b != a and all(map(ge, b, a)) for b in required)
    )
    return [
        tuple(part for part in enumerate(modes) if part[1] != IGNORED)
        for modes in least_strict
    ]


def extend_keys(
    fingerprints: np.ndarray, keys: np.ndarray, parts: Table
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``KEY_BITS`` bits to ``keys`` for each of ``parts``, repeating a fingerprint once per fuzzy key."""
    for segment, mode in parts:
        offset, width = SEGMENTS[segment]
        values = fingerprints >> offset & (1 << width) - 1
        if mode == FUZZY:
            indices, values = fuzzy_keys(values)
            fingerprints = fingerprints[indices]
            keys = keys[indices]
        keys = keys << KEY_BITS | values
    return fingerprints, keys
