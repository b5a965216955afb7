"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Two words that differ in at most one bit are therefore both within distance 4 of some
codeword. Each word has only one or six codewords within that distance, and their indices are the
word's fuzzy keys.
"""

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np

from accesslens.llm.arrays import concat_ranges, find_runs, splitmix64

CODEWORD_BITS = 23
CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0xC75


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have syndrome 0."""
    for bit in reversed(range(CHECK_BITS, CODEWORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


class GolayDecoder:
    """Finds codewords within Hamming distance 4 of a word using a syndrome lookup table."""

    def __init__(self) -> None:
        error_positions = (
            bits
            for weight in range(5)
            for bits in combinations(range(CODEWORD_BITS), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
        self._errors = errors[np.argsort(compute_syndromes(errors), kind="stable")]
        self._starts, self._sizes = find_runs(compute_syndromes(self._errors))

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into `words` and 12-bit indices of nearby codewords."""
        syndromes = compute_syndromes(words)
        row_indices = np.repeat(np.arange(len(words)), self._sizes[syndromes])
        errors = self._errors[
            concat_ranges(self._starts[syndromes], self._sizes[syndromes])
        ]
        return row_indices, (words[row_indices] ^ errors) >> CHECK_BITS


@dataclass(frozen=True)
class KeyLayout:
    """A fingerprint key layout: bits that must match, and a segment that may differ by one bit."""

    exact_mask: int
    segment: tuple[range, ...]

    def keys(
        self, fingerprints: np.ndarray, decoder: GolayDecoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into the unsigned `fingerprints` and their keys."""
        words = np.zeros_like(fingerprints)
        for bits in self.segment:
            words = (
                words << len(bits) | fingerprints >> bits.start & (1 << len(bits)) - 1
            )
        row_indices, codeword_indices = decoder.nearby(words.astype(np.int64))
        exact_keys = masked_keys(fingerprints, self.exact_mask) ^ np.uint64(
            _build_bitmask(self.segment)
        )
        return row_indices, splitmix64(exact_keys)[
            row_indices
        ] + codeword_indices.astype(np.uint64)


def masked_keys(fingerprints: np.ndarray, mask: int) -> np.ndarray:
    """Hash unsigned fingerprints so that those matching on the bits in `mask` share a key."""
    return splitmix64(splitmix64(fingerprints & np.uint64(mask)) + np.uint64(mask))


def build_key_layouts(max_distance: int) -> list[KeyLayout]:
    """Build layouts such that any two fingerprints within `max_distance` bits share a key.

    A codeword index alone has 12 bits, so buckets would grow with the corpus. The fingerprint is
    therefore split into at least `max_distance + 3` blocks. By the pigeonhole principle, three are
    error-free and a fourth has at most one error, so two blocks can be matched exactly and two
    decoded. At distance 3 this gives keys of about 33 bits. Layouts are selected by greedy set
    cover until every distribution of errors across the blocks is covered.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(f"max_distance must be from 0 to 6, got {max_distance}")
    num_blocks = max(6, max_distance + 3)
    blocks = [
        range(*bounds)
        for bounds in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    uncovered = set(combinations_with_replacement(blocks, max_distance))
    coverage = {
        KeyLayout(_build_bitmask(exact_blocks), segment): {
            errors
            for errors in uncovered
            if not any(map(errors.count, exact_blocks))
            and sum(map(errors.count, segment)) <= 1
        }
        for exact_blocks in combinations(blocks, 2)
        for segment in combinations(
            [block for block in blocks if block not in exact_blocks], 2
        )
    }
    layouts = []
    while uncovered:
        layouts.append(
            max(
                coverage,
                key=lambda layout: _coverage_score(coverage[layout] & uncovered),
            )
        )
        uncovered -= coverage[layouts[-1]]
    return layouts


def _coverage_score(error_patterns: set[tuple[range, ...]]) -> int:
    """Score error patterns, favouring those that span many blocks as they are hardest to cover."""
    return sum(100 ** len(set(errors)) for errors in error_patterns)


def _build_bitmask(blocks: tuple[range, ...]) -> int:
    return sum(1 << bit for block in blocks for bit in block)
