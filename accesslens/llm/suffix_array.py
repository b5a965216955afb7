"""Suffix array and longest common prefix (LCP) array construction for one shard of bytes."""

import numpy as np

from accesslens.llm.arrays import find_runs

_LANE = 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order (Larsson and Sadakane 2007).

    Suffixes are first grouped by as many leading bytes as fit in a sort key. Each prefix-doubling
    round then sorts only the groups that still have ties, by the rank of the suffix `depth` bytes
    ahead. A group's rank is its first position in the suffix array, counting from 1.
    """
    size = len(data)
    index_bits = size.bit_length()
    keys, depth = _encode_prefixes(data, 63 - index_bits)
    suffix_array = np.empty(size, np.int64)
    # The extra entry is for the empty suffix, which sorts before all others.
    ranks = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size)
    while len(indices):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        suffix_array[indices] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = new_ranks = (
            np.maximum.accumulate(indices.astype(np.int32) * is_boundary[:-1]) + 1
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = new_ranks[tied].astype(np.int64) << index_bits
        keys |= ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `limit`.

    Uses Kasai's algorithm (2001): in text order, a suffix's LCP is at least the previous one minus
    one byte, so comparison resumes there. The scan is vectorized over many short lanes of text.
    """
    size = len(data)
    words = sliding_uint64(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty(size, np.min_scalar_type(limit))
    length = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        current = np.arange(step, size, _LANE)
        previous = predecessors[step::_LANE].astype(np.int64)
        max_length = np.minimum(size - np.maximum(current, previous), limit)
        length = np.minimum(np.maximum(length[: len(current)] - 1, 0), max_length)
        matched_bytes = _count_matching_bytes(
            words[current + length], words[previous + length]
        )
        length += matched_bytes
        lanes = np.flatnonzero((matched_bytes == 8) & (length < max_length))
        while len(lanes):
            offset = length[lanes]
            matched_bytes = _count_matching_bytes(
                words[current[lanes] + offset], words[previous[lanes] + offset]
            )
            length[lanes] += matched_bytes
            lanes = lanes[(matched_bytes == 8) & (offset + 8 < max_length[lanes])]
        lcp[step::_LANE] = length = np.minimum(length, max_length)
    return lcp[suffix_array]


def sort_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of all `width`-byte windows within a single text, sorted by content.

    `offsets` delimits the texts. Also returns the start and size of each run of equal windows.
    """
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        build_lcp_array(data, suffix_array, width) < width, dtype=np.int32
    )
    is_valid = valid_window_mask(offsets, width)[suffix_array]
    return suffix_array[is_valid], *find_runs(group_ids[is_valid])


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the byte positions where a `width`-byte window fits within its text."""
    sizes = np.diff(offsets)
    tail_sizes = np.minimum(sizes, width - 1)
    run_lengths = np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def sliding_uint64(data: np.ndarray, padding: int = 1) -> np.ndarray:
    """Read a zero-padded uint64 at every byte offset, including `padding` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 7, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def window_hashes(
    data: np.ndarray, width: int, positions: np.ndarray | slice
) -> np.ndarray:
    """Hash the `width`-byte window at each of `positions`."""
    words = sliding_uint64(data, width)
    hashes = np.uint64(width)
    for offset in range(0, width, 8):
        hashes = hashes ^ words[offset:][positions] << 8 * max(0, offset + 8 - width)
        hashes ^= hashes >> 32
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & diff_bits - 1) >> 3


def _encode_prefixes(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix as an integer in the shard's alphabet, and the prefix length."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int16)
    base = max(int(alphabet[-1]), 1) + 1
    symbols = alphabet.take(data)
    keys, depth = symbols.astype(np.int32), 1
    while base ** (depth + 1) <= 1 << key_bits:
        if base ** (depth + 1) > 1 << 31:
            keys = keys.astype(np.int64, copy=False)
        keys *= base
        keys[:-depth] += symbols[depth:]
        depth += 1
    return keys.astype(np.int64, copy=False), depth


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, index_bits: int
) -> tuple[np.ndarray, ...]:
    """Sort by key. If key and position fit in one int64, a plain sort is far faster than argsort."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = keys << index_bits
    packed |= positions
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1
