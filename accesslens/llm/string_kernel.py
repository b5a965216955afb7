"""The blended-spectrum presence kernel between texts and a fixed set of landmarks.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up
to a limit, divided by the geometric mean of their distinct n-gram counts (Ionescu et al. 2014).
Texts are lowercased, and each run of characters other than letters and marks becomes one space.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from accesslens.llm.arrays import sizes_to_offsets, concat_ranges, find_runs, splitmix64

# An n-gram hash and its row index are packed into 64 bits, which limits the texts per batch.
_ROW_BITS = 12
MAX_TEXTS = 1 << _ROW_BITS

_CHARS_AT_ONCE = 1 << 18
_COMMON_NGRAMS = 4096
_SPACE = ord(" ")


@dataclass(frozen=True)
class Landmarks:
    """An inverted index from the sorted `ngrams` to the landmarks that contain them.

    `column` maps the most frequent n-grams into the dense 0/1 matrix `common`, so most of a kernel
    block is one matrix product. The rest have posting lists in `holders`, at the `start` offsets.
    """

    longest: int
    sizes: np.ndarray
    ngrams: np.ndarray
    column: np.ndarray
    common: np.ndarray
    start: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, max_n: int, common_ngrams: int = _COMMON_NGRAMS
    ) -> "Landmarks":
        """Index at most MAX_TEXTS texts by their n-grams of up to `max_n` characters."""
        hashes, rows = hash_distinct_ngrams(texts, max_n)
        starts, counts = find_runs(hashes)
        most_frequent = np.argsort(-counts, kind="stable")[:common_ngrams]
        column = np.full(len(starts), -1, np.int32)
        column[most_frequent] = np.arange(len(most_frequent))
        posting_columns = np.repeat(column, counts)
        common = np.zeros((len(most_frequent), len(texts)), np.float32)
        common[posting_columns[posting_columns >= 0], rows[posting_columns >= 0]] = 1
        sizes = np.bincount(rows, minlength=len(texts))
        offsets = sizes_to_offsets(counts * (column < 0))
        return cls(
            max_n,
            sizes,
            hashes[starts],
            column,
            common,
            offsets,
            rows[posting_columns < 0],
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix of at most MAX_TEXTS texts (rows) by landmarks (columns)."""
        hashes, rows = hash_distinct_ngrams(texts, self.longest)
        sizes = np.bincount(rows, minlength=len(texts))
        starts, counts = find_runs(hashes)
        ngram_ids = np.searchsorted(self.ngrams, hashes[starts])
        is_known = ngram_ids < len(self.ngrams)
        is_known[is_known] = (
            self.ngrams[ngram_ids[is_known]] == hashes[starts[is_known]]
        )
        rows = rows[np.repeat(is_known, counts)]
        ngram_ids = np.repeat(ngram_ids[is_known], counts[is_known])

        column = self.column[ngram_ids]
        is_common = column >= 0
        presence = np.zeros((len(texts), len(self.common)), np.float32)
        presence[rows[is_common], column[is_common]] = 1
        overlap = (presence @ self.common).astype(np.float64)

        rows = rows[~is_common]
        ngram_ids = ngram_ids[~is_common]
        posting_counts = self.start[ngram_ids + 1] - self.start[ngram_ids]
        flat_indices = np.repeat(rows * len(self.sizes), posting_counts)
        flat_indices += self.holders[
            concat_ranges(self.start[ngram_ids], posting_counts)
        ]
        overlap += np.bincount(flat_indices, minlength=overlap.size).reshape(
            overlap.shape
        )
        return overlap / np.sqrt(np.maximum(np.outer(sizes, self.sizes), 1))


def hash_distinct_ngrams(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct n-grams, globally sorted, and their row indices.

    Characters are processed in overlapping chunks, so memory for a long text scales with its
    distinct n-grams rather than with all of them.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(
            f"at most {MAX_TEXTS} texts can be taken at once, got {len(texts)}"
        )
    chars, rows = _normalize_code_points(texts)
    parts = [np.empty(0, np.uint64)]
    for start in range(0, len(chars), _CHARS_AT_ONCE):
        chunk = slice(start, start + _CHARS_AT_ONCE + max_n - 1)
        parts.append(_deduplicate_keys(_ngram_keys(chars[chunk], rows[chunk], max_n)))
        if len(parts) > 2 and sum(map(len, parts)) > 2 * len(parts[0]):
            parts = [_deduplicate_keys(parts)]
    keys = (
        parts[1] if len(parts) == 2 and not len(parts[0]) else _deduplicate_keys(parts)
    )
    return keys >> _ROW_BITS, (keys & MAX_TEXTS - 1).astype(np.int64)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of the space-padded texts and their row indices."""
    padded = [f" {text} " for text in texts.to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    rows = np.repeat(np.arange(len(padded), dtype=np.uint16), list(map(len, padded)))
    char_map = np.zeros(int(chars.max(initial=0)) + 1, np.uint32)
    char_map[chars] = _SPACE
    for char in map(chr, np.flatnonzero(char_map).tolist()):
        if unicodedata.category(char)[0] in "LM":
            char_map[ord(char)] = ord(char.lower()[0])
    chars = char_map[chars]
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (rows[1:] != rows[:-1])
    keep_mask[:1] = True
    return chars[keep_mask], rows[keep_mask]


def _ngram_keys(chars: np.ndarray, rows: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return `hash << _ROW_BITS | row` for every n-gram except a lone space, grouped by length."""
    hashes = np.zeros(len(chars) + 1, np.uint64)
    keys = []
    for offset in range(min(max_n, len(chars))):
        hashes = splitmix64(hashes[:-1] + chars[offset:])
        start_rows = rows[: len(hashes)]
        is_valid = start_rows == rows[offset:] if offset else chars != _SPACE
        keys.append((hashes << _ROW_BITS | start_rows)[is_valid])
    return keys


def _deduplicate_keys(parts: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate(parts)
    keys.sort()
    return keys[find_runs(keys)[0]]
