"""Sorted suffix array runs, serialized for the shuffle and merged by binary search."""

import struct
from collections import deque
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard

from accesslens.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from accesslens.llm.suffix_array import window_hashes

_LABELS = ("counts", "origins", "owners", "buckets")
COLUMNS = (*_LABELS, "suffixes", "content")

# Header for bit-packed integers: minimum value, value count and bit width.
_HEADER = "<qIB"


class WindowRanges(NamedTuple):
    """Ranges of `counts` consecutive windows in a text, starting at the byte offsets `places`.

    For each range, `origins` holds its start position in the corpus, `owners` its document, and
    `buckets` the bucket in which its windows are checked for duplicates.
    """

    places: np.ndarray
    counts: np.ndarray
    origins: np.ndarray
    owners: np.ndarray
    buckets: np.ndarray
    run_numbers: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return self._make(column[indices] for column in self)


@dataclass(frozen=True)
class SortedRuns:
    """Sorted runs of the `width`-byte windows in the ranges of `data` given by `stretches`.

    Windows are indexed range by range. `suffixes` lists those indices run by run, with each run
    sorted by window content.
    """

    width: int
    data: np.ndarray
    stretches: WindowRanges
    suffixes: np.ndarray

    @classmethod
    def decode(cls, width: int, rows: list[dict[str, bytes]]) -> Self:
        """Deserialize runs from rows produced by `encode`."""

        def concat(parts: list[np.ndarray]) -> np.ndarray:
            return np.concatenate([np.empty(0, np.int64), *parts])

        counts, *labels, suffixes = (
            [_bit_unpack(row[name]) for row in rows] for name in COLUMNS[:-1]
        )
        run_numbers = np.repeat(np.arange(len(rows)), list(map(len, counts)))
        suffixes = concat(
            list(map(np.add, suffixes, sizes_to_offsets(list(map(len, suffixes)))))
        )
        counts = concat(counts)
        offsets = sizes_to_offsets(counts + width - 1)[:-1]
        ranges = WindowRanges(offsets, counts, *map(concat, labels), run_numbers)
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(decompress(row["content"]) for row in rows), np.uint8
        )
        return cls(width, data, ranges, suffixes)

    def encode(self, destinations: np.ndarray) -> pa.Table:
        """Serialize a single run into rows of `stop` and COLUMNS, one per destination.

        `destinations` gives each range's `stop` value. Windows in a range share its bytes and
        labels, so each adds only the few bits of its index in `suffixes`.
        """
        order = stable_argsort(destinations)
        sorted_ranges = self.stretches.take(order)
        starts, sizes = find_runs(destinations[order])
        range_offsets = sizes_to_offsets(sizes)
        window_offsets = sizes_to_offsets(sorted_ranges.counts)
        rows = np.empty(len(order), np.min_scalar_type(len(starts)))
        rows[order] = np.repeat(np.arange(len(starts)), sizes)
        shifts = -self._heads
        shifts[order] += window_offsets[:-1] - np.repeat(window_offsets[starts], sizes)
        range_ids = self._stretch_of[self.suffixes]
        suffixes = (self.suffixes + shifts[range_ids])[
            np.argsort(rows[range_ids], kind="stable")
        ]

        sizes = sorted_ranges.counts + self.width - 1
        content = self.data[concat_ranges(sorted_ranges.places, sizes)]
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = [
            *(
                _bit_pack(getattr(sorted_ranges, name), range_offsets)
                for name in _LABELS
            ),
            _bit_pack(suffixes, window_offsets[range_offsets]),
            [
                compress(content[a:b])
                for a, b in pairwise(sizes_to_offsets(sizes)[range_offsets].tolist())
            ],
        ]
        columns = [pa.array(column, pa.binary()) for column in columns]
        return pa.table([destinations[order[starts]], *columns], ["stop", *COLUMNS])

    def only(self, suffixes: np.ndarray) -> Self:
        """Return a single run of just the windows in `suffixes`, which must be in suffix order."""
        is_selected = np.zeros(len(self._stretch_of), bool)
        is_selected[suffixes] = True
        selected = np.flatnonzero(is_selected)
        starts, counts = find_runs(
            self._stretch_of[selected], selected - np.arange(len(selected))
        )
        heads = selected[starts]
        ranges = self.stretches.take(self._stretch_of[heads])._replace(
            places=self._located(heads, self.stretches.places),
            counts=counts,
            origins=self._located(heads, self.stretches.origins),
            run_numbers=np.zeros_like(heads),
        )
        return replace(
            self, stretches=ranges, suffixes=np.cumsum(is_selected)[suffixes] - 1
        )

    def merge(self) -> tuple[Self, np.ndarray]:
        """Return one merged, deduplicated run and the corpus positions of the dropped windows.

        A window is a duplicate if it also occurs in a document with a smaller `owners` value.
        """
        is_duplicate = self._repeated_stretches()
        remaining = self.suffixes[~is_duplicate[self.suffixes]]
        ranks, is_duplicate[remaining] = self._merged(remaining)
        remaining = remaining[stable_argsort(ranks)]
        return self.only(remaining[~is_duplicate[remaining]]), self._origins(
            is_duplicate
        )

    def repeats(self) -> np.ndarray:
        """Return just `merge`'s duplicate positions. Windows with a unique hash skip the search."""
        is_duplicate = self._repeated_stretches()
        candidates = self._with_rivals(np.flatnonzero(~is_duplicate))
        is_duplicate[candidates] = self._merged(candidates)[1]
        return self._origins(is_duplicate)

    @cached_property
    def _heads(self) -> np.ndarray:
        """The index of each range's first window."""
        return sizes_to_offsets(self.stretches.counts)[:-1]

    @cached_property
    def _stretch_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._heads)), self.stretches.counts)

    def _located(self, window_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the positions of `window_ids`, given each range's start position in `starts`."""
        return (starts - self._heads)[self._stretch_of[window_ids]] + window_ids

    def _origins(self, mask: np.ndarray) -> np.ndarray:
        return self._located(np.flatnonzero(mask), self.stretches.origins)

    def _in_suffix_order(self, window_ids: np.ndarray) -> np.ndarray:
        is_selected = np.zeros(len(self.suffixes), bool)
        is_selected[window_ids] = True
        return self.suffixes[is_selected[self.suffixes]]

    def _merged(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged rank and duplicate flag (see `merge`) for each of `suffixes`."""
        if not len(suffixes):
            return suffixes, np.empty(0, bool)
        num_windows = len(self.data) - self.width + 1
        all_windows = np.ndarray(num_windows, f"S{self.width}", self.data, strides=(1,))
        windows = all_windows[self._located(suffixes, self.stretches.places)]
        range_ids = self._stretch_of[suffixes]
        ranks = merged_ranks(windows, self.stretches.run_numbers[range_ids])
        owners = self.stretches.owners[range_ids]
        min_owners = np.full(len(ranks), owners.max())
        np.minimum.at(min_owners, ranks, owners)
        return ranks, owners > min_owners[ranks]

    def _repeated_stretches(self) -> np.ndarray:
        """Return a mask of the duplicates found by merging only the first window of each range.

        As in Kasai's algorithm, each match is then extended along the text: while the next bytes
        are equal, so are the next windows, and they need no separate search.
        """
        heads = self._in_suffix_order(self._heads)
        ranks, is_duplicate_head = self._merged(heads)
        range_ids = self._stretch_of[heads]
        original_ids = np.empty_like(ranks)
        original_ids[ranks[~is_duplicate_head]] = range_ids[~is_duplicate_head]
        duplicates, originals = map(
            self.stretches.take,
            (range_ids[is_duplicate_head], original_ids[ranks[is_duplicate_head]]),
        )
        counts = np.minimum(duplicates.counts, originals.counts)
        duplicate_bytes, original_bytes = (
            self.data[concat_ranges(r.places + self.width - 1, counts)]
            for r in (duplicates, originals)
        )
        mismatches = np.append(
            np.flatnonzero(duplicate_bytes != original_bytes), len(duplicate_bytes)
        )
        starts = sizes_to_offsets(counts)[:-1]
        match_lengths = np.minimum(
            mismatches[np.searchsorted(mismatches, starts)] - starts, counts
        )
        is_duplicate = np.zeros(len(self.suffixes), bool)
        is_duplicate[concat_ranges(heads[is_duplicate_head], match_lengths)] = True
        return is_duplicate

    def _with_rivals(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the `window_ids` whose hash is not unique among them, in suffix order."""
        index_bits = len(self.suffixes).bit_length()
        hashes = window_hashes(
            self.data, self.width, self._located(window_ids, self.stretches.places)
        )
        sorted_keys = np.sort(
            (hashes >> index_bits << index_bits).view(np.int64) | window_ids
        )
        collisions = np.flatnonzero(
            (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
        )
        return self._in_suffix_order(
            sorted_keys[np.concatenate([collisions, collisions + 1])]
            & (1 << index_bits) - 1
        )


def window_count(row: dict[str, bytes]) -> int:
    """Return the number of windows in an encoded run."""
    return struct.unpack_from(_HEADER, row["suffixes"])[1]


def merged_ranks(windows: np.ndarray, run_numbers: np.ndarray) -> np.ndarray:
    """Return each window's dense rank across all runs. Every run must already be sorted.

    Runs are merged pairwise in a balanced tree. Each window of the shorter run is looked up in the
    longer one and inserted if missing, so nothing is re-sorted.
    """
    starts, sizes = find_runs(run_numbers, windows)
    parents = np.repeat(starts, sizes)
    queue = deque(np.split(starts, find_runs(run_numbers[starts])[0][1:]))
    while len(queue) > 1:
        shorter, longer = sorted((queue.popleft(), queue.popleft()), key=len)
        indices, found = binary_search(windows.take(longer), windows.take(shorter))
        parents[shorter[found]] = longer[indices[found]]
        queue.append(np.insert(longer, indices[~found], shorter[~found]))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    ranks = np.empty_like(parents)
    ranks[queue[0]] = np.arange(len(queue[0]))
    return ranks[parents]


def binary_search(
    run: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion index in the sorted `run` and whether it is present."""
    indices = np.searchsorted(run, targets)
    return indices, run.take(indices, mode="clip") == targets


def _bit_pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Bit-pack each slice between `offsets` relative to its minimum (frame-of-reference)."""
    starts, counts = offsets[:-1], np.diff(offsets)
    min_values = np.minimum.reduceat(values, starts)
    deltas = (values - np.repeat(min_values, counts)).view(np.uint64)
    max_deltas = np.maximum.reduceat(deltas, starts)
    downcast = deltas.astype(
        np.min_scalar_type(max_deltas.max(initial=0)).newbyteorder("<")
    )
    bits = np.unpackbits(downcast.view(np.uint8), bitorder="little")
    bits = bits.reshape(-1, 8 * downcast.itemsize)
    blocks = zip(
        starts.tolist(), counts.tolist(), map(int.bit_length, max_deltas.tolist())
    )
    return [
        struct.pack(_HEADER, min_value, n, bit_width)
        + np.packbits(bits[start : start + n, :bit_width]).tobytes()
        for min_value, (start, n, bit_width) in zip(min_values.tolist(), blocks)
    ]


def _bit_unpack(packed: bytes) -> np.ndarray:
    min_value, count, bit_width = struct.unpack_from(_HEADER, packed)
    body = np.frombuffer(packed, np.uint8)[struct.calcsize(_HEADER) :]
    bits = np.unpackbits(body, count=count * bit_width).reshape(count, bit_width)
    return bits @ (1 << np.arange(bit_width)) + min_value
