import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslens.llm.sorted_runs import SortedRuns, WindowRanges
from accesslens.llm.suffix_array import sort_windows

WIDTH = 3
TEXTS = st.lists(st.sampled_from([b"\0", b" ", b"a", b"\xff"]), max_size=30).map(
    b"".join
)
OWNERS = st.sampled_from([-(2**63), -1, 0, 7, 2**63 - 1])
SHARDS = st.lists(st.tuples(OWNERS, TEXTS), max_size=9)


def build_runs(shards: list[tuple[int, bytes]]) -> SortedRuns:
    """Build one sorted run per text, grouping its windows into ranges of up to four."""
    rows = []
    for shard, (owner, text) in enumerate(shards):
        data = np.frombuffer(text, np.uint8)
        suffixes = sort_windows(data, np.array([0, len(data)]), WIDTH)[0]
        offsets = np.arange(0, len(suffixes), 4)
        counts = np.diff(offsets, append=len(suffixes))
        zeros = np.zeros_like(offsets)
        ranges = WindowRanges(
            offsets, counts, shard << 32 | offsets, zeros + owner, offsets, zeros
        )
        rows += SortedRuns(WIDTH, data, ranges, suffixes).encode(zeros).to_pylist()
    return SortedRuns.decode(WIDTH, rows)


def listed(run: SortedRuns) -> list[tuple]:
    """Return (bytes, owner, origin, bucket) for each window, in suffix order."""
    windows = [
        (run.data[offset + n : offset + n + WIDTH].tobytes(), owner, origin + n, bucket)
        for offset, count, origin, owner, bucket, _ in zip(*run.stretches)
        for n in range(count)
    ]
    assert sorted(run.suffixes) == list(range(len(windows)))
    return [windows[index] for index in run.suffixes]


@settings(deadline=None, database=None)
@given(SHARDS)
def test_merge_keeps_windows_with_lowest_owner_id_in_sorted_order(shards):
    input_runs = build_runs(shards)
    windows = [
        (
            text[offset : offset + WIDTH],
            owner,
            shard << 32 | offset,
            offset - offset % 4,
        )
        for shard, (owner, text) in enumerate(shards)
        for offset in range(len(text) - WIDTH + 1)
    ]
    expected = [
        w
        for w in windows
        if w[1] == min(other[1] for other in windows if other[0] == w[0])
    ]
    run, duplicates = input_runs.merge()
    assert sorted(listed(run)) == sorted(expected)
    assert [window[0] for window in listed(run)] == sorted(
        window[0] for window in expected
    )
    assert sorted(duplicates) == sorted(
        window[2] for window in windows if window not in expected
    )
    assert sorted(input_runs.repeats()) == sorted(duplicates)


@settings(deadline=None, database=None)
@given(SHARDS)
def test_round_trip_preserves_order_within_partitions(shards):
    run = build_runs(shards).merge()[0]
    rows = run.encode(run.stretches.buckets % 3).to_pylist()
    assert listed(SortedRuns.decode(WIDTH, rows)) == sorted(
        listed(run), key=lambda window: window[3] % 3
    )
