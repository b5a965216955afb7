"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

Documents are hash-partitioned into small shards. Merging the shards' suffix arrays pairwise would
be quadratic, so the merge is partitioned by content:

1. Every *window* of `min_bytes` has an *anchor* (minimizer): the smallest hash of its half-length
   substrings. Equal windows have equal anchors. Consecutive windows with the same anchor form an
   *excerpt*.
2. Anchors are shuffled to find those that occur in more than one shard.
3. Each shard builds its suffix array and finds local duplicates from common prefixes. It then
   partitions the windows with shared anchors into buckets by anchor, preserving suffix order.
4. Each bucket receives one sorted *run* per shard and merges them by binary search. When windows
   match, the later document's is reported to its shard, which removes it from the document.

Hashes only determine where bytes are compared, never whether they are equal, so the result is
exact. If the bucket count exceeds the fan-out limit, runs are shuffled in several hops and merged
after each one. A document larger than a shard is split into overlapping *segments*, which are
processed in separate shards. Their duplicate spans are merged before removal.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    xxhash64,
)

from accesslens.llm.arrays import (
    Batches,
    flatten_lists,
    concat_bytes,
    build_list_array,
    columns_to_numpy,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
    split_bytes,
)
from accesslens.llm.columns import task_count
from accesslens.llm.post import FAN_OUT, Route, unpack_bundles
from accesslens.llm.sorted_runs import COLUMNS, SortedRuns, WindowRanges, window_count
from accesslens.llm.suffix_array import sort_windows, valid_window_mask, window_hashes

MIN_BYTES = 50
SHARD_BYTES = 1 << 20

_SHARDS_PER_TASK = 16
_SHARDS_PER_ANCHOR_BUCKET = 16
_SHARDS_PER_MERGE_BUCKET = 4
_MAX_UNMERGED_SHARDS = 2
_SEGMENTS_PER_SHARD = 8
_NUM_VARIANTS = 256
_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "stop int, to array<int>, shard array<int>, anchor array<int>, variant array<tinyint>"
_SHARED_ANCHORS_SCHEMA = (
    "stop int, to array<int>, anchor array<bigint>, crowded array<boolean>"
)
_REPORTS_SCHEMA = (
    "stop int, to array<int>, place array<int>, count array<int>, back array<int>"
)
_RUNS_SCHEMA = ", ".join([_REPORTS_SCHEMA, *(f"{name} binary" for name in COLUMNS)])
_MARKED_SCHEMA = (
    "doc_id bigint, version string, start int, content binary, begins array<bigint>, "
    "ends array<bigint>"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every `min_bytes` window of UTF-8 that also occurs under a smaller doc_id.

    For each row of `docs` (doc_id, text), returns `doc_id`, `n_bytes`, the removed byte ranges as
    `spans`, and the remaining bytes as `kept`. A span boundary may split a multi-byte character.
    Null text is treated as empty, and null ids sort last. Repetition within a document or across
    rows with the same doc_id does not trigger removal. Other columns are ignored, and empty input
    produces empty output.

    Memory per task is about 100 times the shard size (`shard_bytes` on average), or a few copies
    of the longest document if that is larger. In each shuffle, a shard or bucket writes to at most
    `fan_out` destinations.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    content = coalesce(col("text"), lit("")).cast("binary").alias("content")
    texts = docs.select(col("doc_id").cast("bigint"), content)
    is_long = length("content") > shard_bytes
    sizes = dict(texts.groupBy(is_long).agg(F.sum(length("content") + 8)).collect())
    doc_shards = range(sizes.get(False, 0) // shard_bytes + 1)
    segment_shards = range(
        doc_shards.stop, doc_shards.stop + -(-sizes.get(True, 0) // shard_bytes)
    )
    job = _PassageDedupJob(min_bytes, shard_bytes, segment_shards.stop, fan_out)
    num_tasks = task_count(docs.sparkSession, job.shards, _SHARDS_PER_TASK)

    def group_by_shard(df: DataFrame, shard_ids: range) -> GroupedData:
        shard = shard_ids.start + pmod(xxhash64(*df.columns), lit(len(shard_ids)))
        df = df.withColumn("shard", shard.cast("int"))
        return df.repartition(num_tasks, "shard").groupBy("shard")

    def extract_anchors(shards: GroupedData) -> DataFrame:
        return shards.applyInArrow(lambda rows: job.list_anchors(rows), _ANCHORS_SCHEMA)

    def build_sorted_runs(shards: GroupedData) -> DataFrame:
        return shards.cogroup(shared_anchors).applyInArrow(
            lambda key, rows, bundles: job.sort_shard(key[0].as_py(), rows, bundles),
            _RUNS_SCHEMA,
        )

    def merge_runs(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield from job.merge_bucket(key[0].as_py(), batches).to_batches()

    # Each sharded input is consumed three times, reusing the same shuffle output.
    sharded_inputs = [group_by_shard(texts.filter(~is_long), doc_shards)]
    if segment_shards:
        sharded_inputs.append(
            group_by_shard(job.segments(texts.filter(is_long)), segment_shards)
        )
    anchors = job.anchor_route.deliver(
        reduce(DataFrame.union, map(extract_anchors, sharded_inputs)), num_tasks
    )
    replies = anchors.applyInArrow(
        lambda bundles: job.share_anchors(bundles), _SHARED_ANCHORS_SCHEMA
    )
    shared_anchors = job.anchor_route.back.deliver(replies, num_tasks)
    runs = reduce(DataFrame.union, map(build_sorted_runs, sharded_inputs))
    buckets = job.merge_route.deliver(runs, num_tasks, job.relay_runs)
    reports = job.merge_route.back.deliver(
        buckets.applyInArrow(merge_runs, _REPORTS_SCHEMA), num_tasks
    )
    cogrouped = [shards.cogroup(reports) for shards in sharded_inputs]
    deduped = cogrouped[0].applyInArrow(
        lambda rows, bundles: job.cut_documents(rows, bundles), _RESULT_SCHEMA
    )
    if not segment_shards:
        return deduped
    return deduped.union(
        cogrouped[1]
        .applyInArrow(
            lambda rows, bundles: job.mark_segments(rows, bundles), _MARKED_SCHEMA
        )
        .groupBy("doc_id", "version")
        .applyInArrow(lambda rows: job.cut_segments(rows), _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _PassageDedupJob:
    """Per-shard and per-bucket processing steps. An *origin* is `shard << 32 | byte offset`.

    Document shards and segment shards are cogrouped with the same messages, so a step may receive
    messages without any rows.
    """

    width: int
    shard_bytes: int
    shards: int
    fan_out: int

    @property
    def anchor_route(self) -> Route:
        return Route(
            self.shards, self.shards // _SHARDS_PER_ANCHOR_BUCKET + 1, self.fan_out
        )

    @property
    def merge_route(self) -> Route:
        return Route(
            self.shards, self.shards // _SHARDS_PER_MERGE_BUCKET + 1, self.fan_out
        )

    @property
    def stride(self) -> int:
        """Distance in bytes between the starts of consecutive segments."""
        return -(-self.shard_bytes // _SEGMENTS_PER_SHARD)

    def segments(self, texts: DataFrame) -> DataFrame:
        """Split texts into overlapping segments so that each window falls in exactly one.

        `version` distinguishes different texts with the same doc_id.
        """
        size = lit(self.stride + self.width - 1)
        segments = transform(
            sequence(lit(0), length("content") - 1, lit(self.stride)),
            lambda offset: struct(offset, substring("content", offset + 1, size)),
        )
        versioned = texts.withColumn("version", sha2("content", 256))
        return versioned.select(
            "doc_id", "version", inline(segments).alias("start", "content")
        )

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Route a shard's anchors to their buckets, with a one-byte hash (variant) per excerpt."""
        _, _, anchors, variants = self._excerpts(*concat_bytes(rows["content"]))
        pairs = _unique_values(anchors << 8 | variants)
        shard = rows["shard"][0]
        messages = {
            "to": (pairs >> 40).astype(np.int32),
            "shard": pa.repeat(shard, len(pairs)),
            "anchor": (pairs >> 8).astype(np.int32),
            "variant": pairs.astype(np.int8),
        }
        return self.anchor_route.bundle(pa.table(messages), shard.as_py())

    def share_anchors(self, bundles: pa.Table) -> pa.Table:
        """Find a bucket's anchors that occur in multiple shards and report them to those shards.

        An anchor is flagged as a hot key (`crowded`) if its excerpts cover every variant, which
        takes about 1,500 distinct excerpts.
        """
        bucket = bundles["stop"][0].as_py()
        shards, anchors, variants = columns_to_numpy(
            unpack_bundles(bundles), "shard", "anchor", "variant"
        )
        anchors = anchors.view(np.uint32).astype(np.int64)
        anchor_shards = _unique_values(anchors << 31 | shards)
        sizes = find_runs(anchor_shards >> 31)[1]
        anchor_shards = anchor_shards[np.repeat(sizes > 1, sizes)]
        variant_anchors = _unique_values(anchors << 8 | variants.view(np.uint8)) >> 8
        starts, sizes = find_runs(variant_anchors)
        messages = {
            "to": (anchor_shards & 0x7FFFFFFF).astype(np.int32),
            "anchor": bucket << 32 | anchor_shards >> 31,
            "crowded": _is_in(
                anchor_shards >> 31, variant_anchors[starts[sizes == _NUM_VARIANTS]]
            ),
        }
        return self.anchor_route.back.bundle(pa.table(messages), bucket)

    def sort_shard(
        self, shard: int, rows: pa.Table, anchor_bundles: pa.Table
    ) -> pa.Table:
        """Build a shard's suffix array and emit the sorted runs that may match other shards.

        Only the first occurrence of each window is sent. Occurrences in later documents are known
        duplicates, and those in the same document inherit the first occurrence's duplicate status.
        """
        rows = _sort_shard_rows(rows)
        data, offsets = concat_bytes(rows["content"])
        positions, starts, sizes = sort_windows(data, offsets, self.width)
        first_positions = positions[starts]
        dup_groups = np.flatnonzero(sizes > 1)
        duplicates = positions[concat_ranges(starts[dup_groups], sizes[dup_groups])]
        sizes = sizes[dup_groups]
        first_positions[dup_groups] = np.minimum.reduceat(
            duplicates, sizes_to_offsets(sizes)[:-1]
        )
        backrefs = np.zeros(len(data), np.int32)
        backrefs[duplicates] = duplicates - np.repeat(
            first_positions[dup_groups], sizes
        )
        duplicates = np.flatnonzero(backrefs > 0)
        doc_ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()

        def get_doc_ids(positions: np.ndarray) -> np.ndarray:
            return doc_ids[np.searchsorted(offsets, positions, "right") - 1]

        backrefs = np.where(
            get_doc_ids(duplicates) > get_doc_ids(duplicates - backrefs[duplicates]),
            0,
            backrefs[duplicates],
        )
        positions, counts, buckets = self._routed(
            data, offsets, unpack_bundles(anchor_bundles)
        )
        metadata = (
            shard << 32 | positions,
            get_doc_ids(positions),
            buckets,
            np.zeros_like(positions),
        )
        window_indices = np.full(len(data), -1, np.int32)
        window_indices[concat_ranges(positions, counts)] = np.arange(counts.sum())
        suffixes = window_indices[first_positions]
        suffixes = suffixes[np.flatnonzero(suffixes >= 0)]
        run = SortedRuns(
            self.width, data, WindowRanges(positions, counts, *metadata), suffixes
        ).only(suffixes)
        return self._send(
            run,
            _build_duplicate_reports(shard << 32 | duplicates, backrefs),
            shard,
            hop=1,
        )

    def relay_runs(self, node: int, hop: int, batches: Batches) -> pa.Table:
        """Merge the runs at an intermediate node and forward the deduplicated windows."""
        runs, reports = self._receive(batches)
        merged, duplicates = runs.merge()
        return self._send(
            merged,
            pa.concat_tables([*reports, _build_duplicate_reports(duplicates)]),
            node,
            hop,
        )

    def merge_bucket(self, bucket: int, batches: Batches) -> pa.Table:
        """Report the windows in a bucket's runs that also occur in an earlier document."""
        runs, reports = self._receive(batches)
        reports.append(_build_duplicate_reports(runs.repeats()))
        return self.merge_route.back.bundle(pa.concat_tables(reports), bucket)

    def cut_documents(self, rows: pa.Table, reports: pa.Table) -> pa.Table:
        """Remove the reported duplicate spans from a shard of unsegmented documents."""
        rows = _sort_shard_rows(rows)
        return _remove_spans(
            rows["doc_id"],
            *concat_bytes(rows["content"]),
            *self._repeats(rows, reports),
        )

    def mark_segments(self, rows: pa.Table, reports: pa.Table) -> pa.Table:
        """Add each segment's duplicate spans as document-relative `begins` and `ends` offsets."""
        rows = _sort_shard_rows(rows)
        begins, ends = self._repeats(rows, reports)
        offsets = concat_bytes(rows["content"])[1]
        span_offsets = np.searchsorted(begins, offsets)
        shift = np.repeat(
            rows["start"].to_numpy() - offsets[:-1], np.diff(span_offsets)
        )
        rows = rows.drop_columns("shard").append_column(
            "begins", build_list_array(span_offsets, begins + shift)
        )
        return rows.append_column("ends", build_list_array(span_offsets, ends + shift))

    def cut_segments(self, rows: pa.Table) -> pa.Table:
        """Reassemble a document from its marked segments and remove its duplicate spans.

        Returns one row per copy of the document in the input.
        """
        _, first_indices, copy_counts = np.unique(
            rows["start"], return_index=True, return_counts=True
        )
        rows = rows.take(first_indices)
        data, offsets = concat_bytes(pc.binary_slice(rows["content"], 0, self.stride))
        begins = flatten_lists(rows["begins"])
        ends = flatten_lists(rows["ends"])
        mergeable = np.flatnonzero(begins[1:] <= ends[:-1])
        spans = np.delete(begins, mergeable + 1), np.delete(ends, mergeable)
        return _remove_spans(rows["doc_id"][:1], data, offsets[[0, -1]], *spans).take(
            [0] * copy_counts[0]
        )

    def _routed(
        self, data: np.ndarray, offsets: np.ndarray, shared_anchors: pa.Table
    ) -> list[np.ndarray]:
        """Return the position, window count and bucket of each excerpt with a shared anchor.

        To avoid bucket skew, a hot anchor's windows are partitioned individually by their own hash.
        """
        positions, counts, anchors, _ = self._excerpts(data, offsets)
        shared, is_hot = columns_to_numpy(shared_anchors, "anchor", "crowded")
        shared = shared.view(np.uint64)
        regular_mask = _is_in(anchors, shared[~is_hot])
        hot_mask = _is_in(anchors, shared[is_hot])
        hot_positions = concat_ranges(positions[hot_mask], counts[hot_mask])
        keys = np.concatenate(
            [anchors[regular_mask], window_hashes(data, self.width, hot_positions)]
        )
        return [
            np.concatenate([positions[regular_mask], hot_positions]),
            np.concatenate([counts[regular_mask], np.ones_like(hot_positions)]),
            (splitmix64(keys) % self.merge_route.receivers).astype(np.int64),
        ]

    def _send(
        self, run: SortedRuns, reports: pa.Table, source: int, hop: int
    ) -> pa.Table:
        """Encode one run per next-hop node, plus a row of pending reports that any bucket can take."""
        route = self.merge_route
        report_node = route.next_stops(
            np.array([source % route.receivers]), source, hop
        )
        columns = [
            build_list_array(np.array([0, len(reports)]), c.to_numpy())
            for c in reports.columns
        ]
        report_bundle = pa.table(
            [report_node, *columns], ["stop", *reports.column_names]
        )
        encoded = run.encode(route.next_stops(run.stretches.buckets, source, hop))
        return pa.concat_tables([report_bundle, encoded], promote_options="default")

    def _receive(self, batches: Batches) -> tuple[SortedRuns, list[pa.Table]]:
        """Decode a node's incoming runs and duplicate reports.

        Runs are merged whenever the buffer fills, so copies of a common passage do not accumulate
        in memory.
        """
        buffered_runs, reports = [], []
        remaining_capacity = _MAX_UNMERGED_SHARDS * self.shard_bytes
        for batch in batches:
            reports.append(unpack_bundles(batch))
            for row in batch.select(COLUMNS).drop_null().to_pylist():
                buffered_runs.append(row)
                remaining_capacity -= window_count(row)
                if remaining_capacity < 0:
                    merged, duplicates = SortedRuns.decode(
                        self.width, buffered_runs
                    ).merge()
                    reports.append(_build_duplicate_reports(duplicates))
                    buffered_runs = merged.encode(
                        merged.stretches.run_numbers
                    ).to_pylist()
                    remaining_capacity = max(len(merged.suffixes), self.shard_bytes)
        return SortedRuns.decode(self.width, buffered_runs), reports

    def _repeats(
        self, rows: pa.Table, reports: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the reported duplicate windows into spans and return their start and end offsets."""
        offsets = concat_bytes(rows["content"])[1]
        if not len(rows):
            return offsets[:0], offsets[:0]
        positions, counts, backrefs = columns_to_numpy(
            unpack_bundles(reports), "place", "count", "back"
        )
        positions = concat_ranges(positions, counts)
        backrefs = np.repeat(backrefs, counts)
        is_duplicate = np.zeros(offsets[-1], bool)
        is_duplicate[positions[backrefs == 0]] = True
        is_duplicate[positions] = is_duplicate[positions - backrefs]
        duplicates = np.flatnonzero(is_duplicate)

        row_indices = np.searchsorted(offsets, duplicates, "right") - 1
        starts, counts = find_runs(
            row_indices, np.cumsum(np.diff(duplicates, prepend=0) > self.width)
        )
        return duplicates[starts], duplicates[starts + counts - 1] + self.width

    def _excerpts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each excerpt's position, window count, anchor (`bucket << 32 | hash`) and variant."""
        ngram_size = max(1, self.width // 2 - 1)
        max_ngram_offset = self.width - ngram_size
        min_hashes = hashes = window_hashes(data, ngram_size, slice(len(data)))
        covered = 0
        while covered < max_ngram_offset:
            step = min(covered + 1, max_ngram_offset - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        is_valid = valid_window_mask(offsets, self.width)[: len(min_hashes)]
        positions, counts = find_runs(min_hashes, is_valid)
        positions, counts = positions[is_valid[positions]], counts[is_valid[positions]]
        anchors = splitmix64(min_hashes[positions])
        buckets = (anchors >> 32) % (self.shards // _SHARDS_PER_ANCHOR_BUCKET + 1)
        variants = (
            splitmix64(
                3 * hashes[positions]
                + hashes[positions + counts - 1 + max_ngram_offset]
            )
            % _NUM_VARIANTS
        )
        return positions, counts, buckets << 32 | anchors & 0xFFFFFFFF, variants


def _remove_spans(
    doc_ids: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Remove sorted, disjoint spans from the texts delimited by `offsets`."""
    span_offsets = np.searchsorted(begins, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [begins - doc_starts, ends - doc_starts], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([begins, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": build_list_array(span_offsets, spans),
            "kept": split_bytes(
                retained_bytes, offsets - sizes_to_offsets(ends - begins)[span_offsets]
            ),
        }
    )


def _sort_shard_rows(rows: pa.Table) -> pa.Table:
    """Sort a shard deterministically, doc_id first, so byte offsets are stable across stages."""
    return rows.sort_by([(name, "ascending") for name in rows.column_names])


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_runs(values)[0]]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(values, pa.array(value_set)))


def _build_duplicate_reports(
    origins: np.ndarray, backrefs: np.ndarray | None = None
) -> pa.Table:
    """Build run-length encoded reports of `count` duplicate windows starting at offset `place`.

    A window with a nonzero back-reference in `backrefs` is a duplicate only if the window that
    many bytes earlier is also a duplicate.
    """
    backrefs = np.zeros(len(origins), np.int32) if backrefs is None else backrefs
    starts, counts = find_runs(origins - np.arange(len(origins)), backrefs)
    columns = origins[starts] >> 32, origins[starts], counts, backrefs[starts]
    return pa.table(
        [c.astype(np.int32) for c in columns], ["to", "place", "count", "back"]
    )
