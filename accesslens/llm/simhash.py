"""SimHash near-duplicate detection, with candidate pairs from Golay-code fuzzy hashing.

Fingerprints are deduplicated before any comparison, then self-joined on their locality-sensitive
hash (LSH) keys: Spark sorts them by key, and each task streams through its buckets, verifies the
candidate pairs and emits only a spanning forest of the resulting edges.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from accesslens.llm import golay
from accesslens.llm.arrays import (
    Batches,
    flatten_lists,
    list_sizes,
    columns_to_numpy,
    sizes_to_offsets,
    find_runs,
)
from accesslens.llm.bloom import BlockedBloomFilter
from accesslens.llm.columns import (
    lower_ascii,
    stash_columns,
    task_count,
    text_or_empty,
    restore_columns,
    words,
)
from accesslens.llm.components import connected_components, find_local_roots
from accesslens.operators.joins import lookup
from accesslens.operators.ordering import top_per_group
from accesslens.operators.tuning import with_pushdown_barrier
from accesslens.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 1024

_KEYED_SCHEMA = "key bigint, doc_id bigint, fingerprint bigint, agreed bigint"
_VERIFIED_SCHEMA = "doc_id bigint, linked_id bigint, fingerprint bigint, agreed bigint"
_VOTE_BATCH_SIZE = 1 << 15
_FINGERPRINTS_PER_TASK = 200_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. A-Z is
    lowercased. A text shorter than `shingle_words` is a single shingle; one with no words gives 0.
    """
    tokens = col("words")

    def build_shingle(start: Column) -> Column:
        return concat_ws(" ", *(get(tokens, start + i) for i in range(shingle_words)))

    starts = sequence(lit(0), greatest(size(tokens) - shingle_words, lit(0)))
    hashes = when(
        size(tokens) > 0, transform(starts, lambda i: xxhash64(build_shingle(i)))
    )
    df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    df = with_pushdown_barrier(df, "words", words(lower_ascii(col("text"))))
    df = with_pushdown_barrier(df, "hashes", hashes.otherwise(array()))
    majority_udf = arrow_udf(_majority_bits, "bigint")
    return df.select("doc_id", majority_udf("hashes").alias("fingerprint"))


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Null and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    See `link_fingerprints` for how null and duplicate ids are handled.
    """
    with Scratch(docs.sparkSession) as scratch:
        return link_fingerprints(
            scratch.save(compute_fingerprints(docs, shingle_words)), max_distance
        )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Label each (doc_id, fingerprint) row with the smallest doc_id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. A
    bucket larger than `bucket_rows` is split by the pigeonhole principle and reshuffled instead of
    being compared in one task. Rows that share a doc_id are linked. A row with a null doc_id adds
    no edges and gets a null `component_id`.
    """
    if bucket_rows < 2**max_distance:
        raise ValueError(
            f"bucket_rows must be at least {2**max_distance}, got {bucket_rows}"
        )
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    with Scratch(spark) as scratch:
        representatives = scratch.save(
            fingerprints.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        edges = _find_near_duplicate_edges(
            representatives, max_distance, bucket_rows, scratch
        )
        edges = edges.union(
            scratch.save(_find_shared_id_edges(fingerprints, representatives))
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        labels = representatives.join(components, "doc_id", "left").select(
            "fingerprint", coalesce("component_id", "doc_id").alias("label")
        )
        component_id = when(col("doc_id").isNotNull(), col("label")).alias(
            "component_id"
        )
        labelled = lookup(fingerprints, labels, "fingerprint", "left")
        return Scratch(spark).save(
            labelled.select("doc_id", "fingerprint", component_id)
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, unchanged.

    Ties on doc_id are broken by a hash of the text. Rows with a null doc_id are always kept.
    """
    return keep_first_per_group(docs, simhash_groups(docs, shingle_words, max_distance))


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate like `drop_near_duplicates`, using precomputed `groups` (doc_id, component_id).

    A Bloom filter of the ids with rows to drop lets most documents skip the shuffle. Only possible
    matches go through the exact join, so a false positive costs time but never drops a row.
    """
    id_counts = (
        groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "component_id").count()
    )
    duplicates = Scratch(docs.sparkSession).save(
        id_counts.filter("doc_id != component_id OR count > 1")
    )
    df = stash_columns(
        docs, doc_id=col("doc_id").cast("bigint"), version=xxhash64("text")
    )
    df = BlockedBloomFilter.for_broadcast(duplicates.select("doc_id")).probe(
        df, "doc_id"
    )
    is_candidate = col("possible") & col("doc_id").isNotNull()
    ids_to_drop = duplicates.filter("doc_id != component_id").select("doc_id")
    retained = lookup(df.filter(is_candidate), ids_to_drop, "doc_id", "left_anti")
    deduplicated = top_per_group(retained, ["doc_id"], ["version"], 1)
    return restore_columns(df.filter(~is_candidate)).union(
        restore_columns(deduplicated)
    )


def _find_near_duplicate_edges(
    representatives: DataFrame, distance: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Return doc_id edges that connect all distinct fingerprints within Hamming `distance`."""
    # Each fingerprint expands to about 50 rows, so file splits would make the tasks far too large.
    num_partitions = task_count(
        representatives.sparkSession, representatives.count(), _FINGERPRINTS_PER_TASK
    )
    keyed = representatives.repartition(num_partitions, "fingerprint").mapInArrow(
        partial(
            _generate_lsh_keys, golay.build_key_layouts(distance), golay.GolayDecoder()
        ),
        _KEYED_SCHEMA,
    )
    edge_dfs = []
    while True:
        verified = scratch.save(
            keyed.repartition(num_partitions, "key")
            .sortWithinPartitions("key")
            .mapInArrow(
                partial(_verify_buckets, distance, bucket_rows), _VERIFIED_SCHEMA
            )
        )
        edge_dfs.append(verified.select("doc_id", "linked_id"))
        oversized = verified.filter("linked_id IS NULL").drop("linked_id")
        if not oversized.count():
            return reduce(DataFrame.union, edge_dfs)
        keyed = oversized.distinct().mapInArrow(
            partial(_refine_bucket_keys, distance), _KEYED_SCHEMA
        )


def _find_shared_id_edges(
    fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Link each doc_id that has multiple fingerprints to each fingerprint's smallest doc_id."""
    pairs = fingerprints.dropna().distinct()
    shared_ids = pairs.groupBy("doc_id").count().filter("count > 1")
    return (
        pairs.join(shared_ids, "doc_id", "left_semi")
        .join(representatives.withColumnRenamed("doc_id", "linked_id"), "fingerprint")
        .select("doc_id", "linked_id")
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = flatten_lists(hashes).view(np.uint8).reshape(-1, 8)
    sizes = list_sizes(hashes)
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, row_bytes in enumerate(
        np.split(hash_bytes, sizes_to_offsets(sizes)[1:-1])
    ):
        for start in range(0, len(row_bytes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(row_bytes[start : start + _VOTE_BATCH_SIZE]).reshape(
                -1, 64
            )
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * bit_counts > sizes[:, None]).view(np.int64))


def _build_keyed_batch(
    keys: np.ndarray, ids: np.ndarray, fingerprints: np.ndarray, exact_mask: int
) -> pa.RecordBatch:
    """Build a self-join input batch. Fingerprints sharing a key match on the `exact_mask` bits."""
    columns = [keys, ids, fingerprints, np.full(len(keys), exact_mask, np.uint64)]
    names = ["key", "doc_id", "fingerprint", "agreed"]
    return pa.record_batch([column.view(np.int64) for column in columns], names)


def _generate_lsh_keys(
    layouts: list[golay.KeyLayout], decoder: golay.GolayDecoder, batches: Batches
) -> Batches:
    for batch in batches:
        ids, fingerprints = columns_to_numpy(batch, "doc_id", "fingerprint")
        for layout in layouts:
            rows, keys = layout.keys(fingerprints.view(np.uint64), decoder)
            yield _build_keyed_batch(
                keys, ids[rows], fingerprints[rows], layout.exact_mask
            )


def _refine_bucket_keys(distance: int, batches: Batches) -> Batches:
    """Re-key oversized buckets by splitting the bits that may differ into `distance + 1` blocks.

    Any pair within Hamming `distance` matches exactly on at least one block.
    """
    for batch in batches:
        ids, fingerprints, masks = columns_to_numpy(
            batch, "doc_id", "fingerprint", "agreed"
        )
        fingerprints = fingerprints.view(np.uint64)
        masks = masks.view(np.uint64)
        for exact_mask in np.unique(masks).tolist():
            has_mask = masks == exact_mask
            free_bits = [1 << bit for bit in range(64) if not exact_mask >> bit & 1]
            for block in range(distance + 1):
                new_mask = exact_mask | sum(free_bits[block :: distance + 1])
                yield _build_keyed_batch(
                    golay.masked_keys(fingerprints[has_mask], new_mask),
                    ids[has_mask],
                    fingerprints[has_mask],
                    new_mask,
                )


def _verify_buckets(distance: int, bucket_rows: int, batches: Batches) -> Batches:
    """Emit edges from key-sorted rows. Oversized buckets pass through with a null `linked_id`."""
    pending_rows = np.empty((4, 0), np.int64)
    oversized_keys = np.empty(0, np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending_rows,
                columns_to_numpy(batch, "key", "doc_id", "fingerprint", "agreed"),
            ]
        )
        starts, sizes = find_runs(rows[0])
        is_oversized = (sizes > bucket_rows) | np.isin(rows[0, starts], oversized_keys)
        oversized_keys = rows[0, starts[is_oversized]]
        is_passthrough = np.repeat(is_oversized, sizes)
        _, ids, fingerprints, masks = rows[:, is_passthrough]
        yield _build_verified_batch(ids, None, fingerprints, masks)
        in_last_bucket = rows[0] == rows[0, -1]
        yield _find_bucket_edges(rows[:, ~is_passthrough & ~in_last_bucket], distance)
        pending_rows = rows[:, ~is_passthrough & in_last_bucket]
    yield _find_bucket_edges(pending_rows, distance)


def _find_bucket_edges(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    keys, ids, fingerprints, _ = np.ascontiguousarray(rows)
    starts, sizes = find_runs(keys)
    ends = np.repeat(starts + sizes, sizes)
    left = np.arange(len(keys))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < ends[left]]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(diff_bits) <= distance]
        pairs.append([ids[matches], ids[matches + offset]])
    nodes, roots = find_local_roots(*np.hstack(pairs))
    return _build_verified_batch(
        nodes[nodes != roots], roots[nodes != roots], None, None
    )


def _build_verified_batch(
    ids: np.ndarray, *columns: np.ndarray | None
) -> pa.RecordBatch:
    arrays = [
        pa.nulls(len(ids), pa.int64()) if column is None else column
        for column in columns
    ]
    return pa.record_batch(
        [ids, *arrays], ["doc_id", "linked_id", "fingerprint", "agreed"]
    )
