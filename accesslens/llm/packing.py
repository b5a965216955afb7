"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
lower bound from dual-feasible functions then certifies the partition's sequence count as optimal,
or shows an optimality gap. Partially filled sequences from partitions with a gap are reshuffled
and repacked until the sequence count stops decreasing.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from accesslens.llm.arrays import columns_to_numpy
from accesslens.llm.columns import stash_columns, restore_columns
from accesslens.sources.scratch import Scratch

SEQUENCE_CAPACITY = 1024
PIECES_PER_PARTITION = 16_384
ROUNDING_STEPS = 20

_PLACEMENT_SCHEMA = (
    "piece_no bigint, length bigint, sequence_id bigint, offset bigint, filled bigint, "
    "certified boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_repack_rounds: int | None = None,
) -> DataFrame:
    """Assign each row of `pieces` (length) a `sequence_id` and `offset`, packed contiguously.

    `certified` indicates whether the partition that produced the sequence was proven optimal.
    Duplicate rows are separate pieces, and null lengths count as 0. A length that is negative or
    exceeds `capacity` raises ValueError. Empty input produces empty output. Other columns pass
    through unless their names collide with the new ones. Repacking continues until the sequence
    count stops decreasing, for at most `max_repack_rounds` if given.
    """
    output_scratch = Scratch(spark := pieces.sparkSession)
    length = coalesce(col("length").cast("bigint"), lit(0))
    with Scratch(spark) as scratch:
        indexed_pieces = stash_columns(
            pieces, piece_no=monotonically_increasing_id(), length=length
        )
        indexed_pieces = output_scratch.save(indexed_pieces, compression="zstd")
        num_pending, num_invalid = indexed_pieces.select(
            count_if(col("length") < capacity),
            count_if(~col("length").between(0, capacity)),
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces are not from 0 to {capacity} tokens long"
            )
        # Start with one sequence per piece.
        placements = indexed_pieces.selectExpr(
            "piece_no",
            "length",
            "piece_no AS sequence_id",
            "0L AS offset",
            "length AS filled",
            f"length = {capacity:d} AS certified",
        )
        is_open = ~col("certified") & (col("filled") < capacity)
        is_first_piece = col("piece_no") == col("sequence_id")
        finalised_dfs, num_open_sequences = [], num_pending
        for round_index in count():
            if not num_pending:
                break
            finalised_dfs.append(placements.filter(~is_open))
            num_partitions = -(-num_pending // pieces_per_partition)
            partition_id = pmod(
                xxhash64("sequence_id", lit(round_index)), lit(num_partitions)
            )
            placements = scratch.save(
                placements.filter(is_open)
                .withColumn("partition", partition_id)
                .groupBy("partition")
                .applyInArrow(lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA)
            )
            count_before = num_open_sequences
            count_after, num_pending, num_open_sequences = placements.select(
                count_if(is_first_piece),
                count_if(is_open),
                count_if(is_open & is_first_piece),
            ).first()
            if (
                count_after == count_before
                or num_partitions == 1
                or round_index == max_repack_rounds
            ):
                break
        all_placements = output_scratch.save(
            reduce(DataFrame.unionByName, finalised_dfs, placements).drop("length")
        )
    return restore_columns(
        indexed_pieces.join(all_placements, "piece_no"),
        "sequence_id",
        "offset",
        "certified",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Put each item, longest first, in the fullest bin that has room.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, residual = item, capacity
        if (best_fit_index := bisect_left(residuals, length)) < len(residuals):
            residual = residuals[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - residual
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers 2001).

    A dual-feasible function maps sizes so that any items that fit in a bin still do, so the sum of
    the mapped sizes also gives a bound. This takes the maximum over all compositions of two
    families: one drops items below a threshold and rounds items that leave less free space than
    that up to a full bin; the other rounds sizes down to a few discrete steps.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    steps = np.arange(1, ROUNDING_STEPS + 1)[:, None]
    scaled = sizes * (steps + 1)
    rounded = np.where(
        scaled % capacity == 0, sizes * steps, scaled // capacity * capacity
    )
    mapped_sizes = np.vstack([sizes, rounded])
    capacities = capacity * np.vstack([1, steps])
    cum_weights = np.pad(np.cumsum(mapped_sizes * counts, axis=1), ((0, 0), (1, 0)))
    cum_counts = np.pad(np.cumsum(counts), (1, 0))
    thresholds = np.arange(capacity // 2 + 1)
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    sums = (
        cum_weights[:, high]
        - cum_weights[:, low]
        + capacities * (len(lengths) - cum_counts[high])
    )
    return int((-(-sums // capacities)).max())


def _repack(table: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the existing packing if it uses fewer."""
    columns = columns_to_numpy(
        table.sort_by("piece_no"), "piece_no", "length", "sequence_id", "offset"
    )
    piece_ids, lengths, sequence_ids, offsets = columns
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if len(np.unique(bin_ids)) <= len(np.unique(sequence_ids)):
        sequence_ids = piece_ids[bin_ids]
        offsets = new_offsets
    unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "piece_no": piece_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "filled": np.bincount(inverse, lengths).astype(np.int64)[inverse],
            "certified": np.full(
                len(piece_ids),
                len(unique_ids) <= max(1, bin_count_lower_bound(lengths, capacity)),
            ),
        }
    )
