"""A blocked Bloom filter stored as a small table, built by an aggregation and probed by a join.

Each key hashes to one block of eight 64-bit words, the size of a cache line, and to one bit in each
word (Putze et al. 2007). A probe therefore needs a single row of the table.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from accesslens.operators.joins import lookup
from accesslens.sources.scratch import Scratch

WORDS = 8
BITS_PER_KEY = 12
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `size` blocks. `blocks` has one row per block with at least one bit set."""

    blocks: DataFrame
    size: int
    max_blocks: int = MAX_BLOCKS

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        bits_per_key: float = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame, which is scanned twice.

        The filter size scales with the key count to keep the false positive rate constant.
        """
        size = int(keys_df.count() * bits_per_key) // (64 * WORDS) + 1
        block, masks = _get_block_and_masks(keys_df[0], size)
        word_aggs = [bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(masks)]
        blocks_df = keys_df.groupBy(block.alias("block")).agg(*word_aggs)
        return cls(Scratch(keys_df.sparkSession).save(blocks_df), size, max_blocks)

    @classmethod
    def for_broadcast(cls, keys_df: DataFrame) -> "BlockedBloomFilter":
        """Build a filter small enough to broadcast, so that probing needs no shuffle.

        The size is capped at MAX_BLOCKS, after which more keys raise the false positive rate.
        """
        max_bits_per_key = (MAX_BLOCKS - 1) * 64 * WORDS / max(keys_df.count(), 1)
        return cls.build(keys_df, min(BITS_PER_KEY, max_bits_per_key))

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a `possible` column, which is false only if the value in `key` was never inserted.

        A filter of up to `max_blocks` blocks (64 bytes each) is broadcast. A larger one stays
        partitioned by block, and the rows are shuffled to the matching partitions.
        """
        block, masks = _get_block_and_masks(col(key), self.size)
        word_cols = [f"word_{i}" for i in range(WORDS)]
        all_set = reduce(
            and_, (mask.bitwiseAND(col(w)) != 0 for w, mask in zip(word_cols, masks))
        )
        keyed_df = rows.withColumn("block", block)
        if self.size <= self.max_blocks:
            joined_df = keyed_df.join(broadcast(self.blocks), "block", "left")
        else:
            joined_df = lookup(keyed_df, self.blocks, "block", "left", costly=True)
        return joined_df.withColumn("possible", all_set.eqNullSafe(True)).drop(
            "block", *word_cols
        )


def _get_block_and_masks(key: Column, size: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit mask for each word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(xxhash64(key_hash), 6 * word).bitwiseAND(63) for word in range(WORDS)
    )
    masks = [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return pmod(key_hash, lit(size)), masks
