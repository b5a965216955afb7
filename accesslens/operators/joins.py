"""Join strategies for skewed keys and for tables of very different sizes."""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from accesslens.operators.tuning import (
    estimated_bytes,
    fits_broadcast,
    should_use_bloom_filter,
)
from accesslens.session import clone_session
from accesslens.sources.scratch import Scratch

HOT_KEY_FRACTION = 0.002
BLOOM_BITS_PER_KEY = 10
MAX_BLOOM_KEYS = 50_000_000
MAX_BROADCAST_KEYS = 250_000

_SKIP_COUNT_MAX_BYTES = 1 << 20
_SAMPLE_FRACTION = 0.02


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    condition: Column | None = None,
    costly: bool = False,
    keys_from: DataFrame | None = None,
    hash_tasks: int | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` on `keys`, avoiding skew from hot keys.

    A dimension within the session's broadcast threshold is broadcast. A larger one uses a
    shuffle join with salted hot keys, which takes an extra pass to sample the keys of `facts`.
    Set `costly` to materialize `facts` first if it is expensive to recompute, or pass
    `keys_from` to sample a cheaper table instead. `hash_tasks` makes the shuffle join a
    shuffled hash join with that many partitions.
    `how` is inner, left, left_semi or left_anti; `condition` is an additional join predicate.
    """
    keys = [keys] if isinstance(keys, str) else keys
    if fits_broadcast(dimension):
        dimension = broadcast(dimension)
    else:
        if costly:
            facts = Scratch(facts.sparkSession).save(facts)
        sample_source = facts if keys_from is None else keys_from
        facts, dimension = _salt_hot_keys(facts, dimension, keys, sample_source)
        keys = [*keys, "_salt"]
        if hash_tasks:
            facts = facts.repartition(hash_tasks, *keys)
            dimension = dimension.repartition(hash_tasks, *keys).hint("shuffle_hash")
    key_aliases = {key: f"_their_{key}" for key in keys}
    predicates = [col(key) == col(key_aliases[key]) for key in keys]
    if condition is not None:
        predicates.append(condition)
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    )
    return joined.drop("_salt", *key_aliases.values())


def find_missing_rows(
    existing: DataFrame,
    batch: DataFrame,
    keys: list[str],
    deduplicate_keys: bool = False,
) -> DataFrame:
    """Return the rows of `batch` whose `keys` are not in `existing`.

    `existing` is reduced with `prefilter_by_keys` before the shuffle. If it may contain many
    duplicate keys, set `deduplicate_keys` to drop them before the anti-join.
    """
    existing = existing.select(*keys)
    if should_use_bloom_filter(existing) and not fits_broadcast(batch):
        batch = Scratch(batch.sparkSession).save(batch)
    existing = prefilter_by_keys(existing, batch, keys)
    existing_keys = existing.distinct() if deduplicate_keys else existing
    if fits_broadcast(existing) and _exceeds_broadcast_limit(existing):
        existing_keys = existing_keys.hint("merge")
    return batch.join(existing_keys, keys, "left_anti")


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Reduce a large table, before any shuffle, to a superset of the rows with `keys` in `batch`.

    A small batch is broadcast. A larger one is applied as a Bloom filter of up to MAX_BLOOM_KEYS
    keys; beyond that the table is returned unfiltered. This takes an extra pass over `batch`.
    """
    if fits_broadcast(existing):
        return existing
    batch_keys = batch.select(
        *(col(key).cast(existing.schema[key].dataType) for key in keys)
    )
    if fits_broadcast(batch_keys) and not _exceeds_broadcast_limit(batch_keys):
        return existing.join(broadcast(batch_keys), keys, "left_semi")
    return (
        _bloom_semi_join(existing, batch_keys)
        if should_use_bloom_filter(existing)
        else existing
    )


def _exceeds_broadcast_limit(keys_df: DataFrame) -> bool:
    """Check whether `keys_df` has too many rows to broadcast.

    Spark estimates size from compressed bytes, but a broadcast key takes the same memory however
    well it compresses.
    """
    return (
        estimated_bytes(keys_df) > _SKIP_COUNT_MAX_BYTES
        and keys_df.count() > MAX_BROADCAST_KEYS
    )


def _bloom_semi_join(existing: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Semi-join on a hash of the keys, with Spark's runtime Bloom filter applied before the shuffle.

    Spark builds that filter only from a scan with a predicate, and sizes it from the session
    config. The hashes are therefore materialized and counted, and the join runs in a cloned
    session configured for that count.
    """
    spark = existing.sparkSession
    key_hash = xxhash64(*batch_keys.columns).alias("_fingerprint")
    scratch = Scratch(spark)
    hashes = scratch.save(batch_keys.groupBy(key_hash).count())
    if (num_items := hashes.count() + 1) > MAX_BLOOM_KEYS:
        return existing
    bloom_conf = {
        "creationSideThreshold": 32 * MAX_BLOOM_KEYS,
        "applicationSideScanSizeThreshold": 0,
    }
    bloom_conf |= dict.fromkeys(["expectedNumItems", "maxNumItems"], num_items)
    bloom_conf |= dict.fromkeys(
        ["numBits", "maxNumBits"], num_items * BLOOM_BITS_PER_KEY
    )
    bloom_session = clone_session(
        spark,
        {
            f"spark.sql.optimizer.runtime.bloomFilter.{name}": n
            for name, n in bloom_conf.items()
        },
    )
    view_name = f"held_{uuid.uuid4().hex}"
    existing.select("*", key_hash).createGlobalTempView(view_name)
    existing_hashed = bloom_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    matched = existing_hashed.join(
        hashes.filter("count > 0"), "_fingerprint", "left_semi"
    )
    return scratch.save(matched.drop("_fingerprint"))


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: list[str], sample_source: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides, spreading hot-key facts and replicating their dimension rows.

    At most 1 / HOT_KEY_FRACTION hot keys are detected from a sample, which affects only the
    partitioning, never the join result. The salt is derived from a row's first non-key integer
    column, usually its id, and from its input partition, which separates identical rows. Both
    are stable across task retries.
    """
    # Equal values of different types hash differently, so cast both sides to a common type.
    key_types = facts.select(*keys).union(dimension.select(*keys)).dtypes
    key_hash_sql = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in key_types)})"
    )
    sample = sample_source.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
        f"{key_hash_sql} AS key"
    )
    hot_hashes = ", ".join(
        f"{key}L" for key in sample.stat.freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )
    is_hot = expr(f"{key_hash_sql} IN ({hot_hashes})") if hot_hashes else lit(False)
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    int_cols = [
        name
        for name, dtype in facts.dtypes
        if dtype.endswith("int") and name not in keys
    ]
    raw_salt = xxhash64(*keys, *int_cols[:1]) % num_salts + spark_partition_id()
    fact_salt = when(is_hot, pmod(raw_salt, lit(num_salts)).cast("int")).otherwise(0)
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    return (
        facts.withColumn("_salt", fact_salt),
        dimension.withColumn("_salt", explode(sequence(lit(0), max_salt))),
    )
