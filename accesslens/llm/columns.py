"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_STASH_PREFIX = "stashed_"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stash_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, prefixing all existing column names to avoid collisions."""
    stashed_names = (_STASH_PREFIX + name for name in df.columns)
    return df.select("*", *(c.alias(name) for name, c in columns.items())).toDF(
        *stashed_names, *columns
    )


def restore_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the stashed columns and keep `extra_cols`, which replace any with the same name."""
    restored = {}
    for stashed_name in (name for name in df.columns if name.startswith(_STASH_PREFIX)):
        name = stashed_name.removeprefix(_STASH_PREFIX)
        restored[name.lower()] = col(f"`{stashed_name.replace('`', '``')}`").alias(name)
    return df.select(*(restored | {name: col(name) for name in extra_cols}).values())


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest hash of `keys`, regardless of partitioning.

    A plain top-k would send `max_rows` rows from every task to a single task. To avoid that, count
    the rows first and prefilter by hash to about twice the requested number.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash).limit(max_rows)


def task_count(spark: SparkSession, total: int, per_task: int) -> int:
    """Return ceil(total / per_task) or the shuffle partition count, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // per_task)
    )
