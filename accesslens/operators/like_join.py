"""Match many LIKE patterns against many strings using an equi-join.

A string can only match a pattern if it starts with the pattern's literal prefix and contains
every q-gram of the literal segments between its wildcards. Each pattern is indexed by the rarest
of those join keys, and is evaluated only against strings that have that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, like

from accesslens.functions.arrays import bind_sql
from accesslens.operators.joins import lookup
from accesslens.operators.tuning import estimated_bytes
from accesslens.sources.scratch import Scratch

GRAM = 5
# A literal prefix is truncated to one of these lengths.
START_LENGTHS = (1, 4, 8, 16, 32)

_SAMPLED_BYTES = 16 << 20
_LITERAL = r"(?s)(?:[^%_\\]|\\.)"


def pattern_keys(pattern: str) -> str:
    """Build SQL for the (size, text) join keys that every match of a pattern must have.

    Prefix keys have a negative size, and the longest prefix, if any, comes last. A literal segment
    shorter than a q-gram is used only if there is no longer one. A wildcard-only pattern gets the
    empty key, which every string has.
    """
    literals = f"regexp_extract_all({pattern}, r'{_LITERAL}*+', 0)"
    segments = (
        rf"transform({literals}, piece -> regexp_replace(piece, r'(?s)\\(.)', '$1'))"
    )
    size = f"least({GRAM}, array_max(transform(pieces, piece -> length(piece))))"
    prefixes = ", ".join(
        _text_keys_sql("pieces[0]", -length) for length in START_LENGTHS
    )
    prefixes = f"filter(concat({prefixes}), start -> length(start.text) = -start.size)"
    qgrams = f"flatten(transform(pieces, piece -> {_text_keys_sql('piece', 'size')}))"
    return bind_sql(f"concat({qgrams}, {prefixes})", pieces=segments, size=size)


def like_join(
    df: DataFrame,
    column: str,
    patterns: DataFrame,
    key_sizes: list[int],
    use_rarest_key: bool = True,
) -> DataFrame:
    """Return each row of `df` once for every distinct LIKE `pattern` that its `column` matches.

    `patterns` must have a `keys` column built with `pattern_keys`. Key frequency is estimated from
    a sample of `df` and affects only the candidate pairs, never the result. That pass is not
    worthwhile for a few patterns, so without `use_rarest_key` each pattern uses its last key.
    `key_sizes` must include the size of every key that can be chosen, as only keys of those
    sizes are generated for `df`.
    """
    text_keys_sql = f"concat({', '.join(_text_keys_sql(column, size) for size in key_sizes or [0])})"

    def explode_keys(input_df: DataFrame, keys_sql: str = text_keys_sql) -> DataFrame:
        return input_df.selectExpr(
            "*", f"inline_outer({keys_sql}) AS (key_size, key_text)"
        )

    join_keys = ["key_size", "key_text"]
    pattern_index = explode_keys(
        patterns, "keys" if use_rarest_key else "slice(keys, -1, 1)"
    )
    pattern_index = pattern_index.select("pattern", *join_keys).distinct()
    if use_rarest_key:
        sample = df.sample(
            min(1.0, _SAMPLED_BYTES / max(estimated_bytes(df), 1)), seed=0
        )
        rarest_key_sql = (
            "min(struct(nvl(count, 0), -abs(key_size), key_size, key_text)) AS rarest"
        )
        pattern_index = Scratch(df.sparkSession).save(
            pattern_index.join(
                explode_keys(sample).groupBy(*join_keys).count(), join_keys, "left"
            )
            .groupBy("pattern")
            .agg(expr(rarest_key_sql))
            .select("pattern", "rarest.key_size", "rarest.key_text")
        )
    return lookup(
        explode_keys(df), pattern_index, join_keys, condition=like(column, "pattern")
    ).drop(*join_keys)


def _text_keys_sql(text: str, size: int | str) -> str:
    """Build SQL for a string's join keys: its prefix if `size` <= 0, else its distinct q-grams."""
    if isinstance(size, int) and size <= 0:
        return (
            f"array(named_struct('size', {size}, 'text', substr({text}, 1, {-size})))"
        )
    qgrams = (
        f"array_distinct(regexp_extract_all({text}, '(?s)(?=(.{{' || {size} || '}}))'))"
    )
    return f"transform({qgrams}, found -> named_struct('size', {size}, 'text', found))"
