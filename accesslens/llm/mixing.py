"""Mix sources according to target weights, truncating each at its exact token budget.

Each document gets a pseudorandom hash key. Keys are uniformly distributed, so equal-width ranges
hold similar document counts and a large source is sorted across many tasks. A document's offset in
its source is the total size of the preceding ranges plus a running sum within its own range.
Implemented entirely in Spark SQL.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from accesslens.llm.columns import (
    SPACE,
    WORD,
    stash_columns,
    text_or_empty,
    restore_columns,
    words,
)
from accesslens.operators.joins import lookup
from accesslens.operators.tuning import with_pushdown_barrier
from accesslens.sources.scratch import Scratch, releasing_scratch

MAX_EPOCHS = 3

_RANGES_PER_PARTITION = 4


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Return the weight for each source name, defaulting to 0 for unlisted sources."""
    weight = lit(0.0)
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return weight


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.size(words(text_or_empty())).cast("bigint")


def compute_source_targets(
    sources: DataFrame,
    weight: Column,
    total: int | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add a `target` column to `sources` (source, source_size) with each one's share of `total`.

    `total` defaults to the sum of all source sizes. Targets are capped at `max_epochs` times the
    source size, and the excess is redistributed by weight (water-filling). Sources saturate in
    order of their cap-to-weight ratio. Each position in that order gives a candidate level for the
    unsaturated sources, and the true level is the maximum, so no iteration is needed.
    """
    weighted = sources.withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * max_epochs,
        }
    )
    asc_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.orderBy(
        try_divide("cap", "weight").desc_nulls_first(), desc("source")
    )
    budget = F.sum("source_size").over(global_window) if total is None else lit(total)
    remaining = budget - coalesce(F.sum("cap").over(preceding_window), lit(0))
    levels = weighted.withColumn(
        "level", try_divide(remaining, F.sum("weight").over(desc_window))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    target = least(col("cap"), level * col("weight"))
    return levels.select(*sources.columns, target.alias("target"))


def plan_mix(
    doc_sizes: DataFrame,
    weight: Column,
    total: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `taken` (tokens) to `doc_sizes` (doc_id, source, size).

    `weight` is an expression over `source` and `source_size`, such as `named_weights(...)`; null
    or negative means 0. A source's budget is its rounded target. Each source is sampled in full
    epochs and then in key order up to the budget, so at most one of its documents is truncated.

    Null sources form their own group, and null sizes count as 0. Rows with a null or duplicate
    doc_id are included. Other columns pass through unless their names collide with the new ones.
    `doc_sizes` is scanned twice, and the result is deterministic. Very long documents are truncated
    like any other, and empty input produces empty output.
    """
    spark = doc_sizes.sparkSession
    num_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    size = greatest(col("size").cast("bigint"), lit(0))
    # Wrap the source in a struct to get a null-safe join key.
    keyed = stash_columns(
        doc_sizes, origin=struct("source"), size=size, key=_sampling_hash(seed, size)
    ).withColumn("range", shiftright("key", 64 - num_ranges.bit_length()))
    with Scratch(spark) as scratch:
        range_sizes = scratch.save(
            keyed.groupBy("origin", "range").agg(F.sum("size").alias("size"))
        )
        sources = range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = compute_source_targets(
            sources.select("*", "origin.source"), weight, total, max_epochs
        )
        range_end = F.sum("size").over(Window.partitionBy("origin").orderBy("range"))
        range_offsets = Scratch(spark).save(
            range_sizes.select(
                "origin", "range", (range_end - col("size")).alias("range_start")
            ).join(targets.drop("source"), "origin")
        )
    range_window = Window.partitionBy("origin", "range").orderBy("key", "size")
    running_size = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    plan = (
        keyed.join(range_offsets, ["origin", "range"])
        .withColumn("before", col("range_start") + running_size - col("size"))
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn("left", expr("budget - epochs * source_size - before"))
        .withColumn("taken", expr("epochs * size + least(size, greatest(left, 0))"))
    )
    return restore_columns(plan, "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame,
    weight: Column,
    total: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` (doc_id, source, text) according to `plan_mix`, using word counts as sizes.

    Each row is emitted once per epoch that includes it, with the same doc_id. If a budget runs out
    mid-document, that copy is truncated after the last sampled word. Documents without words are
    dropped. The plan uses only sizes, so each document just needs a lookup of its source's cutoff.
    """
    required_cols = {name: col(name) for name in ("doc_id", "source", "text")}
    df = stash_columns(docs, **required_cols, origin=struct("source"))
    output_scratch = Scratch(docs.sparkSession)
    with releasing_scratch():
        doc_sizes = df.select("doc_id", "source", word_count().alias("size"))
        plan = plan_mix(
            Scratch(output_scratch.spark).save(doc_sizes),
            weight,
            total,
            max_epochs,
            seed,
        )
        cutoffs = output_scratch.save(_compute_epoch_cutoffs(plan, seed))
    df = with_pushdown_barrier(lookup(df, cutoffs, "origin"), "size", word_count())
    # Only duplicates of the cutoff row need a shuffle, to split the remaining budget among them.
    is_cutoff_doc = col("doc_id").eqNullSafe(col("cut.place.doc_id"))
    tie_index = (
        row_number().over(Window.partitionBy("origin", "size").orderBy("text")) - 1
    )
    cutoff_docs = df.filter(is_cutoff_doc).withColumn("earlier", tie_index)
    partial_epoch_words = (
        when(_sort_key(seed) < col("cut.place"), col("size"))
        .when(_sort_key(seed) > col("cut.place"), 0)
        .otherwise(expr("least(size, greatest(cut.left - earlier * size, 0))"))
    )
    copies = (
        cutoff_docs.union(df.filter(~is_cutoff_doc).withColumn("earlier", lit(0)))
        .withColumn("taken", col("cut.epochs") * col("size") + partial_epoch_words)
        .filter("taken > 0")
        .withColumn("wanted", explode(sequence("taken", lit(1), -col("size"))))
    )
    words_with_spaces = regexp_extract_all("text", lit(rf"\G{SPACE}*+{WORD}"), 0)
    prefix = array_join(F.slice(words_with_spaces, 1, col("wanted").cast("int")), "")
    text = when(col("wanted") < col("size"), prefix).otherwise(col("text"))
    return restore_columns(copies.withColumn("text", text), "text")


def _sampling_hash(seed: int, size: Column) -> Column:
    return xxhash64(lit(seed), col("doc_id"), size)


def _sort_key(seed: int) -> Column:
    return struct(_sampling_hash(seed, col("size")).alias("key"), "size", "doc_id")


def _compute_epoch_cutoffs(plan: DataFrame, seed: int) -> DataFrame:
    """Return each source's full `epochs`, cutoff sort key (`place`) and budget `left` there."""
    epochs = expr("bigint(round(target)) div source_size")
    return (
        plan.filter("size > 0")
        .withColumns(
            {"origin": struct("source"), "place": _sort_key(seed), "epochs": epochs}
        )
        .groupBy("origin", "place", "epochs")
        .agg(expr("sum(taken - epochs * size) AS left"), F.sum("size").alias("whole"))
        .filter("left < whole")
        .groupBy("origin")
        .agg(F.min(struct("place", "epochs", "left")).alias("cut"))
    )
