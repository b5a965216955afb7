"""Quality filtering by a document's likelihood ratio between trusted text and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al. 2023). One scan
counts the n-grams and a second scores each document map-side; only the counts are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit

from accesslens.llm.arrays import (
    Batches,
    concat_bytes,
    list_sizes,
    columns_to_numpy,
    slice_by_bytes,
    splitmix64,
)
from accesslens.llm.columns import (
    WORD,
    bounded_sample,
    stash_columns,
    text_or_empty,
    restore_columns,
)

BUCKETS = 1 << 16
MAX_TRUSTED_DOCS = 2_000_000
RAW_SHARE = 0.05
PSEUDO_COUNT = 10
MIN_SCORE = -0.15
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_PORTION_BYTES = 1 << 19
_HASH_BASE = 0x9E3779B97F4A7C15
# Character class of each byte: 0 for whitespace, 1 for letters and digits, 2 for punctuation.
_BYTE_KIND = np.array(
    [
        0 if b.isspace() else 1 if b.isalnum() else 2
        for b in map(int.to_bytes, range(128))
    ]
    + [1] * 128,
    np.uint8,
)


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> np.ndarray:
    """Estimate log(P_trusted / P_raw) for each n-gram hash bucket.

    The raw model is fitted on all `docs` (doc_id, text). The trusted model is fitted on those whose
    doc_id is in `trusted`, hash-sampled to at most `max_trusted` ids so that they can be broadcast.
    All log ratios are 0 if there is no trusted text. Duplicates count once per occurrence.
    """
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    sampled_ids = bounded_sample(trusted_ids, max_trusted, "doc_id").withColumn(
        "mark", lit(True)
    )
    totals = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids), "doc_id", "left")
        .select("text", col("mark").isNotNull().alias("trusted"))
        .mapInArrow(
            partial(_count_ngrams, buckets), "bucket bigint, raw bigint, trusted bigint"
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    counts = np.zeros((2, buckets))
    counts[:, totals["bucket"].to_numpy()] = columns_to_numpy(totals, "raw", "trusted")
    return smoothed_log_ratios(*counts)


def smoothed_log_ratios(
    raw_counts: np.ndarray, trusted_counts: np.ndarray
) -> np.ndarray:
    """Compute the smoothed log ratios of two multinomials from their counts.

    Both are scaled to the same total before PSEUDO_COUNT is added, so sparse buckets score about 0;
    otherwise every unlabelled document would be penalized for its rare words. The trusted model is
    also interpolated with the raw model by RAW_SHARE, to bound the penalty from any single n-gram.
    """
    raw_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    trusted_counts = (1 - RAW_SHARE) * trusted_counts + RAW_SHARE * raw_counts
    return np.log((trusted_counts + PSEUDO_COUNT) / (raw_counts + PSEUDO_COUNT))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add counts, a `score` and a `kept` flag to every row of `docs`, based only on its `text`.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and SYMBOLS.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by a five-word window that occurs more than once in the text.
    - `base_failed`: there are fewer than MIN_WORDS words, or over MAX_REPEAT_PERCENT are repeats.
    - `score`: the mean log ratio of the text's n-grams, or 0 if it has none.
    - `kept`: the document passes the base rules and scores at least `min_score`.

    Null text is treated as empty and therefore fails. Identical texts get identical results
    regardless of partitioning, and long texts are not truncated. Empty input gives empty output.
    Other columns pass through unless their names collide with the new ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in COUNT_COLUMNS), "score double"])
    )
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            metrics = [
                _compute_quality_metrics(texts[chunk], model.value)
                for chunk in slice_by_bytes(texts, _PORTION_BYTES)
            ]
            yield pa.concat_arrays(metrics)

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    scored_docs = (
        stash_columns(docs, measures=compute_metrics(text_or_empty()))
        .select("*", "measures.*")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("score") >= min_score))
    )
    return restore_columns(scored_docs, *COUNT_COLUMNS, "base_failed", "kept", "score")


def filter_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Fit the model on `docs` and return the rows that `score_quality` keeps, unchanged."""
    texts = stash_columns(docs, text=col("text"))
    return restore_columns(
        score_quality(texts, fit_log_ratios(docs, trusted), min_score).where("kept")
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and bucket of every unigram and bigram. Punctuation runs count as tokens."""
    data, offsets = concat_bytes(texts)
    byte_kinds = _BYTE_KIND[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    powers = np.cumprod(np.full(sizes.max(initial=0), _HASH_BASE, np.uint64))
    terms = powers[np.arange(len(data)) - np.repeat(starts, sizes)] * data
    is_token = byte_kinds[starts] != 0
    unigrams = splitmix64(np.add.reduceat(terms, starts)[is_token])
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts[is_token], offsets))
    )
    is_same_row = rows[1:] == rows[:-1]
    bigrams = splitmix64(unigrams[:-1] * np.uint64(_HASH_BASE) + unigrams[1:])[
        is_same_row
    ]
    hashes = np.concatenate([unigrams, bigrams])
    return np.concatenate([rows, rows[1:][is_same_row]]), (hashes % buckets).astype(
        np.int64
    )


def _count_ngrams(buckets: int, batches: Batches) -> Batches:
    raw_counts, trusted_counts = np.zeros((2, buckets), np.int64)
    for batch in batches:
        (is_trusted,) = columns_to_numpy(batch, "trusted")
        for chunk in slice_by_bytes(batch["text"], _PORTION_BYTES):
            rows, bucket_ids = _hash_ngrams(batch["text"][chunk], buckets)
            raw_counts += np.bincount(bucket_ids, minlength=buckets)
            trusted_counts += np.bincount(
                bucket_ids[is_trusted[chunk][rows]], minlength=buckets
            )
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "trusted": trusted_counts[nonzero],
        }
    )


def _factorize_parts(
    parts: pa.ListArray, mask: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row of each part selected by `mask`, and an id for its (row, value) pair."""
    rows = np.repeat(np.arange(len(parts)), list_sizes(parts))[np.asarray(mask)]
    codes = parts.flatten().filter(mask).dictionary_encode().indices.to_numpy()
    return rows, pd.factorize(rows << 32 | codes)[0]


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    window_ids = word_ids
    for shift in range(1, REPEAT_WINDOW):
        window_ids = pd.factorize(window_ids[:-1] << 32 | word_ids[shift:])[0]
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shift : shift + len(is_repeated)] |= is_repeated
    return is_covered


def _compute_quality_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    sum_by_row = partial(np.bincount, minlength=len(texts))
    parts = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(parts.flatten()).to_numpy()
    word_rows, word_ids = _factorize_parts(parts, pa.array(lengths > 0))
    parts = pc.split_pattern(texts, "\n")
    line_rows, line_ids = _factorize_parts(
        parts, pc.match_substring_regex(parts.flatten(), WORD)
    )
    data, offsets = concat_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    ngram_rows, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    metrics = [
        sum_by_row(word_rows),
        sum_by_row(word_rows, lengths[lengths > 0]).astype(np.int64),
        np.diff(np.searchsorted(symbol_positions, offsets)),
        sum_by_row(line_rows[pd.Index(line_ids).duplicated()]),
        sum_by_row(word_rows[_in_repeated_window(word_ids)]),
        sum_by_row(ngram_rows, log_ratios[bucket_ids])
        / np.maximum(sum_by_row(ngram_rows), 1),
    ]
    return pa.StructArray.from_arrays(metrics, [*COUNT_COLUMNS, "score"])
