"""Language identification using kernel ridge regression with a string kernel.

The Nystrom method (Williams and Seeger 2001) restricts the regression to the span of a few hundred
landmark passages, so the kernel is only evaluated against those. Each language has a one-vs-rest
regression. Batches of texts are scored within their partition by multiplying their kernel matrix
by the coefficients, so only the training sample is shuffled.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substr,
    when,
    xxhash64,
)

from accesslens.llm.arrays import (
    Batches,
    flatten_lists,
    build_list_array,
    slice_by_bytes,
    whole,
)
from accesslens.llm.columns import stash_columns, text_or_empty, restore_columns
from accesslens.llm.string_kernel import MAX_TEXTS, Landmarks
from accesslens.operators.ordering import top_per_group
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch

UNDETERMINED = "und"

_PORTION_BYTES = 1 << 17
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings for language identification.

    Training samples up to `max_examples` distinct labelled texts and extracts a passage of
    `landmark_chars` characters from `landmarks` of them. Examples and landmarks are split evenly
    across languages, with at least one per language. Examples are not truncated; only their kernel
    values and the landmarks are collected to the driver.
    """

    longest_ngram: int = 4
    landmarks: int = 256
    landmark_chars: int = 1000
    max_examples: int = 12_000
    ridge: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `coefficients` has one row per landmark and one column per language."""

    languages: list[str]
    landmarks: Landmarks
    coefficients: np.ndarray

    @classmethod
    def read(cls, file: Location) -> "LanguageModel":
        """Load a model saved by `write`. Pickle is disabled, so no code from the file is run."""
        arrays = dict(np.load(io.BytesIO(file.read_bytes()), allow_pickle=False))
        languages = json.loads(arrays.pop("languages").item())
        coefficients = arrays.pop("coefficients")
        longest_ngram = arrays.pop("longest").item()
        return cls(languages, Landmarks(longest_ngram, **arrays), coefficients)

    def write(self, file: Location) -> None:
        """Save the model as a new NumPy archive, so other corpora can be labelled consistently."""
        model_fields = {
            "languages": json.dumps(self.languages),
            "coefficients": self.coefficients,
        }
        np.savez_compressed(
            archive := io.BytesIO(), **model_fields, **vars(self.landmarks)
        )
        file.publish(archive.getvalue())

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and score. Ties go to the first language."""
        blocks = [
            block @ self.coefficients
            for block in _iter_kernel_blocks(self.landmarks, texts)
        ]
        outputs = np.vstack([np.empty((0, len(self.languages))), *blocks])
        clipped = outputs.clip(0, 1)
        scores = clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), 1)
        return pa.array(self.languages).take(outputs.argmax(axis=1)), scores


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns of `labelled_df`, ignoring other columns.

    Rows with a null language or no letters are dropped, and the rest are deduplicated. Sampling is
    based on a hash of the text, so the model does not depend on partitioning. If no rows remain,
    the model always predicts `und`.
    """
    valid_df = labelled_df.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    counts = dict(valid_df.groupBy("lang").count().limit(MAX_TEXTS + 1).collect())
    if max(len(counts), settings.landmarks) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} languages and landmarks are supported")
    if not counts:
        empty_landmarks = Landmarks.of(
            pa.array([], pa.string()), settings.longest_ngram
        )
        return LanguageModel([UNDETERMINED], empty_landmarks, np.empty((0, 1)))

    with Scratch(labelled_df.sparkSession) as scratch:
        examples_df = scratch.save(
            _sample_per_language(
                valid_df, counts, max(settings.max_examples // len(counts), 1)
            )
        )
        passages = _sample_landmark_passages(
            examples_df, max(settings.landmarks // len(counts), 1), settings
        )
        landmarks = Landmarks.of(passages, settings.longest_ngram)
        labels, kernel = _compute_kernel_matrix(examples_df, landmarks)
    languages, label_indices = np.unique(labels, return_inverse=True)
    targets = np.eye(len(languages))[label_indices]
    coefficients = fit_nystrom_ridge(
        kernel, landmarks.kernel(passages), targets, settings.ridge
    )
    return LanguageModel(languages.tolist(), landmarks, coefficients)


def fit_nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the `a` that minimises |kernel a - targets|^2 + ridge a' landmark_kernel a.

    Whitening with the eigenvectors of `landmark_kernel` reduces this to ordinary ridge regression
    and drops the null-space directions caused by duplicate landmarks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    regularised_gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularised_gram, features.T @ targets)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` in [0, 1] to each row, based only on its full `text`.

    The score is the highest regression output, clipped to [0, 1] and normalised if the clipped
    outputs sum to more than 1. It is therefore low for texts that are very short, mixed-language
    or in an unknown script. Texts that are null, empty or have no letters get `und` and a score
    of 0. Long texts are processed in chunks, and identical texts get identical results. Empty input
    gives empty output. Existing `lang_pred` and `score` columns are replaced; others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.StructArray.from_arrays(
                broadcast_model.value.predict(texts), ["lang", "score"]
            )

    scored_df = stash_columns(
        docs, best=predict(text_or_empty()), readable=_has_letter(text_or_empty())
    )
    prediction_cols = {
        "lang_pred": when(col("readable"), col("best.lang")).otherwise(UNDETERMINED),
        # Round because the last digits of a matrix product depend on a text's position in its batch.
        "score": when(col("readable"), F.round("best.score", 6)).otherwise(0.0),
    }
    return restore_columns(scored_df.withColumns(prediction_cols), *prediction_cols)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Return the `quota` distinct texts with the lowest hashes per language, ranked by `place`.

    Ranks start at 1. Only texts below a hash threshold are shuffled. If duplicates leave a language
    under its quota, its threshold is raised until the quota is met or all its texts are included.
    """
    hashed_df = df.withColumn("key", xxhash64("text") / 2.0**64 + 0.5)
    thresholds = {lang: (2 * quota + 100) / count for lang, count in counts.items()}
    while True:
        threshold = map_from_arrays(
            lit(list(thresholds)), lit(list(thresholds.values()))
        )[col("lang")]
        candidates_df = hashed_df.filter(col("key") <= threshold).distinct()
        if min(thresholds.values()) >= 1:
            break
        distinct_counts = dict(
            candidates_df.groupBy("lang").agg(count_distinct("key")).collect()
        )
        under_quota = [
            lang
            for lang in thresholds
            if distinct_counts.get(lang, 0) < quota and thresholds[lang] < 1
        ]
        if not under_quota:
            break
        thresholds |= {lang: 8 * thresholds[lang] for lang in under_quota}
    return top_per_group(candidates_df, ["lang"], ["key", "text"], quota)


def _sample_landmark_passages(
    examples_df: DataFrame, per_language: int, settings: LanguageModelSettings
) -> pa.Array:
    """Extract passages at hash-based offsets from each language's first `per_language` examples."""
    num_offsets = greatest(length("text") - settings.landmark_chars + 1, lit(1))
    passage = substr(
        "text", pmod(F.hash("text"), num_offsets) + 1, lit(settings.landmark_chars)
    )
    passages = (
        examples_df.filter(col("place") <= per_language)
        .withColumn("text", passage)
        .toArrow()
    )
    return whole(_sort_examples(passages)["text"])


def _compute_kernel_matrix(
    examples_df: DataFrame, landmarks: Landmarks
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language labels and the kernel matrix, with one row per example."""
    sc = examples_df.sparkSession.sparkContext
    broadcast_landmarks = sc.broadcast(landmarks)

    def compute_kernel_rows(batches: Batches) -> Batches:
        for batch in batches:
            block = np.vstack(
                list(_iter_kernel_blocks(broadcast_landmarks.value, batch["text"]))
            )
            kernel_rows = build_list_array(
                np.arange(len(block) + 1) * block.shape[1], block.ravel().astype("f4")
            )
            yield batch.drop_columns("text").append_column("kernel", kernel_rows)

    texts_df = examples_df.select("lang", "place", "text").repartition(
        sc.defaultParallelism
    )
    table = _sort_examples(
        texts_df.mapInArrow(
            compute_kernel_rows, "lang string, place int, kernel array<float>"
        ).toArrow()
    )
    return table["lang"].to_numpy(), flatten_lists(table["kernel"]).reshape(
        len(table), -1
    )


def _iter_kernel_blocks(landmarks: Landmarks, texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _CHUNK_ROWS):
        chunk = texts[start : start + _CHUNK_ROWS]
        for row_slice in slice_by_bytes(chunk, _PORTION_BYTES):
            yield landmarks.kernel(chunk[row_slice])


def _sort_examples(examples: pa.Table) -> pa.Table:
    return examples.sort_by([("lang", "ascending"), ("place", "ascending")])
