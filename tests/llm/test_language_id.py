"""Language identification tests on synthetic languages, each built from its own syllables."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from accesslens.llm import string_kernel
from accesslens.llm.language_id import (
    LanguageModel,
    LanguageModelSettings,
    fit_language_model,
    identify_languages,
    fit_nystrom_ridge,
)
from accesslens.llm.string_kernel import Landmarks
from tests.llm.brute_force import presence_kernel
from tests.llm.support import edge_case_texts, prose, table

LABELLED_SCHEMA = "text string, lang string"
# The first two languages use the same letters, so only longer n-grams distinguish them.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "akk oll imm enn uss",
    "cc": "да ни ко ле жу",
    "dd": "山 川 木 水 火",
}
SMALL = LanguageModelSettings(landmarks=32, landmark_chars=80, max_examples=200)


def generate_sentence(lang: str, seed: int, length: int = 12) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


@pytest.fixture(scope="module")
def training():
    rows = [
        (generate_sentence(lang, n), lang)
        for lang in ("aa", "bb", "cc")
        for n in range(400)
    ]
    rare = [(generate_sentence("dd", n), "dd") for n in range(3)]
    return (
        rows + rare[:1] * 2000 + rare + [("ka lo", None), (None, "ee"), ("123", "ee")]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(table(spark, training, LABELLED_SCHEMA), SMALL)


@pytest.mark.parametrize(
    "common_ngrams, chars_at_once", [(0, 1 << 18), (20, 37), (10**6, 1000)]
)
def test_kernel_matches_brute_force(monkeypatch, common_ngrams, chars_at_once):
    monkeypatch.setattr(string_kernel, "_CHARS_AT_ONCE", chars_at_once)
    texts = [
        prose(1),
        prose(2, 400),
        "",
        "42 !",
        "a",
        "İ ΣΑΣ é \U00020000",
        "A,  b\tA b",
    ]
    landmarks = Landmarks.of(pa.array(texts[::2] + texts[5:6]), 4, common_ngrams)
    expected = [
        [presence_kernel(a, b, 4) for b in texts[::2] + texts[5:6]] for a in texts
    ]
    assert landmarks.kernel(pa.array(texts)) == pytest.approx(np.array(expected))


def test_nystrom_ridge_is_exact_when_all_examples_are_landmarks():
    texts = pa.array([prose(n % 18, 8) for n in range(20)])
    kernel = Landmarks.of(texts, 3).kernel(texts)
    targets = np.eye(2)[np.arange(20) % 2]
    exact = kernel @ np.linalg.solve(kernel + 0.1 * np.eye(20), targets)
    assert kernel @ fit_nystrom_ridge(kernel, kernel, targets, 0.1) == pytest.approx(
        exact
    )


def test_identifies_unseen_texts_despite_duplicate_training_examples(spark, model):
    unseen = [
        (generate_sentence(lang, -n), lang)
        for lang in SYLLABLES
        for n in range(1000, 1100)
    ]
    rows = identify_languages(table(spark, unseen, LABELLED_SCHEMA), model).collect()
    assert model.languages == list(SYLLABLES) and len(model.coefficients) == 3 * 8 + 3
    assert all(row.lang_pred == row.lang and 0.3 < row.score <= 1 for row in rows)


def test_model_is_independent_of_partitioning(spark, training, model):
    refitted = fit_language_model(
        table(spark, training[::-1], LABELLED_SCHEMA, partitions=1), SMALL
    )
    assert np.array_equal(refitted.coefficients, model.coefficients)


def test_reloaded_model_gives_same_predictions(spark, model, work):
    model.write(work / "model.npz")
    reloaded = LanguageModel.read(work / "model.npz")
    docs = table(
        spark,
        [(generate_sentence(lang, -1), lang) for lang in SYLLABLES],
        LABELLED_SCHEMA,
    )
    assert (
        identify_languages(docs, reloaded).collect()
        == identify_languages(docs, model).collect()
    )


def test_predict_reads_to_end_of_long_text_in_bounded_memory(model):
    text = "0 x " * 1_000_000 + generate_sentence("cc", 0, 50)
    tracemalloc.start()
    languages, _ = model.predict(pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert languages.to_pylist() == ["cc"] and peak < 30 * len(text)


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    texts = [*edge_case_texts(), "12 + 3 ́", "ελληνικά"]
    schema = "text string, best string, score string"
    docs = table(spark, [(text, "mine", "mine") for text in texts], schema)
    rows = identify_languages(docs, model).collect()
    assert [row.text for row in rows] == texts and {row.best for row in rows} == {
        "mine"
    }
    assert [n for n, row in enumerate(rows) if row.lang_pred == "und"] == [0, 1, 2, 10]
    assert rows[8] == rows[9] and all(rows[n].score == 0 for n in (0, 1, 2, 10, 11))


def test_predicts_undetermined_without_labelled_examples(spark):
    model = fit_language_model(table(spark, [("ka lo", None)], LABELLED_SCHEMA))
    docs = table(spark, [("ka lo",)], "text string")
    assert identify_languages(docs, model).collect() == [("ka lo", "und", 0.0)]
    assert identify_languages(docs.limit(0), model).collect() == []
