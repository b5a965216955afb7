import random
import string
import tracemalloc
import uuid

import numpy as np
import pytest
from pyspark.sql.functions import col

from accesslens.llm.char_network import CharNetwork, Window, sigmoid
from accesslens.llm.secret_scan import (
    fit_platt_scaling,
    recall_threshold,
    redact_findings,
    scan_secrets,
    train_detector,
    redact_base_secrets,
)
from tests.llm.brute_force import base_secrets
from tests.llm.support import edge_case_texts, prose, table
from tests.support import explain_plan

# All credentials in this file are synthetic test data.
FINDINGS_SCHEMA = "text string, start int, end int, is_secret boolean"
HEX = "0123456789abcdef01234567"


def labelled(seed: int) -> tuple[str, int, int, bool]:
    """Generate a labelled finding. Some can be classified by format, others only by context."""
    rng = random.Random(seed)
    token = "7" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    prefix, value, is_secret = rng.choice(
        [
            ("", f"key_{token}", True),
            ("pwd=", token[:10], True),
            ("video=", token[:10], False),
            ("", str(uuid.UUID(int=rng.getrandbits(128))), False),
            ("", f"/srv/builds/release-{rng.randrange(999)}/output", False),
        ]
    )
    context = f"{prose(seed, rng.randrange(9))} {prefix}"
    return (
        f"{context}{value} {prose(-seed, 3)}",
        len(context),
        len(context + value),
        is_secret,
    )


@pytest.fixture(scope="module")
def detector(spark):
    rows = [*map(labelled, range(1500)), (None, 0, 1, True), ("text", 0, 1, None)]
    return train_detector(table(spark, rows, FINDINGS_SCHEMA), steps=200)


def scan(spark, texts, detector) -> list[list]:
    rows = scan_secrets(table(spark, enumerate(texts)), detector).collect()
    return [row.findings for row in sorted(rows)]


def test_detects_unseen_secrets_with_few_false_positives(spark, detector):
    cases = list(map(labelled, range(5000, 5600)))
    results = scan(spark, [case[0] for case in cases], detector)
    hits = [
        [f[:3] for f in findings] == [("model", *c[1:3])]
        for c, findings in zip(cases, results)
        if c[3]
    ]
    assert np.mean(hits) >= 0.98
    assert (
        np.mean(
            [bool(findings) for case, findings in zip(cases, results) if not case[3]]
        )
        <= 0.02
    )


def test_pattern_findings_are_independent_of_model_predictions(spark, detector):
    texts = [
        *edge_case_texts(),
        f'\U0001f600é Token" : "{HEX}"',
        "passwd=short secret=longer",
        HEX[1:],
    ]
    texts += [
        "token=token=abcdef",
        "token=token:abcdef",
        "ſecret=abcdef to\u212aen=abcdef",
    ]
    texts += [
        "AKIA" + "B" * 15,
        "API_KEY=AKIA" + "B" * 16,
        prose(1, 30_000) + " " + HEX * 900,
    ]
    results = scan(spark, texts, detector)
    base_findings = [
        [f[:3] for f in findings if f.kind != "model"] for findings in results
    ]
    assert base_findings == list(map(base_secrets, texts))
    assert [finding.kind for finding in results[10]] == ["assign", "hex"] and not any(
        results[:10]
    )


def test_gradients_match_finite_differences():
    network = CharNetwork()
    labels = np.array([1.0, 0.0])
    network.weights = {
        name: value.astype(float) + 0.01 for name, value in network.weights.items()
    }
    windows = [Window("pwd=", "aB3dé", " x"), Window("", "report_7", "")]

    def compute_loss() -> float:
        logits = network.logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        delta = 1e-7 * np.random.default_rng(0).normal(size=grad.shape)
        network.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (grad * delta).sum(), rel=1e-2
        ), name
    assert network.logits(windows[1:]) == pytest.approx(network.logits(windows)[1:])


def test_calibration_recovers_true_odds_and_threshold_meets_target_recall():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(len(logits)) < sigmoid(0.3 * logits - 1)
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.3, -1), abs=0.05)
    calibration, holdout = np.array_split(sigmoid(0.3 * logits[labels] - 1), 2)
    assert np.mean(holdout >= recall_threshold(calibration, 0.95)) == pytest.approx(
        0.95, abs=0.015
    )
    assert (
        recall_threshold(np.array([0.9]), 0.99)
        == recall_threshold(np.empty(0), 0.99)
        == 0.5
    )


def test_untrained_detector_uses_only_patterns_and_preserves_extra_columns(
    spark, caplog
):
    untrained = train_detector(table(spark, [], FINDINGS_SCHEMA))
    rows = [(None, f"é token={HEX}.x and pwd=7hJk2Lp9 {HEX}!", "old", "mine")] * 2
    docs = table(spark, rows, "doc_id bigint, text string, findings string, row string")
    scanned_df = scan_secrets(docs, untrained)
    redacted_df = scanned_df.select(
        "row", redact_findings(col("text"), col("findings"))
    )
    assert (
        redacted_df.collect()
        == [("mine", "é token=[SECRET] and pwd=7hJk2Lp9 [SECRET]!")] * 2
    )
    assert (
        "too few labelled findings" in caplog.text
        and "Exchange" not in explain_plan(scanned_df)
    )
    assert scan_secrets(docs.limit(0), untrained).collect() == []


@pytest.mark.parametrize("max_chars", [1, 7, 100])
def test_chunked_logits_match_unchunked_logits(max_chars):
    windows = [Window("key = ", HEX * n, " é"[: n % 3]) for n in range(12)] + [
        Window("", "", "")
    ]
    network = CharNetwork()
    assert network.logits(windows, max_chars) == pytest.approx(
        network.logits(windows), abs=1e-4
    )


def test_long_token_is_scored_without_truncation_in_bounded_memory():
    network, token = CharNetwork(), "A" * 1_000_000
    windows = [Window("", token + suffix, "") for suffix in ("A", "9z+")]
    tracemalloc.start()
    baseline_logit, modified_logit = network.logits(windows)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert baseline_logit != pytest.approx(modified_logit) and peak_bytes < 20 << 20


def test_sql_redaction_removes_all_base_secrets(spark):
    access_key = "AKIA" + "Z" * 16
    texts = [
        f"Token: '{HEX}', passwd=short",
        f"{HEX}apikey=abcdef {access_key}",
        access_key + HEX,
        None,
    ]
    redacted_df = table(spark, enumerate(texts)).select(
        redact_base_secrets(col("text"), "$")
    )
    expected = ["Token: '$', passwd=short", "$pikey=$ $", "$", None]
    assert [text for (text,) in redacted_df.collect()] == expected
