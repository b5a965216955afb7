"""Finding credentials in texts, by fixed patterns and by a character network.

The patterns' findings always count. Loose patterns propose further candidates, and the network
judges each in its context. It learns from a bounded sample of labelled findings; its scores are
calibrated, and its thresholds set for a required recall, on findings that it did not learn from.
"""

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
    xxhash64,
)

from accesslens.llm.arrays import slice_by_bytes
from accesslens.llm.char_network import CharNetwork, Window, sigmoid
from accesslens.llm.columns import (
    bounded_sample,
    stash_columns,
    text_or_empty,
    restore_columns,
)

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
# Each kind's pattern, whose last group is the secret, and the secret's least length.
BASE_KINDS = {
    "assign": (f"{_ASSIGNMENT_PATTERN}({_VALUE_CHAR}+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MODEL_KIND = "model"
# Candidates are values given to any name, and long tokens that are more than a plain word.
CANDIDATE_PATTERNS = [
    r"""[:=]\x20*["']?([A-Za-z0-9+_!#$%&*-][A-Za-z0-9+/_.!#$%&*-]{4,}[A-Za-z0-9+/_!#$%&*-]=*)""",
    r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*)",
]
CONTEXT_CHARS_BEFORE = 32
CONTEXT_CHARS_AFTER = 12
MAX_FINDINGS = 12_000
MIN_RECALL = 0.99
TRAINING_STEPS = 400

_KIND_ORDER = [*BASE_KINDS, MODEL_KIND]
_DIGIT_OR_CAMEL_CASE = r"[0-9]|[a-z][A-Z]"
_FINDING_FIELDS = (
    "kind: string, start: bigint, end: bigint, probability: double, match_start: bigint"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class SecretDetector:
    """A network, the slope and shift that turn its logits into log-odds, and two thresholds.

    The first is for candidates on their own and the second for those that follow `:` or `=`.
    """

    network: CharNetwork
    calibration: tuple[float, float]
    thresholds: tuple[float, float]

    def judge(self, windows: list[Window]) -> tuple[np.ndarray, np.ndarray]:
        """Each window's probability of holding a secret, and whether that is enough."""
        chances = sigmoid(np.polyval(self.calibration, self.network.logits(windows)))
        return chances, chances >= np.take(
            self.thresholds, _follows_assignment(windows)
        )


def train_detector(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_findings: int = MAX_FINDINGS,
    steps: int = TRAINING_STEPS,
) -> SecretDetector:
    """Learn from `findings` (text, start, end, is_secret), in code points with `end` exclusive.

    A hash-random sample of at most `max_findings` distinct ones is collected, leaving out those
    with a null. A quarter of the values is held out, for calibration by Platt's method and for
    thresholds that let `min_recall` of like secrets through. No threshold is above one half. If
    either part lacks secrets or non-secrets, the detector accepts nothing, and a warning says so.
    """
    text = text_or_empty()
    start = col("start").cast("int")
    end = col("end").cast("int")
    first = greatest(start - CONTEXT_CHARS_BEFORE, lit(0))
    examples = findings.dropna(subset=["text", "start", "end", "is_secret"]).select(
        substr(text, first + 1, start - first).alias("before"),
        substr(text, start + 1, end - start).alias("span"),
        substr(text, end + 1, lit(CONTEXT_CHARS_AFTER)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    sample = bounded_sample(examples.distinct(), max_findings, *examples.columns)
    rows = sample.withColumn("held_out", xxhash64("span") % 4 == 0).collect()

    def part(held_out: bool) -> tuple[list[Window], np.ndarray]:
        own = [row for row in rows if row.held_out == held_out]
        return [Window(*row[:3]) for row in own], np.array(
            [row.is_secret for row in own]
        )

    network = CharNetwork()
    if len({(row.held_out, row.is_secret) for row in rows}) < 4:
        logging.getLogger(__name__).warning(
            "too few labelled findings: only patterns will count"
        )
        return SecretDetector(network, (0.0, 0.0), (np.inf, np.inf))
    network.fit(*part(held_out=False), steps)
    windows, labels = part(held_out=True)
    logits = network.logits(windows)
    calibration = fit_platt_scaling(logits, labels)
    chances = sigmoid(np.polyval(calibration, logits))
    assigned = _follows_assignment(windows)
    thresholds = (
        recall_threshold(chances[labels & (assigned == a)], min_recall) for a in (0, 1)
    )
    return SecretDetector(network, calibration, tuple(thresholds))


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and shift of a logistic fit to slightly softened labels (Platt 1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([logits, np.ones(len(logits))])
    fit = np.zeros(2)
    for _ in range(50):
        chances = sigmoid(design @ fit)
        curvature = design.T * (chances * (1 - chances)) @ design + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curvature, design.T @ (chances - targets)) / 2
    return tuple(fit.tolist())


def recall_threshold(chances: np.ndarray, min_recall: float) -> float:
    """The highest threshold up to one half that a new secret passes with chance `min_recall`.

    A new secret is equally likely to fall in any gap between the sorted chances of known ones.
    With too few of those to tell, the lowest is taken.
    """
    missed = max(int((1 - min_recall) * (len(chances) + 1)), 1)
    return float(np.sort(chances)[missed - 1 : missed].min(initial=0.5))


def scan_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Add to every row of `docs` the `findings` in its whole `text`, without any shuffle.

    Each has a `kind`, a `start` and exclusive `end` in code points, and the network's
    `probability`. They are ordered by start, then by kind as in BASE_KINDS. Findings of different
    base kinds may overlap; the network adds only what none of them covers. A null text has none.
    Equal texts get equal findings, and a task needs a few times the size of its longest one. An
    empty table stays empty. Other columns pass through, except one named `findings`.

    `start` is that of the secret itself. `match_start` is where the whole match of a base pattern
    begins: at the name for an assignment, and at `start` for every other finding.
    """

    @arrow_udf(f"array<struct<{_FINDING_FIELDS}>>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.concat_arrays(
                [
                    _scan_texts(texts[p], detector)
                    for p in slice_by_bytes(texts, 1 << 20)
                ]
            )

    return restore_columns(
        stash_columns(docs, findings=scan(text_or_empty())), "findings"
    )


def redact_findings(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """`text` with `mark` in place of each stretch that its `findings` cover."""

    def step(done: Column, finding: Column) -> Column:
        gap = substr(
            text, done["end"] + 1, (finding["start"] - done["end"]).cast("int")
        )
        overlaps = finding["start"] < done["end"]
        longer = when(overlaps, done["text"]).otherwise(
            concat(done["text"], gap, lit(mark))
        )
        end = greatest(done["end"], finding["end"].cast("int"))
        return struct(longer.alias("text"), end.alias("end"))

    start = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        findings,
        start,
        step,
        lambda done: concat(done["text"], substr(text, done["end"] + 1)),
    )


def redact_base_secrets(text: Column, mark: str = "[SECRET]") -> Column:
    """`text` with `mark` in place of all that the patterns of BASE_KINDS find, in SQL alone."""
    literal = re.sub(r"[\\$]", r"\\\g<0>", mark)
    text = regexp_replace(
        text, rf"({_ASSIGNMENT_PATTERN}){_VALUE_CHAR}{{6,}}", f"$1{literal}"
    )
    return regexp_replace(text, "AKIA[A-Z0-9]{16,}[0-9a-f]*|[0-9a-f]{24,}", literal)


def _follows_assignment(windows: list[Window]) -> np.ndarray:
    return np.array(
        [window.before.rstrip("\"' ").endswith((":", "=")) for window in windows], int
    )


def _iter_matches(
    texts: pa.Array, pattern: str, needs: str = ""
) -> Iterator[tuple[int, re.Match]]:
    """The row and match of every hit. Arrow first rules out the texts that have none."""
    possible = pc.match_substring_regex(texts, needs or pattern)
    search = re.compile(pattern, re.ASCII).finditer
    for row in np.flatnonzero(possible).tolist():
        for match in search(texts[row].as_py()):
            if re.search(needs, match[match.lastindex]):
                yield row, match


def _scan_texts(texts: pa.Array, detector: SecretDetector) -> pa.Array:
    assigned, loose = CANDIDATE_PATTERNS
    hits = [
        (kind, row, match)
        for kind, (pattern, least) in BASE_KINDS.items()
        for row, match in _iter_matches(texts, pattern)
        if len(match[match.lastindex]) >= least
    ]
    hits += [(MODEL_KIND, *hit) for hit in _iter_matches(texts, assigned)]
    hits += [
        (MODEL_KIND, *hit) for hit in _iter_matches(texts, loose, _DIGIT_OR_CAMEL_CASE)
    ]
    spans = [match.span(match.lastindex) for _, _, match in hits]
    windows = [
        Window(
            m.string[max(a - CONTEXT_CHARS_BEFORE, 0) : a],
            m.string[a:b],
            m.string[b : b + CONTEXT_CHARS_AFTER],
        )
        for (_, _, m), (a, b) in zip(hits, spans)
    ]
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    covered: dict[int, bytearray] = {}
    for (kind, row, match), (start, end), chance, accepted in zip(
        hits, spans, *detector.judge(windows)
    ):
        if row not in covered:
            covered[row] = bytearray(len(match.string))
        if kind != MODEL_KIND or (accepted and not all(covered[row][start:end])):
            covered[row][start:end] = b"\1" * (end - start)
            finding = {"kind": kind, "start": start, "end": end, "probability": chance}
            finding["match_start"] = start if kind == MODEL_KIND else match.start()
            found[row].append(finding)
    for own in found:
        own.sort(
            key=lambda finding: (finding["start"], _KIND_ORDER.index(finding["kind"]))
        )
    return pa.array(found, _FINDINGS_ARROW_TYPE)
