"""Tests for large and deeply nested JSON. All malformed and extreme inputs here are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest

from accesslens.functions.json_grammar import split_elements
from accesslens.operators.entries import parse_files
from tests.support import to_multiset, entry
from tests.test_functions import apply, random_texts, strict_loads

NOON = "2025-01-15T12:00:00Z"
TRICKY_URLS = ['/a","b', "/],[{,", "\\" * 301, '\\"' * 40, "/é🌱" * 30, "/" + "," * 200]


def random_nested_json(rng: Random, depth: int):
    if not depth or rng.random() < 0.15:
        return rng.choice([0, -1.5e-7, None, True, '",]', "", [], {}])
    items = [random_nested_json(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    return rng.choice([items, {f"{n}:": item for n, item in enumerate(items)}])


def test_split_elements_matches_strict_json_parser(spark):
    def get_expected_elements(text: str) -> list | None:
        try:
            value = strict_loads(text)
        except ValueError:
            return None
        return value if isinstance(value, list) else [value]

    rng = Random(5)
    texts = random_texts([*'[[]]{},, "1', '"a"', '"a":', "null", "01"], 7, 2000)
    for _ in range(1000):
        text = json.dumps(random_nested_json(rng, 7), indent=rng.choice([None, 1]))
        pos = rng.randrange(len(text))
        texts += [text, text[:pos] + rng.choice(["", *'[]{},:"x']) + text[pos + 1 :]]
    actual = apply(spark, lambda _: split_elements("text")["text"], texts)
    assert [
        elements and list(map(strict_loads, elements)) for elements in actual
    ] == list(map(get_expected_elements, texts))


def test_nesting_depth_does_not_affect_validation_or_raw_text(snapshot):
    malformed = {}
    for depth in (100, 300, 1100, 20_000):
        malformed[f"word {depth}"] = "[" * depth + "not json" + "]" * depth
        malformed[f"crossed {depth}"] = "[" * depth + '{"a": [[[[[1]]]]}]' + "]" * depth
    extreme = (
        '{"x": '
        + "[ " * 20_000
        + "7" * 1200
        + "]" * 20_000
        + ', "'
        + "k" * 60_000
        + '": 1}'
    )
    files = malformed | {"extreme": f"[{json.dumps(entry(NOON, '/a'))},\n {extreme} ]"}
    rows = [
        (f"2025/01/15/{name}/1.json", text, datetime.min)
        for name, text in files.items()
    ]
    actual = parse_files(snapshot(staged_files=rows).files())[
        "resource_name", "verdict", "raw"
    ]
    expected = [("extreme", "sound", None), ("extreme", "bad_shape", extreme)]
    assert to_multiset(actual) == to_multiset(
        expected + [(name, "bad_file", text) for name, text in malformed.items()]
    )
