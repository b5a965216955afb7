"""Tests comparing column expressions with Python's parsers on random and hand-picked input."""

import json
from datetime import UTC, date, datetime
from random import Random
from urllib.parse import parse_qsl

from pyspark.sql.functions import array_size, col, map_entries, size, struct

from accesslens.functions import json_text, times, urls
from tests import awkward


def apply(spark, column_fn, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def random_texts(tokens: list[str], max_tokens: int, count: int = 10_000) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def strict_loads(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def test_query_parameters_match_stdlib(spark):
    tokens = [
        *"ab=&=&+%?#; é🌱\n",
        *"%61 %2 %26 %3d %25 %C3 %A9 %ED %a0 %80 %F0 %9F %FF".split(),
    ]
    queries = random_texts(tokens, 14)
    expected = [sorted(dict(reversed(parse_qsl(query))).items()) for query in queries]
    actual = apply(
        spark,
        lambda url: struct(
            map_entries(urls.query_parameters(url)), urls.has_parameters(url)
        ),
        [f"/p?{query}" for query in queries],
    )
    assert [tuple(row) for row in actual] == [
        (pairs, bool(pairs)) for pairs in expected
    ]


def test_long_query_string_is_fully_parsed(spark):
    url = "/p?" + "&".join(f"n{n}={'v' * 50}" for n in range(20_000))
    assert apply(spark, lambda text: size(urls.query_parameters(text)), [url]) == [
        20_000
    ]


def test_valid_timestamps_match_stdlib(spark):
    def parse_utc(text: str) -> datetime:
        parsed = datetime.fromisoformat(text)
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

    assert apply(spark, times.instant, awkward.VALID_TIMESTAMPS) == list(
        map(parse_utc, awkward.VALID_TIMESTAMPS)
    )


def test_invalid_timestamps_parse_to_null(spark):
    assert set(apply(spark, times.instant, awkward.INVALID_TIMESTAMPS)) == {None}


def test_pre_epoch_timestamps_round_down(spark):
    def extract_time_fields(text):
        ts = times.instant(text)
        return struct(
            times.truncate_to_millis(ts), times.utc_day(ts), times.utc_hour_of_day(ts)
        )

    assert apply(spark, extract_time_fields, ["1969-12-31T23:59:59.9995Z"]) == [
        (datetime(1969, 12, 31, 23, 59, 59, 999_000), date(1969, 12, 31), 23)
    ]


def test_parse_json_elements_accepts_valid_and_rejects_invalid_json(spark):
    def get_expected_size(text: str) -> int | None:
        try:
            value = strict_loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else 1

    texts = random_texts([*'[[]]{},, "1', '"a"', '"a":', "null", "NaN", "'b'"], 6)
    sizes = apply(
        spark, lambda _: array_size(json_text.parse_json_elements("text")), texts
    )
    assert sizes == list(map(get_expected_size, texts))
    assert {None, 0, 1} <= set(sizes)


def test_json_objects_are_canonicalized(spark):
    def canonicalize(text: str) -> str:
        try:
            value = strict_loads(text)
        except ValueError:
            value = {}
        pairs = value if isinstance(value, dict) else {}
        return json.dumps(
            pairs, sort_keys=True, ensure_ascii=False, separators=(",", ":")
        )

    texts = [*awkward.PARAMETER_TEXTS, '{"a":"\t"}', '{"a":"\\/"}', '{"a":"b"}\n']
    assert apply(spark, json_text.respelled, texts) == list(map(canonicalize, texts))


def test_json_string_pairs_accepts_only_objects_with_string_values(spark):
    quotes = '"' * 50_000
    texts = [
        '{"a": "1"}',
        json.dumps({"a": quotes}),
        '{"a": 1}',
        '{"a": null}',
        '{"a": {}}',
        "[]",
    ]
    expected = [{"a": "1"}, {"a": quotes}, None, None, None, None]
    assert apply(spark, json_text.json_string_pairs, texts) == expected


def test_splits_path_into_tokens_and_segments(spark):
    paths = ["//Ols4/EFO_01%2F/efo/"]
    assert apply(spark, urls.tokens, paths) == [["ols4", "efo", "01", "2f"]]
    assert apply(spark, urls.segments, paths) == [["Ols4", "EFO_01%2F", "efo"]]
