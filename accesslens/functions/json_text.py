"""Strict JSON parsing and canonical serialisation of request parameters."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from accesslens.functions.arrays import bind, first_value_map
from accesslens.functions.json_grammar import split_elements

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_AT_MOST_ONE_PLAIN_PAIR = r'\A\{(?:"[^"\\\x00-\x1f]*":"[^"\\\x00-\x1f]*")?\}\z'


def _parse_single_value(text: Column, value_type: str, sentinel_format: str) -> Column:
    """Parse `text` as exactly one JSON value of `value_type`, or return null otherwise.

    `from_json` ignores any content after the first value. To detect it, the text is wrapped in an
    array followed by a sentinel holding its checksum, and is accepted only if the sentinel is
    parsed as the second element.
    """
    sentinel = format_string(sentinel_format, crc32(text))
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return bind(
        from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS),
        lambda values: when(to_json(get(values, 1)) == sentinel, get(values, 0)),
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys when parsing variants, keeping the last value.

    Duplicate keys are valid JSON, but Spark rejects them by default.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_elements(column: str) -> Column:
    """Parse each element of a JSON array as a variant `entry`, or return null for invalid JSON.

    A non-array value yields a single element. Spark rejects a whole document if one value exceeds
    its parser limits, so rejected documents are validated and split by `split_elements`, then
    parsed one element at a time. Only elements that still fail to parse are sanitised for their
    `entry`, with the raw text preserved in `verbatim`.
    """

    def wrap_entry(entry: Column) -> Column:
        return struct(entry.alias("entry"), lit(None).cast("string").alias("verbatim"))

    def parse_element(element: Column) -> Column:
        sanitised = get(
            bind(concat(lit("["), element["tamed"], lit("]")), _parse_variant_array), 0
        )
        fallback = struct(sanitised.alias("entry"), element["text"].alias("verbatim"))
        parsed = try_parse_json(element["text"])
        return bind(
            parsed,
            lambda entry: when(entry.isNull(), fallback).otherwise(wrap_entry(entry)),
        )

    entries = transform(_parse_variant_array(col(column)), wrap_entry)
    return coalesce(entries, transform(split_elements(column), parse_element))


def _parse_variant_array(text: Column) -> Column:
    is_array = text.rlike(r"\A[ \t\r\n]*\[")
    array_text = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    return bind(
        _parse_single_value(array_text, "array<variant>", '["%s"]'),
        lambda values: when(
            is_valid_utf8(text) & (is_array | (size(values) == 1)), values
        ),
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map sorted by key, or return null if it is not a JSON object.

    Duplicate keys keep their last value.
    """
    pairs = map_entries(
        _parse_single_value(text, "map<string,string>", '{"guard":"%s"}')
    )
    return first_value_map(reverse(pairs))


def json_string_pairs(text: Column) -> Column:
    """Parse like `parse_json_map`, but return null unless every value is a string."""
    only_strings = regexp_replace(text, _JSON_STRING, "").rlike(
        r"\A\s*\{[\s:,]*\}\s*\z"
    )
    return when(only_strings, parse_json_map(text))


def parameters_to_json(parameters: Column | str) -> Column:
    """Serialise a map that is already sorted by key to compact JSON. A null map becomes `{}`."""
    return coalesce(to_json(parameters), lit("{}"))


def respelled(text: Column) -> Column:
    """Normalise a JSON object to the `parameters_to_json` format. Most rows skip parsing."""
    is_canonical = text.rlike(_AT_MOST_ONE_PLAIN_PAIR)
    return when(is_canonical, text).otherwise(parameters_to_json(parse_json_map(text)))
