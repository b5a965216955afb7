"""Validate JSON of any nesting depth and split it into elements, without a parser or a stack.

A regex splits the text into tokens that each start with a bracket or a comma, and validates the
local syntax. A comma is treated as a closing bracket followed by an opening one. A bracket's
nesting level is then derived from its position and its rank among the opening or closing brackets,
and sorting by level pairs up the matching brackets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from accesslens.functions.arrays import bind_sql

# Well within Spark's parser limits: 1,000 levels, 1,000 digits and 50,000 characters per key.
MAX_SAFE_DEPTH = 200
MAX_SAFE_NUMBER_LENGTH = 500
MAX_SAFE_KEY_LENGTH = 10_000

# The terminals of RFC 8259.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
_OBJECT_KEY = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}"


def _build_value_pattern(depth: int) -> str:
    if not depth:
        return f"(?>{_SCALAR})"
    item = _build_value_pattern(depth - 1) + _WHITESPACE
    array = rf"\[{_WHITESPACE}(?:{item}(?:,{_WHITESPACE}(?!\])|(?=\])))*+\]"
    obj = rf"\{{{_WHITESPACE}(?:{_OBJECT_KEY}{item}(?:,{_WHITESPACE}(?!\}})|(?=\}})))*+\}}"
    return f"(?>{_SCALAR}|{array}|{obj})"


# A token consumes an entire shallow value, so a typical log entry needs only one token.
_TOKEN = (
    rf"\G(?:(?>\[{_WHITESPACE}|[{{,]{_WHITESPACE}{_OBJECT_KEY}|,{_WHITESPACE})"
    rf"(?:{_build_value_pattern(3)}{_WHITESPACE}(?=[,\]}}])|(?=[\[{{]))"
    rf"|[\]}}]{_WHITESPACE}(?=[,\]}}]|\z))"
)
_IN_OBJECT = rf"\A(?:[{{}}]|,{_WHITESPACE}{_OBJECT_KEY})"
_LONG_KEY = rf'(?=(?:"(?:[^"\\]|\\.){{{MAX_SAFE_KEY_LENGTH}}}+))(?={_OBJECT_KEY})'
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING})*+){_STRING}'
_NUMBER_CHAR = r"[\d.eE+-]"
_UP_TO_LONG_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_NUMBER_CHAR}{{{MAX_SAFE_NUMBER_LENGTH}}}){_NUMBER_CHAR}++)*+)({_NUMBER_CHAR}++)'


def split_elements(column: str) -> Column:
    """Split a JSON array into its elements, or return null if the JSON is invalid.

    A non-array value yields a single element. Each element has its raw `text` and a sanitised
    copy, `tamed`, in which deeply nested values and oversized keys are emptied and oversized
    numbers are quoted as strings.
    """
    brackets = f"""
        flatten(transform(tokens, token -> transform(
            CASE left(token, 1) WHEN ',' THEN array(false, true)
                ELSE array(left(token, 1) IN ('[', '{{')) END,
            opens -> named_struct(
                'opens', opens,
                'curly', token RLIKE r'{_IN_OBJECT}',
                'text', if(opens OR left(token, 1) != ',', token, '')))))
    """
    is_valid_json = """
        array_join(tokens, '') = whole
        AND forall(zip_with(opening, closing, (o, c) ->
            (o.level = c.level AND o.curly = c.curly AND o.place < c.place) <=> true), fits -> fits)
    """
    # NUL cannot appear in valid JSON, so it is a safe marker for the start of an element.
    raw = "CASE WHEN b.level > 0 THEN b.text WHEN b.opens THEN chr(0) || substr(b.text, 2) END"
    truncated = f"""
        CASE WHEN b.level < {MAX_SAFE_DEPTH} THEN {raw}
            WHEN b.level = {MAX_SAFE_DEPTH} THEN replace(left(b.text, 1), ',') END
    """
    with_safe_keys = f"regexp_replace(shallow, r'{_UP_TO_LONG_KEY}', '$1\"\"')"
    sanitised = f"regexp_replace({with_safe_keys}, r'{_UP_TO_LONG_NUMBER}', '$1\"$2\"')"
    element = rf"named_struct('text', btrim(own, ' \t\r\n'), 'tamed', {sanitised})"
    elements = bind_sql(
        "if(whole = given OR size(elements) = 1, elements, NULL)",
        ordered="sort_array(transform(concat(opening, closing), b -> struct(b.place, b AS b))).b",
        elements=f"zip_with({_element_texts_sql(raw)}, {_element_texts_sql(truncated)}, (own, shallow) -> {element})",
    )
    is_empty = rf"given RLIKE r'\A\[{_WHITESPACE}\]\z'"
    return expr(
        bind_sql(
            f"CASE WHEN {is_empty} THEN array() WHEN {is_valid_json} THEN {elements} END",
            given=rf"btrim(try_validate_utf8({column}), ' \t\r\n')",
            whole="if(startswith(given, '['), given, '[' || given || ']')",
            tokens=f"regexp_extract_all(whole, r'{_TOKEN}', 0)",
            brackets=f"transform({brackets}, (b, place) -> named_struct('b', b, 'place', place))",
            opening=_sort_by_level_sql("own.b.opens", "2 * rank - own.place"),
            closing=_sort_by_level_sql("NOT own.b.opens", "own.place - 2 * rank - 1"),
        )
    )


def _sort_by_level_sql(predicate: str, level: str) -> str:
    fields = "own.place AS place, own.b.opens AS opens, own.b.curly AS curly, own.b.text AS text"
    filtered = f"filter(brackets, own -> {predicate})"
    return f"sort_array(transform({filtered}, (own, rank) -> struct({level} AS level, {fields})))"


def _element_texts_sql(text_sql: str) -> str:
    return rf"array_remove(split(array_join(transform(ordered, b -> {text_sql}), ''), r'\x00'), '')"
