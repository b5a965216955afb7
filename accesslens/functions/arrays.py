"""Small array and map helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    get,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), body)[0]


def bind_sql(body: str, **bindings: str) -> str:
    """Build the SQL equivalent of `bind`. Each binding can reference earlier ones by name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def first_value_map(pairs: Column) -> Column:
    """Convert an array of (key, value) structs to a sorted map, keeping the first value per key."""
    sorted_pairs = sort_array(
        transform(
            pairs, lambda pair, i: struct(pair.key.alias("key"), i, pair.alias("pair"))
        )
    )
    deduplicated = bind(
        sorted_pairs,
        lambda rows: F.filter(
            rows, lambda row, i: ~row.key.eqNullSafe(get(rows, i - 1).key)
        ),
    )
    return map_from_entries(deduplicated.pair)


def contains_all(values: Column | str, required: Column | str) -> Column:
    """Return whether `required` is a non-empty subset of `values`."""
    return (size(required) > 0) & (size(array_except(required, values)) == 0)
