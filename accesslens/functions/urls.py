"""Parse and tokenise URL paths and query strings.

Logged URLs are often malformed, and Spark's `parse_url` and `str_to_map` fail on those, so the
components are extracted with plain string functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from accesslens.functions.arrays import first_value_map

# Token separators for lower-cased text: the default, and one that keeps `_` inside tokens.
PLAIN_SEPARATOR = "[^a-z0-9]+"
KEEP_UNDERSCORE = "[^a-z0-9_]+"


@dataclass(frozen=True)
class OntologyNaming:
    """The resource serving ontologies, and the query parameter and path pattern that identify one.

    `separator` is the regex used to tokenise paths and ontology names.
    """

    resource: str = "OLS"
    parameter: str = "ontologyId"
    path_pattern: str = "/ols4/ontologies/([^/?]+)"
    separator: str = PLAIN_SEPARATOR

    def in_path(self, url: Column | str) -> Column:
        """Extract the ontology name from a URL's path, or return '' if there is none."""
        return regexp_extract(url, self.path_pattern, 1)


NAMING = OntologyNaming()

_PARAMETER = r"(?:\A|&)([^&=]*=[^&]+)"
_INVALID_PERCENT_ESCAPE = "%(?![0-9A-Fa-f]{2})"
# Java decodes an encoded surrogate to one replacement character; the standard gives one per byte.
_SURROGATE_START = "(?i)%ED(?=%[AB][0-9A-F])"


def url_path(url: Column | str) -> Column:
    """Return everything before the first `?`, without decoding or case-folding."""
    return substring_index(url, "?", 1)


def query_string(url: Column | str) -> Column:
    """Return everything after the first `?`, or null if there is no `?`."""
    delimiter_pos = instr(url, "?")
    return when(delimiter_pos > 0, substr(url, delimiter_pos + 1))


def has_parameters(url: Column | str) -> Column:
    """Return whether `query_parameters` would find any parameters, without decoding them."""
    return coalesce(query_string(url).rlike(_PARAMETER), lit(False))


def query_parameters(url: Column | str) -> Column:
    """Return the decoded query parameters as a map sorted by key, or null if the URL has no `?`.

    Parameters without a value are dropped, and duplicate keys keep their first value.
    """
    query = regexp_replace(query_string(url), _INVALID_PERCENT_ESCAPE, "%25")
    query = regexp_replace(query, _SURROGATE_START, "%FF")
    pairs = transform(
        regexp_extract_all(query, lit(_PARAMETER)),
        lambda param: struct(
            url_decode(substring_index(param, "=", 1)).alias("key"),
            url_decode(substr(param, instr(param, "=") + 1)).alias("value"),
        ),
    )
    return first_value_map(pairs)


def segments(path: Column | str) -> Column:
    """Split a path into its non-empty segments."""
    return array_remove(split(path, "/"), "")


def join_segments(path_segments: Column | str) -> Column:
    """Join segments into an absolute path. An empty array becomes `/`."""
    return concat(lit("/"), array_join(path_segments, "/"))


def tokens(text: Column | str, separator: str = PLAIN_SEPARATOR) -> Column:
    """Lower-case `text` and split it on the `separator` regex into distinct non-empty tokens."""
    return array_distinct(array_remove(split(lower(text), separator), ""))


def extract_literal_prefix(pattern: Column | str) -> Column:
    """Return a LIKE pattern up to its first wildcard or escape. Every match has this prefix."""
    return regexp_extract(pattern, r"\A[^%_\\]*", 0)


def prefix_pattern(prefix: Column) -> Column:
    """Build a LIKE pattern for paths that start with `prefix`, which may contain wildcards.

    Redundant backslashes before ordinary characters are removed because Spark rejects them.
    """
    return regexp_replace(concat(prefix, lit("%")), r"(\\[%_\\])|\\", "$1")
