"""Classify URLs using a few manually maintained rules and a blocklist of any size.

A blocked Bloom filter of the blocklist rules out nearly all URLs without a shuffle. Only possible
matches are shuffled into the exact join with the blocklist, which removes the false positives.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    upper,
    when,
)

from accesslens.functions.arrays import bind
from accesslens.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from accesslens.llm.columns import (
    lower_ascii,
    stash_columns,
    task_count,
    restore_columns,
)
from accesslens.operators.joins import lookup
from accesslens.operators.tuning import with_pushdown_barrier
from accesslens.sources.scratch import Scratch

# Query parameters that only record where a visitor came from.
TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(?:=|$)"
)
# Characters that mean the same with and without percent-encoding (RFC 3986).
UNRESERVED_CHARS = string.ascii_letters + string.digits + "-._~"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HASHED_PER_TASK = 1_000_000


class Rule(NamedTuple):
    """An allow or block rule matching the prefix `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host.lower() + self.path


def extract_host(url: Column) -> Column:
    """Return the text from the first `://` to `/`, `?` or `#`, A-Z lowercased; empty if absent."""
    return bind(_part(url, 1), lower_ascii)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if there is no host."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, port 80 or 443, `www.`, the host's trailing dot, empty and dot
    segments, unnecessary escapes, tracking parameters and the fragment. Parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )

    def resolve_segment(stack: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), stack)
            .when(segment == "..", F.slice(stack, 1, greatest(size(stack) - 1, lit(0))))
            .otherwise(concat(stack, array(segment)))
        )

    segments = split(_normalize_percent_encoding(extract_path(url)), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )
    raw_params = split(_normalize_percent_encoding(_part(url, 3)), "&")
    params = F.filter(
        raw_params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN)
    )
    path_and_query = concat_ws(
        "?", path, nullif(array_join(sort_array(params), "&"), lit(""))
    )
    return concat(nullif(host, lit("")), lit("/"), path_and_query)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `canonical_url` to every row of `pages` (url).

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a URL is
    blocked when its canonical form equals that of a `url` in `blocklist`. A null URL or one without
    `://` has an empty host and path and is allowed; in the blocklist it is ignored. Duplicate
    blocklist entries have no effect, and duplicate pages are kept. URLs are never truncated. An
    empty blocklist blocks nothing, and empty `pages` returns no rows. Other columns pass through,
    except those with the same name as an added column.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a verdict is allow or block, got {invalid_verdicts}")
    entries = with_pushdown_barrier(
        blocklist.select("url"), "canonical_url", canonical_url(col("url"))
    )
    blocked_urls = Scratch(pages.sparkSession).save(
        entries.select("canonical_url").dropna().distinct()
    )
    bloom = BlockedBloomFilter.build(blocked_urls, bits_per_key)

    url = col("url")
    df = with_pushdown_barrier(stash_columns(pages, url=url), "host", extract_host(url))
    df = with_pushdown_barrier(df, "path", extract_path(url))
    df = with_pushdown_barrier(df, "canonical_url", canonical_url(url))
    df = bloom.probe(
        with_pushdown_barrier(df, "rule", _longest_matching_rule(rules)),
        "canonical_url",
    )
    is_candidate = col("rule").isNull() & col("possible")
    joined = lookup(
        df.filter(is_candidate),
        blocked_urls.withColumn("listed", lit(True)),
        "canonical_url",
        "left",
        costly=True,
        hash_tasks=task_count(
            pages.sparkSession, blocked_urls.count(), _HASHED_PER_TASK
        ),
    )
    rule_verdicts = (when(col("rule") == rule.name, rule.verdict) for rule in rules)
    verdict = coalesce(*rule_verdicts, when(col("listed"), "block"), lit("allow"))
    non_candidates = df.filter(~is_candidate).withColumn("listed", lit(False))
    classified = joined.unionByName(non_candidates).withColumn("verdict", verdict)
    return restore_columns(
        classified, "host", "path", "rule", "verdict", "canonical_url"
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_code = upper(chunk.substr(2, 2))
        decoded = char(conv(hex_code, 16, 10).cast("int"))
        is_unreserved = lit(UNRESERVED_CHARS).contains(decoded)
        replacement = when(is_unreserved, decoded).otherwise(concat(lit("%"), hex_code))
        normalized = concat(replacement, substr(chunk, lit(4)))
        return when(chunk.rlike(r"^%\p{XDigit}{2}"), normalized).otherwise(chunk)

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the longest rule matching the `host` and `path` columns, or null."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            rule.name,
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("string"))
