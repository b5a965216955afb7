"""DuckDB reference SQL for the `audits` queries."""

from accesslens.queries.shared_sql import (
    ENTRIES,
    REQUEST_KEY,
    ROUTED,
    STORED,
    WIDE,
    json_pairs,
    truncate_to_millis,
    pairs_to_json,
)

RECONCILE_INDEX_WITH_STORE = f"""
WITH {ROUTED}, {STORED}
SELECT resource_name, request_date, count(in_log) AS logged, count(in_store) AS stored,
    count(*) - count(in_store) AS missing, count(*) - count(in_log) AS extra
FROM (SELECT DISTINCT {REQUEST_KEY}, true AS in_log FROM routed WHERE request_timestamp IS NOT NULL)
FULL JOIN (SELECT DISTINCT {REQUEST_KEY}, true AS in_store FROM stored) USING ({REQUEST_KEY})
GROUP BY ALL"""

RECONCILE_STORE_WITH_WIDE = f"""
WITH {STORED}
SELECT resource_name, request_date, coalesce(sum(s), 0)::BIGINT AS store_rows,
    coalesce(sum(w), 0)::BIGINT AS wide_rows, count(s + w) AS in_both,
    count(*) - count(w) AS store_only, count(*) - count(s) AS wide_only
FROM (
    SELECT resource_name, request_date, endpoint_path, {truncate_to_millis("request_timestamp")} AS moment,
        count(*) AS s
    FROM stored GROUP BY ALL)
FULL JOIN (
    SELECT resource AS resource_name, request_date, split_part(endpoint, '?', 1) AS endpoint_path,
        {truncate_to_millis("request_timestamp")} AS moment, count(*) AS w
    FROM wide_requests GROUP BY ALL) USING (resource_name, request_date, endpoint_path, moment)
GROUP BY ALL"""

WIDE_DOUBLE_COUNTS = f"""
WITH {WIDE},
spelled AS (
    SELECT resource, split_part(endpoint, '?', 1) AS endpoint_base, request_timestamp,
        {json_pairs("parameters")} AS pairs, (endpoint, parameters) AS spelling, insert_no
    FROM wide)
SELECT resource, endpoint_base, request_timestamp, {pairs_to_json("pairs")} AS parameters,
    count(DISTINCT spelling) AS spellings, count(*) AS row_count, max(insert_no) AS last_insert_no
FROM spelled GROUP BY 1, 2, 3, 4 HAVING spellings > 1"""

NATURAL_KEY_LOSSES = f"""
WITH {ENTRIES},
per_request AS (
    SELECT {REQUEST_KEY}, count(*) AS n, count(DISTINCT (country, parameters)) AS kinds,
        count(DISTINCT [country]) AS places, count(DISTINCT parameters) AS texts
    FROM sound GROUP BY ALL)
SELECT resource_name, sum(n)::BIGINT AS entries, count(*) AS requests,
    sum(kinds)::BIGINT AS accesses, (sum(n) - sum(kinds))::BIGINT AS true_repeats,
    (sum(kinds) - count(*))::BIGINT AS merged_away,
    count(*) FILTER (places > 1) AS country_conflicts,
    count(*) FILTER (texts > 1) AS parameter_conflicts
FROM per_request GROUP BY ALL"""
