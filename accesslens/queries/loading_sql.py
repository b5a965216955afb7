"""DuckDB reference SQL for the `loading` queries."""

from accesslens.queries.shared_sql import (
    ENTRIES,
    REQUEST_KEY,
    ROUTED,
    STAGED_REQUESTS,
    STORED,
    WIDE,
    json_pairs,
    truncate_to_millis,
    pairs_to_json,
)

_VALIDATED_HITS = f"""{ROUTED},
checked AS (
    SELECT *, {pairs_to_json("pairs")} AS parameters,
        year(request_date) BETWEEN 2024 AND 2027 AND length(resource_name) <= 100
        AND coalesce(length(country), 0) <= 255
        AND len(list_filter(pairs, lambda p: length(p.k) > 100)) = 0 AS is_sound
    FROM routed WHERE request_timestamp IS NOT NULL)"""

PARSE_STAGED_ENTRIES = f"""
WITH {ENTRIES}
SELECT file_path, pos, resource_name, endpoint_path, request_timestamp, request_date,
    country AS country_name, parameters
FROM parsable"""

PARSE_SPLIT_FILES = f"""
WITH {ENTRIES}
SELECT file_path, pos, coalesce(reason, 'sound') AS verdict, if(reason IS NULL, url, NULL) AS url,
    if(reason IS NULL, request_timestamp, NULL) AS request_timestamp
FROM entries
UNION ALL
SELECT file_path, -1, if(broken, 'bad_file', 'empty_file'), NULL, NULL
FROM staged ANTI JOIN entries USING (file_path)"""

STAGING_REJECTS = f"""
WITH {ENTRIES}
SELECT file_path, pos, reason FROM entries WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, -1, 'bad_file' FROM staged WHERE broken"""

LOAD_STATS_PER_FILE = f"""
WITH {ENTRIES}
SELECT file_path, resource_name, count(pos) AS total_entries,
    count(pos) - count(reason) AS processed, count(reason) AS failed,
    count(DISTINCT endpoint_path) FILTER (reason IS NULL) AS unique_endpoints,
    count(DISTINCT country) FILTER (reason IS NULL) AS unique_countries
FROM staged LEFT JOIN entries USING (file_path, resource_name) WHERE NOT broken GROUP BY ALL"""

RESOLVE_REQUEST_KEYS = f"""
WITH {ENTRIES}, {STORED}
SELECT file_path, pos, resource_id, endpoint_id, c.country_id, request_date, request_timestamp,
    request_id AS stored_request_id
FROM sound
JOIN resources USING (resource_name)
JOIN endpoints USING (resource_id, endpoint_path)
LEFT JOIN countries c ON c.country_name = sound.country
LEFT JOIN stored USING (resource_id, endpoint_id, request_date, request_timestamp)"""

_KNOWN_ENDPOINTS = "(FROM endpoints JOIN resources USING (resource_id))"

UNMAPPED_ENDPOINTS = f"""
WITH {ENTRIES}
SELECT resource_name, endpoint_path, count(*) AS entries
FROM sound ANTI JOIN {_KNOWN_ENDPOINTS} USING (resource_name, endpoint_path) GROUP BY ALL"""

LOAD_STAGED_FILES = f"""
WITH {STAGED_REQUESTS}, {STORED}
SELECT {REQUEST_KEY}, country_name, parameters
FROM staged_requests ANTI JOIN stored USING ({REQUEST_KEY})"""

LOAD_HISTORY_FROM_INDEX = f"""
WITH {_VALIDATED_HITS}, {STORED}
SELECT {REQUEST_KEY},
    first(country ORDER BY hit_id DESC, url, country NULLS LAST) AS country_name,
    coalesce(first(parameters ORDER BY hit_id DESC, url) FILTER (len(pairs) > 0), '{{}}')
        AS parameters
FROM checked ANTI JOIN stored USING ({REQUEST_KEY}) WHERE is_sound GROUP BY ALL"""

FIRST_LOAD_INTO_EMPTY_STORE = f"""
WITH {STAGED_REQUESTS}
SELECT resource_name, count(DISTINCT endpoint_path) AS endpoints, count(*) AS requests,
    sum(parameter_rows)::BIGINT AS parameter_rows, count(DISTINCT country_name) AS countries,
    min(request_date) AS first_date, max(request_date) AS last_date
FROM staged_requests GROUP BY ALL"""

LOAD_RESUME_AFTER_STOP = f"""
WITH {STAGED_REQUESTS}, {STORED},
fresh AS (FROM staged_requests ANTI JOIN stored USING ({REQUEST_KEY})),
sizes(table_name, rows_before, gained) AS (
    SELECT 'resources', (SELECT count(*) FROM resources), count(DISTINCT resource_name)
    FROM staged ANTI JOIN resources USING (resource_name)
    WHERE NOT broken AND length(resource_name) <= 100
    UNION ALL
    SELECT 'countries', (SELECT count(*) FROM countries), count(DISTINCT country)
    FROM sound ANTI JOIN countries c ON c.country_name = sound.country
    UNION ALL
    SELECT 'endpoints', (SELECT count(*) FROM endpoints),
        count(DISTINCT (resource_name, endpoint_path))
    FROM sound ANTI JOIN {_KNOWN_ENDPOINTS} USING (resource_name, endpoint_path)
    UNION ALL
    SELECT 'requests', (SELECT count(*) FROM requests), count(*) FROM fresh
    UNION ALL
    SELECT 'request_params', (SELECT count(*) FROM request_params),
        coalesce(sum(parameter_rows), 0)::BIGINT
    FROM fresh)
SELECT table_name, rows_before, rows_before + gained AS rows_after,
    rows_before + gained AS distinct_ids, 0::BIGINT AS dangling_rows
FROM sizes"""

ARCHIVE_PROCESSED_FILES = f"""
WITH {ENTRIES}
SELECT file_path,
    CASE WHEN broken IS NULL THEN 'ignored' WHEN broken THEN 'failed' ELSE 'processed' END
        AS outcome,
    CASE WHEN NOT broken THEN 'processed-logs/' || file_path END AS archived_path,
    coalesce(broken, false) AS read_again
FROM staged_files LEFT JOIN staged USING (file_path)"""

DAILY_RUN_END_TO_END = f"""
WITH {_VALIDATED_HITS}, {STORED}, {WIDE},
fetched AS (FROM checked WHERE request_timestamp::DATE = DATE '2025-02-28'),
new_endpoints AS (
    SELECT resource_name, endpoint_path FROM fetched WHERE is_sound
    EXCEPT SELECT resource_name, endpoint_path FROM {_KNOWN_ENDPOINTS}),
new_requests AS (
    SELECT {REQUEST_KEY} FROM fetched WHERE is_sound EXCEPT SELECT {REQUEST_KEY} FROM stored),
new_events AS (
    SELECT resource_name, url, parameters, {truncate_to_millis("request_timestamp")} FROM fetched
    EXCEPT SELECT resource, endpoint, parameters, request_timestamp FROM wide)
SELECT name AS resource_name,
    (SELECT count(*) FROM fetched WHERE resource_name = name) AS staged,
    (SELECT count(*) FROM fetched WHERE resource_name = name AND NOT is_sound) AS rejected,
    (SELECT count(*) FROM new_endpoints WHERE resource_name = name) AS new_endpoints,
    (SELECT count(*) FROM new_requests WHERE resource_name = name) AS new_requests,
    (SELECT count(*) FROM new_events WHERE resource_name = name) AS new_wide_rows
FROM (SELECT DISTINCT resource_name AS name FROM resource_config)"""

LOAD_PARITY_REPORT = f"""
WITH {ENTRIES},
flagged AS (
    SELECT *, (split_part(coalesce(url_path, ''), '?', 1), request_timestamp) AS web_key,
        coalesce(json_type(entry, '$._source.geo') = 'NULL'
            OR json_type(entry, '$._source."url.path"') = 'NULL', false) AS skipped
    FROM parsable),
failed AS (SELECT file_path FROM flagged WHERE reason IS NOT NULL AND NOT skipped)
SELECT resource_name, request_date, count(DISTINCT (endpoint_path, request_timestamp)) AS requests,
    count(DISTINCT web_key) AS without_file_names,
    count(DISTINCT web_key) FILTER (NOT skipped) AS without_null_fields,
    count(DISTINCT web_key) FILTER (NOT skipped AND file_path NOT IN (FROM failed))
        AS without_failed_files
FROM flagged WHERE reason IS NULL GROUP BY resource_name, request_date"""

REPAIR_REQUEST_PARAMETERS = f"""
WITH {_VALIDATED_HITS}, {STORED},
held AS (
    SELECT request_id, count(*) AS n,
        {pairs_to_json("list({k: param_name, v: param_value})")} AS held_text
    FROM request_params GROUP BY request_id)
SELECT request_id, request_date, coalesce(n, 0) AS rows_before,
    first(len(pairs) ORDER BY hit_id DESC, url) AS rows_after,
    first(parameters ORDER BY hit_id DESC, url) AS parameters
FROM checked JOIN stored USING ({REQUEST_KEY}) LEFT JOIN held USING (request_id)
WHERE is_sound AND len(pairs) > 0 GROUP BY ALL
HAVING bool_and(checked.parameters IS DISTINCT FROM held_text)"""

RESTORE_STORE_FROM_WIDE = f"""
WITH {STORED},
accesses AS (
    SELECT resource AS resource_name, split_part(endpoint, '?', 1) AS endpoint_path, request_date,
        {truncate_to_millis("w.request_timestamp")} AS request_timestamp,
        if(country IN ('', 'Unknown'), NULL, country) AS country_name, parameters, insert_no
    FROM wide_requests w),
missing AS (
    SELECT *, {json_pairs("parameters")} AS pairs
    FROM accesses ANTI JOIN (
        SELECT * REPLACE ({truncate_to_millis("request_timestamp")} AS request_timestamp) FROM stored
    ) USING ({REQUEST_KEY})
    QUALIFY insert_no = max(insert_no) OVER (PARTITION BY {REQUEST_KEY}))
SELECT {REQUEST_KEY}, country_name, {pairs_to_json("pairs")} AS parameters FROM missing
WHERE year(request_date) BETWEEN 2024 AND 2027 AND length(resource_name) <= 100
    AND coalesce(length(country_name), 0) <= 255
    AND len(list_filter(pairs, lambda p: length(p.k) > 100)) = 0"""
