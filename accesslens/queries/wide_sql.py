"""DuckDB SQL equivalents of the queries in `wide`."""

from accesslens.queries.shared_sql import (
    ENTRIES,
    FOLDED_PARAMETERS,
    STORED,
    WIDE,
    json_pairs,
    truncate_to_millis,
)

EVENT_KEY = "resource, endpoint, parameters, request_timestamp"
EVENT_COLUMNS = (
    "request_date, request_timestamp, resource, endpoint, country, parameters"
)

# Source CTEs in the wide schema: one row per parsable entry and per stored request, respectively.
FILE_FEED_CTE = f"""{ENTRIES},
feed AS (
    SELECT request_date, {truncate_to_millis("request_timestamp")} AS request_timestamp,
        resource_name AS resource, url AS endpoint, coalesce(country, 'Unknown') AS country,
        parameters, file_path, pos
    FROM parsable)"""
STORE_FEED_CTE = f"""{STORED}, {FOLDED_PARAMETERS},
feed AS (
    SELECT request_date, {truncate_to_millis("s.request_timestamp")} AS request_timestamp,
        resource_name AS resource, endpoint_path AS endpoint,
        coalesce(country_name, 'Unknown') AS country, parameters,
        s.request_timestamp AS uncut, request_id
    FROM stored s JOIN folded USING (request_id, request_date))"""

COMPACT_WIDE_TABLE = f"""
WITH {WIDE}
SELECT * FROM wide QUALIFY insert_no = max(insert_no) OVER (PARTITION BY {EVENT_KEY})"""

SYNC_WIDE_FROM_FILES = f"""
WITH {FILE_FEED_CTE}, {WIDE}
SELECT {EVENT_COLUMNS} FROM feed ANTI JOIN wide USING ({EVENT_KEY})
WHERE starts_with(file_path, '2025/02/28/')
QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY} ORDER BY file_path DESC, pos DESC) = 1"""

SYNC_WIDE_RECENT = f"""
WITH {STORE_FEED_CTE}, {WIDE}
SELECT {EVENT_COLUMNS} FROM feed ANTI JOIN wide USING ({EVENT_KEY})
WHERE uncut > TIMESTAMP '2025-03-01 06:30:00' - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY} ORDER BY uncut DESC, request_id DESC) = 1"""

SYNC_WIDE_RECENT_CAPPED = f"""
WITH {STORE_FEED_CTE}, {WIDE},
missing AS (
    FROM feed ANTI JOIN wide USING ({EVENT_KEY})
    WHERE uncut > TIMESTAMP '2025-03-01 06:30:00' - INTERVAL 30 DAY
    QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY} ORDER BY uncut DESC, request_id DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY uncut, request_id) AS n, count(*) OVER () AS total,
        least(500000, (count(*) OVER () + 2) // 3) AS cap
    FROM missing)
SELECT {EVENT_COLUMNS}, ((n - 1) // cap + 1)::INT AS run_no, greatest(total - run_no * cap, 0) AS remaining
FROM numbered"""

BACKFILL_WIDE_HISTORY = f"""
WITH {STORE_FEED_CTE}
SELECT {EVENT_COLUMNS} FROM feed
QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY} ORDER BY uncut DESC, request_id DESC) = 1"""

RECENT_ONTOLOGY_TOTAL = """
SELECT count(*) AS total FROM wide_requests
WHERE resource = 'OLS' AND request_date >= DATE '2025-01-30'
    AND regexp_extract(endpoint, '/ols4/ontologies/([^/?]+)', 1) = 'efo'"""

RECENT_PARAMETER_TOTAL = f"""
SELECT count(*) AS total FROM wide_requests
WHERE resource = 'GWAS' AND request_date >= DATE '2025-01-30'
    AND list_contains({json_pairs("parameters")}, {{k: 'trait', v: 'diabetes'}})"""

RECENT_RESOURCE_SUMMARY = """
SELECT resource, count(*) AS requests, count(DISTINCT endpoint) AS unique_endpoints,
    count(DISTINCT country) AS countries,
    row_number() OVER (ORDER BY count(*) DESC, resource)::INT AS place
FROM wide_requests WHERE request_date >= DATE '2025-02-22' GROUP BY resource"""

ROLLING_RESOURCE_SUMMARY = """
SELECT resource, request_date + later::INT AS as_of, count(*) AS requests,
    count(DISTINCT endpoint) AS unique_endpoints, count(DISTINCT country) AS countries
FROM (SELECT *, unnest(range(8)) AS later FROM wide_requests) GROUP BY ALL"""
