"""DuckDB reference SQL for the queries in `store`."""

from accesslens.queries.shared_sql import (
    FOLDED_PARAMETERS,
    REQUEST_KEY,
    STAGED_REQUESTS,
    STORED,
    to_utc,
)
from accesslens.queries.wide_sql import EVENT_COLUMNS, STORE_FEED_CTE

DAILY_REQUEST_STATS = f"""
WITH {STORED}
SELECT request_date, resource_name, endpoint_path, country_name, count(*) AS request_count
FROM stored GROUP BY ALL"""

REQUEST_EXTENT = f"""
SELECT count(*) AS total_requests, {to_utc("min(request_timestamp)")} AS first_timestamp,
    {to_utc("max(request_timestamp)")} AS last_timestamp
FROM requests"""

COLLECT_REQUEST_PARAMETERS = f"WITH {FOLDED_PARAMETERS} SELECT * FROM folded"

BACKFILL_CHUNK_PLAN = f"""
WITH ranked AS (
    SELECT {to_utc("request_timestamp")} AS moment,
        rank() OVER (ORDER BY request_timestamp) - 1 AS earlier,
        cume_dist() OVER (ORDER BY request_timestamp) AS done
    FROM requests)
SELECT chunk_size, earlier // chunk_size + 1 AS chunk_no, min(moment) AS first_timestamp,
    max(moment) AS last_timestamp, count(*) AS requests, max(done) AS progress
FROM (SELECT *, unnest([100000, 1000]) AS chunk_size FROM ranked) GROUP BY ALL"""

STORE_INTEGRITY_CHECK = """
WITH figures AS (
    SELECT 'resources' AS table_name,
        count(*) FILTER (resource_id IS NULL OR resource_name IS NULL) AS null_field,
        count(*) - count(DISTINCT [resource_id]) AS repeated_id,
        count(*) - count(DISTINCT [resource_name]) AS repeated_key,
        count(*) FILTER (length(resource_name) > 100) AS too_long,
        (SELECT count(*) FROM resources ANTI JOIN requests USING (resource_id)) AS unused
    FROM resources
    UNION ALL BY NAME
    SELECT 'countries' AS table_name,
        count(*) FILTER (country_id IS NULL OR country_name IS NULL) AS null_field,
        count(*) - count(DISTINCT [country_id]) AS repeated_id,
        count(*) - count(DISTINCT [country_name]) AS repeated_key,
        count(*) FILTER (length(country_name) > 255) AS too_long,
        (SELECT count(*) FROM countries ANTI JOIN requests USING (country_id)) AS unused
    FROM countries
    UNION ALL BY NAME
    SELECT 'endpoints' AS table_name,
        count(*) FILTER (endpoint_id IS NULL OR endpoint_path IS NULL OR resource_id IS NULL)
            AS null_field,
        count(*) - count(DISTINCT [endpoint_id]) AS repeated_id,
        count(*) - count(DISTINCT (endpoint_path, resource_id)) AS repeated_key,
        (SELECT count(resource_id) FROM endpoints ANTI JOIN resources USING (resource_id))
            AS dangling,
        (SELECT count(*) FROM endpoints ANTI JOIN requests USING (endpoint_id)) AS unused
    FROM endpoints
    UNION ALL BY NAME
    SELECT 'requests' AS table_name,
        count(*) FILTER (request_id IS NULL OR request_date IS NULL OR resource_id IS NULL
            OR endpoint_id IS NULL OR request_timestamp IS NULL) AS null_field,
        count(*) - count(DISTINCT [request_id]) AS repeated_id,
        count(*) - count(DISTINCT (request_date, request_timestamp, endpoint_id, resource_id))
            AS repeated_key,
        count(*) FILTER (
            resource_id IS NOT NULL
                AND NOT EXISTS (FROM resources WHERE resource_id = r.resource_id)
            OR endpoint_id IS NOT NULL
                AND NOT EXISTS (FROM endpoints WHERE endpoint_id = r.endpoint_id)
            OR country_id IS NOT NULL
                AND NOT EXISTS (FROM countries WHERE country_id = r.country_id)
        ) AS dangling,
        count(*) FILTER (year(request_date) NOT BETWEEN 2024 AND 2027) AS out_of_range
    FROM requests r
    UNION ALL BY NAME
    SELECT 'request_params' AS table_name,
        count(*) FILTER (param_id IS NULL OR request_id IS NULL OR request_date IS NULL
            OR param_name IS NULL) AS null_field,
        count(*) - count(DISTINCT [param_id]) AS repeated_id,
        count(*) - count(DISTINCT (request_id, param_name)) AS repeated_key,
        count(*) FILTER (length(param_name) > 100) AS too_long,
        (SELECT count(*) FROM request_params ANTI JOIN requests USING (request_id, request_date)
            WHERE request_id IS NOT NULL AND request_date IS NOT NULL) AS dangling
    FROM request_params)
SELECT table_name, rule, violations
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE violations)"""

DELETE_REQUESTS_CASCADE = """
WITH checked AS (
    SELECT request_date, request_date < DATE '2024-12-01' OR resource_name = 'STRAINS_DEV' AS gone,
        (SELECT count(*) FROM request_params p
            WHERE p.request_id = r.request_id AND p.request_date = r.request_date) AS children
    FROM requests r JOIN resources USING (resource_id))
SELECT request_date, count(*) FILTER (NOT gone) AS requests_left,
    sum(if(gone, 0, children))::BIGINT AS params_left, count(*) FILTER (gone) AS requests_deleted,
    sum(if(gone, children, 0))::BIGINT AS params_deleted
FROM checked GROUP BY ALL"""

REFRESH_DAILY_STATS = f"""
WITH {STAGED_REQUESTS}, {STORED}
SELECT request_date, resource_name, endpoint_path, country_name,
    count(*) FILTER (request_id IS NULL) AS added, count(*) AS request_count
FROM (FROM stored UNION ALL BY NAME FROM staged_requests ANTI JOIN stored USING ({REQUEST_KEY}))
GROUP BY ALL HAVING added > 0"""

STORE_DATABASE_ROUND_TRIP = f"""
WITH {STORED}
SELECT resource_name, request_date, count(DISTINCT request_id) AS requests,
    count(DISTINCT endpoint_path) AS endpoints, count(DISTINCT country_name) AS countries,
    count(param_id) AS parameter_rows, count(param_id) - count(param_value) AS null_values,
    coalesce(sum(length(param_value)), 0)::BIGINT AS value_chars,
    min(request_timestamp) AS first_timestamp, max(request_timestamp) AS last_timestamp
FROM stored LEFT JOIN request_params USING (request_id, request_date) GROUP BY ALL"""

PURGE_STORE_IN_PLACE = DELETE_REQUESTS_CASCADE

DENORMALIZE_BUCKETED_STORE = (
    f"WITH {STORE_FEED_CTE} SELECT request_id, {EVENT_COLUMNS} FROM feed"
)

RENAME_RESOURCES = """
WITH names(old, new) AS (
    VALUES ('STRAINS_DEV', 'STRAINS'), ('TERM_MAPPER', 'Toolbox'), ('COLONY', 'COLONY_WEB')),
renamed AS (
    SELECT resource_id, coalesce(new, resource_name) AS resource_name
    FROM resources LEFT JOIN names ON old = resource_name),
merged AS (
    SELECT endpoint_id, resource_name, endpoint_path,
        min(endpoint_id) OVER (PARTITION BY resource_name, endpoint_path) AS lowest_id
    FROM endpoints JOIN renamed USING (resource_id)),
kept AS (
    SELECT lowest_id, min(request_id) AS request_id
    FROM requests JOIN renamed r USING (resource_id) JOIN merged USING (endpoint_id)
    GROUP BY lowest_id, r.resource_name, request_date, request_timestamp),
wide AS (
    SELECT coalesce(new, resource) AS name, split_part(endpoint, '?', 1) AS path
    FROM wide_requests LEFT JOIN names ON old = resource)
SELECT endpoint_id, resource_name, endpoint_path,
    (SELECT count(*) FROM kept WHERE kept.lowest_id = endpoint_id) AS requests,
    (SELECT count(*) FROM kept JOIN request_params USING (request_id)
        WHERE kept.lowest_id = endpoint_id) AS param_rows,
    (SELECT count(*) FROM wide WHERE name = resource_name AND path = endpoint_path) AS wide_rows
FROM merged WHERE endpoint_id = lowest_id"""
