"""DuckDB reference SQL for the `logs` queries."""

from accesslens.queries.shared_sql import (
    HITS,
    ROUTED,
    RULE_MATCHES,
    truncate_to_millis,
    segments,
)

ROUTE_HITS = f"""
WITH {ROUTED}
SELECT log_kind, hit_id, resource_name, pattern, coalesce(url_path, file_name) AS target
FROM routed"""

FETCH_STATS = f"""
WITH {ROUTED},
counted AS (
    SELECT resource_name, pattern, count(hit_id) AS hits
    FROM (SELECT DISTINCT resource_name, pattern FROM rules)
    LEFT JOIN routed USING (resource_name, pattern) GROUP BY ALL
    UNION ALL
    SELECT resource_name, NULL, count(hit_id)
    FROM (SELECT DISTINCT resource_name FROM resource_config)
    LEFT JOIN routed USING (resource_name) GROUP BY resource_name)
SELECT *, hits = 0 AS silent FROM counted"""

NORMALIZE_HITS = f"""
WITH {HITS}
SELECT log_kind, hit_id, lower(dest_host) AS dest_host, endpoint_path, query AS query_string,
    country AS country_name, request_timestamp, request_date,
    {truncate_to_millis("request_timestamp")} AS timestamp_ms, year(request_date)::INT AS year,
    month(request_date)::INT AS month, strftime(request_date, '%Y/%m/%d') AS day_label
FROM hits"""

HIT_QUERY_PARAMETERS = f"""
WITH {HITS}
SELECT hit_id, pair.k AS param_name, pair.v AS param_value
FROM (SELECT hit_id, unnest(pairs) AS pair FROM hits WHERE log_kind = 'web')"""

INDEX_PAGE_CURSORS = f"""
WITH {ROUTED},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY resource_name, rule_host, pattern
        ORDER BY request_timestamp DESC, hit_id DESC) AS n
    FROM routed WHERE request_timestamp IS NOT NULL)
SELECT resource_name, rule_host AS dest_host, pattern, (n - 1) // 5000 + 1 AS page_no,
    count(*) AS hits, max_by(request_timestamp, n) AS cursor_time,
    max_by(hit_id, n) AS cursor_hit_id
FROM numbered GROUP BY ALL"""

FETCH_AND_STAGE_LOGS = f"""
WITH {ROUTED}
SELECT DATE '2025-02-28' AS folder_date, resource_name, log_kind, hit_id, ts_text, dest_host,
    url_path, file_name, country_name
FROM routed WHERE request_timestamp::DATE = DATE '2025-02-28'"""

FETCH_CATCH_UP_WITH_RESTART = f"""
WITH {ROUTED}
SELECT resource_name, log_kind, request_timestamp::DATE AS hit_date,
    DATE '2025-01-30' AS folder_date, count(*) AS hits
FROM routed WHERE request_timestamp::DATE BETWEEN DATE '2025-01-30' AND DATE '2025-02-28'
GROUP BY ALL"""

UNROUTED_TRAFFIC = f"""
WITH {ROUTED},
paths AS (
    SELECT log_kind, coalesce(lower(dest_host), '') AS dest_host,
        coalesce({segments("endpoint_path")}[1], '') AS first_segment, endpoint_path, count(*) AS n
    FROM hits ANTI JOIN rules ON {RULE_MATCHES} GROUP BY 1, 2, 3, 4)
SELECT log_kind, dest_host, first_segment, sum(n)::BIGINT AS hits, count(*) AS paths,
    first(endpoint_path ORDER BY n DESC, endpoint_path) AS top_path
FROM paths GROUP BY ALL"""

FTP_DOWNLOAD_RANKING = f"""
WITH {ROUTED},
files AS (
    SELECT resource_name, date_trunc('month', request_date)::DATE AS month_start, endpoint_path,
        count(DISTINCT (request_date, request_timestamp)) AS downloads,
        count(DISTINCT country) AS countries
    FROM routed WHERE log_kind = 'ftp' AND request_timestamp IS NOT NULL GROUP BY ALL)
SELECT resource_name, month_start, row_number() OVER (
        PARTITION BY resource_name, month_start ORDER BY downloads DESC, endpoint_path
    )::INT AS place, endpoint_path, downloads, countries
FROM files QUALIFY place <= 20"""
