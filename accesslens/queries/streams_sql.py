"""DuckDB reference SQL for the `streams` queries whose results do not depend on arrival order."""

from accesslens.queries.searches_sql import EFO_REQUESTS
from accesslens.queries.shared_sql import ENTRIES, REQUEST_KEY, ROUTED, STORED
from accesslens.queries.store_sql import DAILY_REQUEST_STATS

STREAM_DAILY_REQUEST_STATS = DAILY_REQUEST_STATS

STREAM_ROUTE_HITS = f"""
WITH {ROUTED}
SELECT resource_name, log_kind, date_trunc('hour', request_timestamp) AS hour_start,
    count(DISTINCT (hit_id, request_timestamp)) AS hits
FROM routed WHERE request_timestamp IS NOT NULL GROUP BY ALL"""

STREAM_ONTOLOGY_USAGE = f"""
WITH {EFO_REQUESTS}
SELECT request_date, count(*) AS matching_requests FROM efo_requests GROUP BY ALL"""

STREAM_RESOURCE_SILENCES = f"""
WITH {STORED}
SELECT *, (epoch_us(next_seen) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM (
    SELECT resource_name, request_timestamp AS last_seen, lead(request_timestamp)
        OVER (PARTITION BY resource_name ORDER BY request_timestamp) AS next_seen
    FROM stored)
WHERE silent_seconds > 3600"""

STREAM_LOAD_AND_ARCHIVE = f"""
WITH {ENTRIES},
named AS (SELECT file_path, count(DISTINCT ({REQUEST_KEY})) AS requests FROM sound GROUP BY ALL)
SELECT file_path,
    CASE WHEN broken IS NULL THEN 'ignored' WHEN broken THEN 'failed' ELSE 'processed' END
        AS outcome,
    if(NOT broken, 'processed-logs/' || file_path, file_path) AS final_path,
    length(f.file_text) AS text_chars, coalesce(requests, 0) AS stored_requests
FROM staged_files f LEFT JOIN staged USING (file_path) LEFT JOIN named USING (file_path)"""
