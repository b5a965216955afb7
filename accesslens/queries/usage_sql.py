"""DuckDB SQL equivalents of the queries in `usage`."""

from accesslens.queries.shared_sql import STORED, segments

_MONTH_START_SQL = "date_trunc('month', request_date)::DATE"
_PATHS_CTE = f"""{STORED},
paths AS (
    SELECT resource_name, endpoint_path, {segments("endpoint_path")} AS pieces, count(*) AS n
    FROM stored GROUP BY resource_name, endpoint_path)"""

RESOURCE_TOP_ENDPOINTS = f"""
WITH {_PATHS_CTE}
SELECT resource_name, row_number() OVER (mine ORDER BY n DESC, endpoint_path)::INT AS place,
    endpoint_path, n AS endpoint_requests, sum(n) OVER mine::BIGINT AS total_requests,
    count(*) OVER mine AS unique_endpoints
FROM paths WINDOW mine AS (PARTITION BY resource_name) QUALIFY place <= 10"""

RESOURCE_STATS = f"""
SELECT resource_name, total_requests, unique_endpoints, to_json(list(
    {{place: place, endpoint_path: endpoint_path, endpoint_requests: endpoint_requests}}
    ORDER BY place))::VARCHAR AS top_endpoints
FROM ({RESOURCE_TOP_ENDPOINTS}) GROUP BY ALL"""

TRENDING_ENDPOINTS = f"""
WITH {STORED},
weeks AS (
    SELECT resource_name, endpoint_path,
        count(*) FILTER (request_date BETWEEN '2025-02-22' AND '2025-02-28') AS this_week,
        count(*) FILTER (request_date BETWEEN '2025-02-15' AND '2025-02-21') AS last_week
    FROM stored GROUP BY ALL)
SELECT resource_name, row_number() OVER (
        PARTITION BY resource_name ORDER BY this_week - last_week DESC, endpoint_path
    )::INT AS place, endpoint_path, this_week, last_week, this_week - last_week AS gain
FROM weeks WHERE this_week > last_week QUALIFY place <= 10"""

MONTHLY_USAGE_REPORT = f"""
WITH {STORED},
months AS (
    SELECT resource_name, {_MONTH_START_SQL} AS month_start, count(*) AS requests,
        count(DISTINCT endpoint_id) AS endpoints, count(DISTINCT country_id) AS countries,
        count(DISTINCT request_date) AS active_days
    FROM stored GROUP BY ALL)
SELECT m.*,
    m.requests / (SELECT p.requests FROM months p WHERE p.resource_name = m.resource_name
        AND p.month_start + INTERVAL 1 MONTH = m.month_start) AS growth,
    (SELECT sum(p.requests)::BIGINT FROM months p WHERE p.resource_name = m.resource_name
        AND p.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start)
        AS year_to_date
FROM months m"""

COUNTRY_SHARE_BY_RESOURCE = f"""
WITH {STORED}
SELECT *, row_number() OVER ranked::INT AS place, requests / sum(requests) OVER mine AS share,
    sum(requests) OVER ranked / sum(requests) OVER mine AS running_share
FROM (SELECT resource_name, country_name, count(*) AS requests FROM stored GROUP BY ALL)
WINDOW mine AS (PARTITION BY resource_name),
    ranked AS (PARTITION BY resource_name ORDER BY requests DESC, country_name NULLS LAST)"""

USAGE_CUBE = f"""
WITH {STORED}
SELECT grouping(resource_name) = 1 AS all_resources, grouping(month_start) = 1 AS all_months,
    grouping(country_name) = 1 AS all_countries, resource_name, month_start, country_name,
    count(*) AS requests, count(DISTINCT endpoint_id) AS endpoints
FROM (SELECT *, {_MONTH_START_SQL} AS month_start FROM stored)
GROUP BY CUBE (resource_name, month_start, country_name) HAVING count(*) > 0"""

ENDPOINT_TURNOVER = f"""
WITH {STORED},
months AS (
    SELECT resource_name, {_MONTH_START_SQL} AS month_start, list(DISTINCT endpoint_id) AS used
    FROM stored GROUP BY ALL),
compared AS (
    SELECT m.resource_name, m.month_start, m.used,
        coalesce(flatten(list(p.used)), []) AS ever,
        coalesce(first(p.used) FILTER (p.month_start + INTERVAL 1 MONTH = m.month_start), [])
            AS previous
    FROM months m
    LEFT JOIN months p ON p.resource_name = m.resource_name AND p.month_start < m.month_start
    GROUP BY ALL)
SELECT resource_name, month_start, len(used) AS active,
    active - len(list_intersect(used, ever)) AS first_used,
    len(list_intersect(used, previous)) AS retained, active - first_used - retained AS returned,
    len(previous) - retained AS dropped
FROM compared"""

PARAMETER_TOP_VALUES = """
SELECT param_name,
    row_number() OVER (mine ORDER BY count(*) DESC, param_value NULLS LAST)::INT AS place,
    param_value, count(*) AS value_count, sum(count(*)) OVER mine::BIGINT AS frequency
FROM request_params GROUP BY param_name, param_value
WINDOW mine AS (PARTITION BY param_name) QUALIFY place <= 10"""

PARAMETER_STATS = f"""
SELECT param_name, frequency, to_json(list(
    {{place: place, param_value: param_value, value_count: value_count}}
    ORDER BY place))::VARCHAR AS top_values
FROM ({PARAMETER_TOP_VALUES}) GROUP BY ALL"""

FREQUENT_PARAMETER_SETS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT resource_name, request_id, param_name
    FROM requests JOIN resources USING (resource_id)
    JOIN request_params USING (request_id, request_date)),
subsets AS (
    SELECT resource_name, request_id, [param_name] AS chosen FROM names
    UNION ALL
    SELECT resource_name, request_id, list_append(chosen, param_name)
    FROM subsets JOIN names USING (resource_name, request_id) WHERE param_name > chosen[-1])
SELECT resource_name, to_json(chosen)::VARCHAR AS param_names, len(chosen)::INT AS set_size,
    count(*) AS requests, count(*) / total AS support
FROM subsets JOIN (
    SELECT resource_name, count(DISTINCT request_id) AS total FROM names GROUP BY ALL
) USING (resource_name)
GROUP BY resource_name, chosen, total HAVING count(*) >= 5 AND count(*) * 100 >= total"""

PATH_DEPTH_ROLLUP = f"""
WITH {_PATHS_CTE}
SELECT resource_name, '/' || coalesce(array_to_string(pieces[1:depth], '/'), '') AS prefix, depth,
    sum(n)::BIGINT AS requests, count(*) AS endpoints,
    sum(if(len(pieces) = depth, n, 0))::BIGINT AS ending_here
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM paths) WHERE depth <= len(pieces)
GROUP BY 1, 2, 3"""


def _wildcard_segment_sql(depth: int) -> str:
    source = _wildcard_segment_sql(depth - 1) if depth > 1 else "FROM paths"
    return f"""
    SELECT resource_name, n, if(
        len(pieces) >= {depth} AND count(DISTINCT pieces[{depth}])
            OVER (PARTITION BY resource_name, pieces[1:{depth - 1}]) > 20,
        pieces[1:{depth - 1}] || ['*'] || pieces[{depth + 1}:], pieces) AS pieces
    FROM ({source})"""


ENDPOINT_TEMPLATES = f"""
WITH {_PATHS_CTE}
SELECT resource_name,
    '/' || coalesce(array_to_string(pieces[1:5], '/'), '') || if(len(pieces) > 5, '/**', '')
        AS template,
    count(*) AS endpoints, sum(n)::BIGINT AS requests
FROM ({_wildcard_segment_sql(5)}) GROUP BY 1, 2"""

HEAVY_PATH_PREFIXES = f"""
WITH RECURSIVE {_PATHS_CTE},
climb AS (
    SELECT resource_name, max(len(pieces)) OVER mine + 1 AS depth, pieces,
        sum(n) OVER mine AS total, n AS own, n AS under
    FROM paths WINDOW mine AS (PARTITION BY resource_name)
    UNION ALL
    SELECT resource_name, depth - 1, pieces[1:depth - 1], total,
        sum(if(len(pieces) = depth AND own * 50 >= total, 0, own))::BIGINT, sum(under)::BIGINT
    FROM climb WHERE depth > 0 GROUP BY 1, 2, 3, 4)
SELECT resource_name, '/' || coalesce(array_to_string(pieces, '/'), '') AS prefix,
    depth::INT AS depth, own AS own_requests, under AS all_requests
FROM climb WHERE len(pieces) = depth AND own * 50 >= total"""

PEAK_REQUEST_RATES = f"""
WITH {STORED},
loads AS (
    SELECT resource_name, request_timestamp, count(*) OVER (
        PARTITION BY resource_name ORDER BY epoch_us(request_timestamp)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS busy
    FROM stored)
SELECT resource_name, request_timestamp::DATE AS utc_day, count(*) AS requests,
    max(busy) AS peak_requests,
    first(request_timestamp ORDER BY busy DESC, request_timestamp) AS peak_start
FROM loads GROUP BY ALL"""

WEEKLY_HOUR_PROFILE = f"""
WITH {STORED},
hours AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day FROM (
        SELECT *, unnest(range(1, 8))::INT AS week_day
        FROM (SELECT resource_name, count(*) AS total FROM stored GROUP BY ALL)))
SELECT h.resource_name, week_day, hour_of_day, count(request_id) AS requests,
    count(request_id) / total AS share
FROM hours h LEFT JOIN stored s ON s.resource_name = h.resource_name
    AND isodow(request_timestamp) = week_day AND hour(request_timestamp) = hour_of_day
GROUP BY h.resource_name, week_day, hour_of_day, total"""

TRAFFIC_SPIKE_DAYS = f"""
WITH {STORED}
SELECT resource_name, request_date, sum(n)::BIGINT AS requests,
    median(sum(n)) OVER (PARTITION BY resource_name)::DOUBLE AS usual_requests,
    first(country_name ORDER BY n DESC, country_name NULLS LAST) AS top_country,
    max(n) AS top_country_requests
FROM (SELECT resource_name, request_date, country_name, count(*) AS n FROM stored GROUP BY ALL)
GROUP BY resource_name, request_date QUALIFY requests > 3 * usual_requests"""

LOAD_GAPS = f"""
WITH {STORED},
days AS (SELECT resource_name, request_date, count(*) AS n FROM stored GROUP BY ALL)
SELECT a.resource_name, a.request_date + 1 AS gap_start, b.request_date - 1 AS gap_end,
    (b.request_date - a.request_date - 1)::INT AS gap_days, a.n AS requests_before,
    b.n AS requests_after
FROM days a
ASOF JOIN days b ON a.resource_name = b.resource_name AND a.request_date < b.request_date
WHERE b.request_date - a.request_date > 1"""
