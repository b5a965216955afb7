"""DuckDB reference SQL for the queries in `searches`."""

from accesslens.queries.shared_sql import (
    REQUEST_KEY,
    STAGED_REQUESTS,
    STORED,
    has_parameter,
    deduplicate_pairs,
    is_json,
    json_pairs,
    path_contains_tokens,
    pairs_to_json,
)

LIST_RESOURCES = """
SELECT resource_name, row_number() OVER (ORDER BY resource_name)::INT AS place FROM resources"""

LIST_COUNTRIES = """
SELECT country_name, row_number() OVER (ORDER BY country_name)::INT AS place
FROM (SELECT DISTINCT country_name FROM countries WHERE country_name IS NOT NULL)"""

SEARCH_RESOURCE_REQUESTS = f"""
WITH {STORED}
SELECT resource_name AS resource, count(*) AS matching_requests FROM stored s
WHERE resource_name = 'GWAS' AND request_date BETWEEN DATE '2024-12-01' AND DATE '2025-02-28'
    AND endpoint_path LIKE '/gwas/api/v_/%' AND {has_parameter("'trait'", "'diabetes'")}
GROUP BY ALL"""

SEARCH_ALL_REQUESTS = """
SELECT 'ALL' AS resource, count(*) AS matching_requests
FROM requests JOIN countries USING (country_id)
WHERE request_date >= DATE '2025-01-01' AND country_name = 'Zenmark, Republic of'
HAVING count(*) > 0"""

EFO_REQUESTS = f"""{STORED},
efo_requests AS (
    FROM stored s WHERE resource_name = 'OLS'
        AND ({path_contains_tokens("endpoint_path", "'efo'")} OR {has_parameter("'ontologyId'", "'efo'")}))"""

ONTOLOGY_USAGE_TOTAL = f"""
WITH {EFO_REQUESTS}
SELECT resource_name AS resource, count(*) AS matching_requests FROM efo_requests GROUP BY ALL"""

ONTOLOGY_REQUEST_SET = f"""
WITH {STORED}
SELECT * FROM (
    SELECT request_id, request_date, endpoint_path,
        {path_contains_tokens("endpoint_path", "'vex_core'")} AS in_path,
        {has_parameter("'ontologyId'", "'vex_core'")} AS in_parameter
    FROM stored s WHERE resource_name = 'OLS')
WHERE in_path OR in_parameter"""

ONTOLOGY_USAGE_RANKING = f"""
WITH {STORED},
served AS (FROM stored WHERE resource_name = 'OLS'),
named AS (
    SELECT DISTINCT request_id, param_value FROM served
    JOIN request_params USING (request_id, request_date) WHERE param_name = 'ontologyId'),
ontologies AS (
    SELECT * FROM (
        SELECT lower(param_value) AS ontology_id FROM named
        UNION
        SELECT lower(regexp_extract(endpoint_path, '/ols4/ontologies/([^/?]+)', 1)) FROM served)
    WHERE ontology_id != ''),
uses AS (
    SELECT ontology_id, request_id, true AS in_path FROM served JOIN (
        FROM ontologies JOIN (SELECT DISTINCT endpoint_path FROM served)
        ON {path_contains_tokens("endpoint_path", "ontology_id")}) USING (endpoint_path)
    UNION ALL
    SELECT param_value, request_id, false FROM named)
SELECT ontology_id, count(*) FILTER (in_path) AS path_requests,
    count(*) FILTER (NOT in_path) AS parameter_requests,
    count(DISTINCT request_id) AS matching_requests,
    rank() OVER (ORDER BY count(DISTINCT request_id) DESC)::INT AS place
FROM ontologies LEFT JOIN uses USING (ontology_id) GROUP BY ontology_id"""

REQUESTS_WITH_PARAMETERS = f"""
WITH {STORED}
SELECT request_id, request_timestamp, resource_name, endpoint_path FROM stored s
WHERE {has_parameter("'page'", "'0'")} AND {has_parameter("'size'", "'20'")}"""

# Compute results for the `searches` table by evaluating every search against every request.
_ANSWERS = rf"""{STORED},
kinds AS (
    SELECT *, coalesce(upper(resource_name) = 'OLS' AND ontology_id != '', false) AS for_ontology,
        coalesce(nullif(parameters, ''), '{{}}') AS text
    FROM searches),
asked AS (
    SELECT * EXCLUDE (resource_name),
        if(for_ontology, [{{k: 'ontologyId', v: ontology_id}}], {json_pairs("text")}) AS pairs,
        CASE WHEN for_ontology THEN 'OLS' WHEN upper(resource_name) = 'ALL' THEN 'ALL'
            ELSE resource_name END AS resource,
        coalesce(resource_name != '' AND (for_ontology OR {is_json("text")}
            AND try(json_type(text) = 'OBJECT'
                AND list_has_all(['VARCHAR'], json_type(text, '$.*')))), false) AS is_valid
    FROM kinds),
carried AS (
    SELECT search_id, request_id, count(DISTINCT param_name) AS found
    FROM (SELECT search_id, unnest(pairs) AS pair FROM asked)
    JOIN request_params ON param_name = pair.k AND param_value = pair.v GROUP BY ALL),
totals AS (
    SELECT search_id, count(*) AS total
    FROM asked JOIN stored ON resource IN ('ALL', resource_name)
    LEFT JOIN carried USING (search_id, request_id)
    WHERE request_date >= coalesce(start_date, request_date)
        AND request_date <= coalesce(end_date, request_date)
        AND (upper(coalesce(country, '')) IN ('', 'ALL') OR country = country_name)
        AND if(for_ontology,
            found = 1 OR {path_contains_tokens("endpoint_path", "ontology_id")},
            coalesce(found, 0) = len(pairs)
                AND endpoint_path LIKE coalesce(endpoint, '') || '%' ESCAPE '\')
    GROUP BY ALL),
answers AS (
    SELECT *, if(is_valid, coalesce(total, 0), NULL) AS matching_requests,
        CASE WHEN NOT is_valid THEN 'invalid' WHEN total > 0 THEN 'ok' ELSE 'no_match' END AS status
    FROM asked LEFT JOIN totals USING (search_id))"""

ANSWER_SEARCHES = f"""
WITH searches AS (FROM api_searches), {_ANSWERS}
SELECT search_id, resource, status, matching_requests FROM answers"""

ANSWER_FORM_SEARCHES = rf"""
WITH forms AS (
    SELECT *,
        coalesce(upper(resource_name) = 'OLS' AND regexp_matches(ontology_id, '[^\s\v\x85\pZ]'),
            false) AS sends_ontology,
        list_reverse(list_transform(
            list_filter(pairs, lambda p: p.param_name != '' AND p.param_value != ''),
            lambda p: {{k: p.param_name, v: p.param_value}})) AS filled
    FROM form_searches),
searches AS (
    SELECT form_id AS search_id, resource_name, start_date, end_date, country,
        if(sends_ontology, lower(ontology_id), NULL) AS ontology_id,
        if(sends_ontology, NULL, nullif(endpoint, '')) AS endpoint,
        if(len(filled) > 0, {pairs_to_json(deduplicate_pairs("filled"))}, NULL) AS parameters
    FROM forms),
{_ANSWERS}
SELECT search_id AS form_id, ontology_id AS sent_ontology, endpoint AS sent_endpoint,
    parameters AS sent_parameters, resource, status, matching_requests
FROM answers"""

PAGE_NAME_USAGE = r"""
WITH paths AS (
    SELECT endpoint_path, count(*) AS n FROM requests JOIN endpoints USING (endpoint_id)
    GROUP BY ALL),
names AS (
    SELECT regexp_extract(endpoint_path, '/([^/]+)\z', 1) AS page_name, sum(n)::BIGINT AS requests
    FROM paths WHERE page_name != '' GROUP BY ALL ORDER BY requests DESC, page_name LIMIT 1000)
SELECT page_name, requests, sum(n)::BIGINT AS matching_requests
FROM names JOIN paths ON contains(endpoint_path, '/' || page_name) GROUP BY ALL"""

SEARCH_WITH_STORED_TOKENS = f"""
WITH {STAGED_REQUESTS}, {STORED},
served AS (
    SELECT request_date, country_name, endpoint_path, false AS is_new, false AS has_new_endpoint,
        (SELECT list(param_value) FROM request_params p
            WHERE p.request_id = s.request_id AND param_name = 'ontologyId') AS named
    FROM stored s WHERE resource_name = 'OLS'
    UNION ALL
    SELECT request_date, country_name, endpoint_path, true,
        endpoint_path NOT IN (
            SELECT endpoint_path FROM endpoints JOIN resources USING (resource_id)
            WHERE resource_name = 'OLS'),
        [parameters ->> 'ontologyId']
    FROM staged_requests ANTI JOIN stored USING ({REQUEST_KEY}) WHERE resource_name = 'OLS'),
asked AS (FROM api_searches WHERE upper(resource_name) = 'OLS' AND ontology_id != ''),
found AS (
    SELECT search_id, is_new, has_new_endpoint, list_contains(named, ontology_id) AS in_parameter,
        {path_contains_tokens("endpoint_path", "ontology_id")} AS in_path
    FROM asked JOIN served ON request_date
        BETWEEN coalesce(start_date, request_date) AND coalesce(end_date, request_date)
        AND (upper(coalesce(country, '')) IN ('', 'ALL') OR country = country_name))
SELECT search_id, count(*) FILTER (NOT is_new) AS requests_before, count(is_new) AS requests_after,
    count(*) FILTER (in_path) AS path_requests,
    count(*) FILTER (in_path AND has_new_endpoint) AS new_endpoint_requests
FROM asked LEFT JOIN (FROM found WHERE in_path OR in_parameter) USING (search_id) GROUP BY ALL"""

ENDPOINT_SEARCH_TOKENS = """
WITH rules(token_rule, run) AS (VALUES ('plain', '[a-z0-9]+'), ('keep_underscore', '[a-z0-9_]+')),
held AS (
    SELECT DISTINCT token_rule, resource_name, endpoint_id,
        unnest(regexp_extract_all(lower(endpoint_path), run)) AS token
    FROM endpoints JOIN resources USING (resource_id), rules)
SELECT token_rule, resource_name, token, count(DISTINCT endpoint_id) AS endpoints,
    count(request_id) AS requests
FROM held LEFT JOIN requests USING (endpoint_id) GROUP BY ALL"""

ONTOLOGY_TERM_USAGE = """
WITH texts AS (
    SELECT request_id, endpoint_path AS text FROM requests JOIN endpoints USING (endpoint_id)
    UNION ALL SELECT request_id, param_value FROM request_params),
runs AS (
    SELECT request_id, unnest(regexp_extract_all(
        regexp_replace(regexp_replace(text, '%(25)?2F', '/', 'gi'), '%(25)?3A', ':', 'gi'),
        '[A-Za-z0-9_:]+')) AS run
    FROM texts),
terms AS (
    SELECT request_id, unnest(regexp_extract(
        lower(run), '^([a-z][a-z0-9_]*)[_:]([0-9]{7,})$', ['ontology_id', 'term_no']))
    FROM runs)
SELECT ontology_id, term_no, count(DISTINCT request_id) AS requests,
    count(DISTINCT resource_id) AS resources, count(DISTINCT country_id) AS countries,
    rank() OVER (PARTITION BY ontology_id ORDER BY count(DISTINCT request_id) DESC)::INT AS place
FROM terms JOIN requests USING (request_id) WHERE term_no != '' GROUP BY ontology_id, term_no"""
