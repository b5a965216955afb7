"""DuckDB expressions and common table expressions shared by the `_sql` modules.

The SQL favors obvious correctness over performance, and shares no code with the Spark jobs.
Result timestamps are timezone-naive UTC.
"""

_TIMESTAMP_REGEX = (
    r"(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?"
    r"(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?"
)
_CONTINUATION_BYTE_REGEX = "%[89AB][0-9A-F]"
# Matches one percent-encoded UTF-8 sequence (possibly truncated) or unencoded text.
_PERCENT_ENCODED_REGEX = (
    f"(?is)%F0%[9AB][0-9A-F](?:{_CONTINUATION_BYTE_REGEX}){{0,2}}|%F4%8[0-9A-F](?:{_CONTINUATION_BYTE_REGEX}){{0,2}}"
    f"|%F[1-3](?:{_CONTINUATION_BYTE_REGEX}){{0,3}}|%E0%[AB][0-9A-F](?:{_CONTINUATION_BYTE_REGEX})?|%ED%[89][0-9A-F](?:{_CONTINUATION_BYTE_REGEX})?"
    f"|%E[1-9ABCEF](?:{_CONTINUATION_BYTE_REGEX}){{0,2}}|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE_REGEX}|%[0-9A-F]{{2}}|[^%]+|%"
)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def truncate_to_millis(timestamp: str) -> str:
    micros = f"epoch_us({timestamp})"
    return f"make_timestamp({micros} - ({micros} % 1000 + 1000) % 1000)"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z0-9]+')"


def path_contains_tokens(path: str, term: str) -> str:
    return f"(len({tokens(term)}) > 0 AND list_has_all({tokens(path)}, {tokens(term)}))"


def segments(path: str) -> str:
    return f"list_filter(string_split({path}, '/'), lambda piece: piece != '')"


def is_json(text: str) -> str:
    """Check for strict JSON, rejecting trailing commas, NaN and Infinity, which DuckDB accepts."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({text}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'))"


def json_pairs(text: str) -> str:
    """Parse a JSON object into [{k, v}], keeping the last value per key. Other input yields []."""
    json_object = (
        f"if({is_json(text)} AND try(json_type({text})) = 'OBJECT', {text}, '{{}}')"
    )
    zipped = (
        f"list_zip(json_keys({json_object}), json_extract_string({json_object}, '$.*'))"
    )
    return deduplicate_pairs(
        f"list_reverse(list_transform({zipped}, lambda z: {{k: z[1], v: z[2]}}))"
    )


def deduplicate_pairs(pairs: str) -> str:
    is_first = "list_position(list_transform(ps, lambda q: q.k), p.k) = i"
    return f"list_transform([{pairs}], lambda ps: list_filter(ps, lambda p, i: {is_first}))[1]"


def pairs_to_json(pairs: str) -> str:
    member = "to_json(p.k)::VARCHAR || ':' || coalesce(to_json(p.v)::VARCHAR, 'null')"
    members = f"list_transform(list_sort({pairs}), lambda p: {member})"
    return f"'{{' || coalesce(array_to_string({members}, ','), '') || '}}'"


def _url_decode(text: str) -> str:
    chunks = (
        f"regexp_extract_all(replace({text}, '+', ' '), '{_PERCENT_ENCODED_REGEX}')"
    )
    decoded = (
        f"list_transform({chunks}, lambda c: coalesce(try(url_decode(c)), chr(65533)))"
    )
    return f"coalesce(array_to_string({decoded}, ''), '')"


def _parse_hits(source: str) -> str:
    """Add url, endpoint_path, country, request_timestamp, request_date and pairs to raw hits."""
    pair = (
        f"{{k: {_url_decode('''split_part(piece, '=', 1)''')},"
        f" v: {_url_decode('''substr(piece, strpos(piece, '=') + 1)''')}}}"
    )
    params = "list_filter(string_split(query, '&'), lambda s: regexp_matches(s, '(?s)^[^=]*=.'))"
    return f"""
    SELECT *, if(request_timestamp IS NULL, NULL, try_cast(t.day AS DATE)) AS request_date,
        coalesce({deduplicate_pairs(f"list_transform({params}, lambda piece: {pair})")}, []) AS pairs
    FROM (
        SELECT *, split_part(url, '?', 1) AS endpoint_path, nullif(country_name, '') AS country,
            if(contains(url, '?'), substr(url, strpos(url, '?') + 1), NULL) AS query,
            CASE WHEN t.day >= '0001' THEN
                try_cast(t.day || ' ' || if(t.clock = '', '00:00:00', t.clock) AS TIMESTAMP)
                + to_microseconds(rpad(t.fraction, 6, '0')::BIGINT)
                - to_minutes(if(t.sign = '-', -1, 1) * coalesce(
                    try_cast(t.zone[1:2] AS INT) * 60 + try_cast(t.zone[4:5] AS INT), 0))
            END AS request_timestamp
        FROM (
            SELECT *, coalesce(url_path, file_name, '') AS url, regexp_extract(
                ts_text, '^{_TIMESTAMP_REGEX}$', ['day', 'clock', 'fraction', 'sign', 'zone']) AS t
            FROM ({source})))"""


HITS = f"""hits AS ({_parse_hits('''
    SELECT 'web' AS log_kind, hit_id, ts_text, dest_host, url_path, NULL::VARCHAR AS file_name,
        geo.country_name, indexed_at FROM web_hits
    UNION ALL
    SELECT 'ftp', hit_id, ts_text, NULL, NULL, file_name, geo.country_name, indexed_at
    FROM ftp_hits''')})"""

RULE_MATCHES = r"""
    CASE WHEN starts_with(pattern, '/pub/databases/')
        THEN log_kind = 'ftp' AND starts_with(file_name, regexp_replace(pattern, '\*$', ''))
        ELSE log_kind = 'web' AND lower(dest_host) = lower(rule_host)
            AND (pattern = '/*' OR starts_with(url_path, pattern)) END"""

ROUTED = f"""{HITS},
rules AS (
    SELECT DISTINCT * FROM (
        SELECT resource_name, dest_host AS rule_host, unnest(patterns) AS pattern
        FROM resource_config)
    WHERE pattern IS NOT NULL),
routed AS (SELECT * FROM hits JOIN rules ON {RULE_MATCHES})"""

ENTRIES = rf"""
staged AS (
    SELECT file_path, file_text, split_part(file_path, '/', 4) AS resource_name,
        NOT {is_json("file_text")} AS broken
    FROM staged_files WHERE regexp_full_match(file_path, '\d+/\d+/\d+/[^/]+/[^/]+\.json')),
elements AS (
    SELECT file_path, resource_name, unnest(list) AS entry, (unnest(range(len(list))))::INT AS pos
    FROM (
        SELECT *, if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS list
        FROM (SELECT *, if(broken, '[]', file_text)::JSON AS doc FROM staged))),
entries AS (
    SELECT *, {pairs_to_json("pairs")} AS parameters, CASE
        WHEN json_type(entry, '$._source') IS DISTINCT FROM 'OBJECT'
            OR json_type(entry, '$._source.geo') NOT IN ('OBJECT', 'NULL') THEN 'bad_shape'
        WHEN request_timestamp IS NULL THEN 'bad_time'
        WHEN year(request_date) NOT BETWEEN 2024 AND 2027 THEN 'out_of_range'
        WHEN length(resource_name) > 100 OR length(country) > 255
            OR len(list_filter(pairs, lambda p: length(p.k) > 100)) > 0 THEN 'too_long'
        END AS reason
    FROM ({_parse_hits('''
        SELECT *, entry ->> '$._source."@timestamp"' AS ts_text,
            entry ->> '$._source."url.path"' AS url_path,
            entry ->> '$._source.file_name' AS file_name,
            entry ->> '$._source.geo.country_name' AS country_name
        FROM elements''')})),
parsable AS (SELECT * FROM entries WHERE reason IS NULL OR reason IN ('out_of_range', 'too_long')),
sound AS (SELECT * FROM entries WHERE reason IS NULL)"""

REQUEST_KEY = "resource_name, endpoint_path, request_date, request_timestamp"

# Deduplicated staged requests, with the country and parameters that a load would assign.
STAGED_REQUESTS = f"""{ENTRIES},
staged_requests AS (
    SELECT {REQUEST_KEY}, first(country ORDER BY pos) AS country_name,
        coalesce(first(parameters ORDER BY pos) FILTER (len(pairs) > 0), '{{}}') AS parameters,
        coalesce(first(len(pairs) ORDER BY pos) FILTER (len(pairs) > 0), 0) AS parameter_rows
    FROM (FROM sound QUALIFY file_path = min(file_path) OVER (PARTITION BY {REQUEST_KEY}))
    GROUP BY ALL)"""

STORED = f"""
stored AS (
    SELECT request_id, request_date, {to_utc("request_timestamp")} AS request_timestamp,
        r.resource_id, resource_name, endpoint_id, endpoint_path, country_id, country_name
    FROM requests r
    JOIN resources USING (resource_id)
    JOIN (SELECT endpoint_id, endpoint_path FROM endpoints) USING (endpoint_id)
    LEFT JOIN countries USING (country_id))"""

FOLDED_PARAMETERS = f"""
folded AS (
    SELECT request_id, request_date, coalesce(param_rows, 0)::BIGINT AS param_rows,
        {pairs_to_json("pairs")} AS parameters
    FROM requests LEFT JOIN (
        SELECT request_id, request_date, sum(n) AS param_rows,
            list({{k: param_name, v: v}}) AS pairs
        FROM (
            SELECT request_id, request_date, param_name, count(*) AS n,
                last(param_value ORDER BY param_id) AS v
            FROM request_params GROUP BY ALL)
        GROUP BY ALL) USING (request_id, request_date))"""

WIDE = f"""
wide AS (SELECT * REPLACE ({to_utc("request_timestamp")} AS request_timestamp) FROM wide_requests)"""


def has_parameter(name: str, value: str) -> str:
    """Check whether the request aliased as `s` has a parameter with the given name and value."""
    return f"""EXISTS (
        FROM request_params p WHERE p.request_id = s.request_id AND p.request_date = s.request_date
            AND p.param_name = {name} AND p.param_value = {value})"""
