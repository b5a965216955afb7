"""Explicit schemas, keys and limits for all tables. Schemas are never inferred."""

WEB_HITS = (
    "hit_id bigint, ts_text string, dest_host string, url_path string, "
    "geo struct<country_name: string>, indexed_at timestamp"
)
FTP_HITS = (
    "hit_id bigint, ts_text string, file_name string, "
    "geo struct<country_name: string>, indexed_at timestamp"
)
RESOURCE_CONFIG = "resource_name string, dest_host string, patterns array<string>"
STAGED_FILES = "file_path string, file_text string, modified_at timestamp"
LISTED_FILES = "file_path string, size bigint, modified_at timestamp"
# Path layout of a staged file: year/month/day/resource/name.json.
STAGED_PATH_PATTERN = r"\A[0-9]+/[0-9]+/[0-9]+/([^/]+)/[^/]+\.json\z"

RESOURCES = "resource_id bigint, resource_name string"
COUNTRIES = "country_id bigint, country_name string"
ENDPOINTS = "endpoint_id bigint, endpoint_path string, resource_id bigint"
REQUESTS = (
    "request_id bigint, request_date date, resource_id bigint, endpoint_id bigint, "
    "request_timestamp timestamp, country_id bigint"
)
REQUEST_PARAMS = "param_id bigint, request_id bigint, request_date date, param_name string, param_value string"
PATH_TOKENS = "token string, endpoint_id bigint"

WIDE_REQUESTS = (
    "insert_no bigint, request_date date, request_timestamp timestamp, resource string, "
    "endpoint string, country string, parameters string"
)
WIDE_COMPUTED = (
    "event_id bigint, endpoint_base string, ontology_id string, year int, month int"
)

_SEARCH_CRITERIA_FIELDS = (
    "resource_name string, start_date date, end_date date, ontology_id string, "
    "country string, endpoint string"
)
API_SEARCHES = f"search_id bigint, {_SEARCH_CRITERIA_FIELDS}, parameters string"
FORM_SEARCHES = f"form_id bigint, {_SEARCH_CRITERIA_FIELDS}, pairs array<struct<param_name: string, param_value: string>>"

QUARANTINE = (
    "origin string, pos bigint, resource_name string, reason string, raw string"
)
SALVAGED = "table_name string, row_id bigint, reason string, raw string"
FILE_REPORT = (
    "file_path string, resource_name string, broken boolean, total_entries bigint, "
    "processed bigint, failed bigint, unique_endpoints bigint, unique_countries bigint"
)
DAILY_STATS = (
    "request_date date, resource_name string, endpoint_path string, country_name string, "
    "request_count bigint"
)

# Store tables in dependency order: each follows the tables it references.
STORE_SCHEMAS = {
    "resources": RESOURCES,
    "countries": COUNTRIES,
    "endpoints": ENDPOINTS,
    "requests": REQUESTS,
    "request_params": REQUEST_PARAMS,
}
FACT_TABLES = ("requests", "request_params")
ID_COLUMN = {
    "resources": "resource_id",
    "countries": "country_id",
    "endpoints": "endpoint_id",
    "requests": "request_id",
    "request_params": "param_id",
}
SNAPSHOT_SCHEMAS = {
    **STORE_SCHEMAS,
    "web_hits": WEB_HITS,
    "ftp_hits": FTP_HITS,
    "resource_config": RESOURCE_CONFIG,
    "staged_files": STAGED_FILES,
    "wide_requests": WIDE_REQUESTS,
    "api_searches": API_SEARCHES,
    "form_searches": FORM_SEARCHES,
}

# Natural keys for requests and wide events, and the grouping key for the daily view.
REQUEST_KEY = ["resource_name", "endpoint_path", "request_date", "request_timestamp"]
EVENT_KEY = ["request_timestamp", "resource", "endpoint", "parameters"]
DAILY_KEY = ["request_date", "resource_name", "endpoint_path", "country_name"]
# Foreign key from a parameter row to its request.
PARENT_KEY = ["request_id", "request_date"]

# Maximum lengths accepted by the store, in code points.
MAX_RESOURCE_NAME = 100
MAX_PARAMETER_NAME = 100
MAX_COUNTRY_NAME = 255
