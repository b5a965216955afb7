"""Pack hits into staged JSON files, and parse and validate the entries in those files.

A staging folder is represented as a DataFrame of `file_path` and `file_text`, whether it was
read from a file system, a stream or a table.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    floor,
    format_string,
    length,
    lit,
    map_keys,
    octet_length,
    regexp_extract,
    spark_partition_id,
    struct,
    to_json,
    try_variant_get,
    unix_millis,
    when,
    year,
)

from accesslens import schemas
from accesslens.functions import urls
from accesslens.functions.json_text import allow_duplicate_keys, parse_json_elements
from accesslens.operators.hits import parse_hits
from accesslens.operators.tuning import with_pushdown_barrier
from accesslens.schemas import STAGED_PATH_PATTERN

MAX_HITS_PER_FILE = 50_000
MAX_FILE_BYTES = 32 << 20

# Validation statuses (`verdict`). A file without entries is represented by one row at position -1.
VALID = "sound"
EMPTY_FILE = "empty_file"
BAD_FILE = "bad_file"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
PARSABLE_STATUSES = [VALID, OUT_OF_RANGE, TOO_LONG]

# Maps each log column to its key in an entry's `_source`. Dotted names are flat keys.
SOURCE_KEYS = {
    "ts_text": "@timestamp",
    "dest_host": "destination.address",
    "url_path": "url.path",
    "file_name": "file_name",
}


@dataclass(frozen=True)
class LoadRules:
    """Parsing and validation options for a load.

    `years` is an optional inclusive range; entries logged in any other year are out of range.
    Without `ftp_fallback`, an entry with no URL path gets an empty one instead of its file name.
    """

    years: tuple[int, int] | None = None
    ftp_fallback: bool = True

    def out_of_range(self) -> Column:
        """Return a predicate that is true when `request_date` falls outside `years`."""
        return ~year("request_date").between(*self.years) if self.years else lit(False)


def day_folder(day: date) -> str:
    """Return the folder for a fetch that starts on `day`, relative to the staging root."""
    return f"{day.year:04}/{day.month:02}/{day.day:02}"


def filter_staged_files(files: DataFrame) -> DataFrame:
    """Keep only the files whose path matches `year/month/day/resource/name.json`."""
    return files.filter(col("file_path").rlike(STAGED_PATH_PATTERN))


def filter_files_by_day(files: DataFrame, day: date) -> DataFrame:
    """Keep only the files in the staging folder for `day`."""
    return files.filter(col("file_path").startswith(f"{day_folder(day)}/"))


def entry_json(hits: DataFrame) -> Column:
    """Serialize a hit to JSON for staging, using the original `document` column if present."""
    if "document" in hits.columns:
        return col("document")
    source_cols = [col(column).alias(key) for column, key in SOURCE_KEYS.items()]
    return to_json(
        struct(
            col("log_kind").alias("_index"),
            struct(*source_cols, struct("country_name").alias("geo")).alias("_source"),
            array(unix_millis("request_timestamp"), "hit_id").alias("sort"),
        )
    )


def hit_digest() -> Column:
    """Return a hash that identifies a parsed hit by its key and canonicalized content.

    Only the search ranking fields, `sort` and `_score`, are excluded, as they vary between fetches.
    """
    fields_sql = "try_cast(entry AS map<string, variant>)"
    content_sql = f"to_json(map_filter({fields_sql}, (key, value) -> key NOT IN ('sort', '_score')))"
    return expr(
        f"unhex(md5(to_json(hit_key) || coalesce(verbatim, {content_sql}, '')))"
    )


def source_digest(hits: DataFrame) -> Column:
    """Return the `hit_digest` that each hit will have once its `entry_json` is staged."""
    if "digest" in hits.columns:
        return col("digest")
    fields = {key: column for column, key in SOURCE_KEYS.items()} | {
        "geo": "struct(country_name)"
    }
    source_sql = ", ".join(f"'{key}', {value}" for key, value in sorted(fields.items()))
    content_sql = f"to_json(named_struct('_index', log_kind, '_source', named_struct({source_sql})))"
    return expr(
        f"unhex(md5(to_json(array(log_kind, string(hit_id))) || {content_sql}))"
    )


def pack_files(
    entries: DataFrame,
    folder: str,
    file_prefix: str,
    max_hits: int = MAX_HITS_PER_FILE,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Pack materialized (resource_name, request_timestamp, digest, entry) rows into JSON arrays.

    Files are named `<folder>/<resource>/<file_prefix>_*.json`. They are built per resource and
    input partition, so no task sorts more than one split, and roll over at `max_hits` entries or
    just past `max_bytes`. The output is deterministic across task retries. The `hits` column
    lists the timestamp and digest of each hit in the file.
    """
    preceding_rows = (
        Window.partitionBy("resource_name", "part")
        .orderBy("request_timestamp", "digest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_offset = coalesce(F.sum(octet_length("entry")).over(preceding_rows), lit(0))
    file_no = floor(count("*").over(preceding_rows) / max_hits) + floor(
        byte_offset / max_bytes
    )
    path = format_string(
        "%s/%s/%s_%05d_%05d.json",
        lit(folder),
        "resource_name",
        lit(file_prefix),
        "part",
        "file_no",
    )
    return (
        entries.withColumn("part", spark_partition_id())
        .withColumn("file_no", file_no)
        .groupBy("resource_name", "part", "file_no")
        .agg(
            collect_list("entry").alias("entries"),
            collect_list(struct("request_timestamp", "digest")).alias("hits"),
        )
        .select(
            path.alias("file_path"),
            concat(lit("["), array_join("entries", ",\n"), lit("]\n")).alias(
                "file_text"
            ),
            "hits",
        )
    )


def _variant_field_sql(path: str, data_type: str = "string") -> str:
    return f"try_variant_get(entry, '$.{path}', '{data_type}')"


def with_entry_fields(df: DataFrame) -> DataFrame:
    """Extract the log columns from the variant `entry` and flag whether it is a `well_formed` hit.

    `hit_key` holds the hit's index name and its id within that index, as strings.
    """
    allow_duplicate_keys(df.sparkSession)
    fields_ddl = "".join(f"`{key}`: string, " for key in SOURCE_KEYS.values())
    source = try_variant_get("entry", "$._source", f"struct<{fields_ddl}geo: variant>")
    return (
        with_pushdown_barrier(df, "source", source)
        .withColumn("geo", expr("try_cast(source.geo AS struct<country_name: string>)"))
        .selectExpr(
            *df.columns,
            "source IS NOT NULL AND (geo IS NOT NULL OR source.geo IS NULL"
            " OR is_variant_null(source.geo)) AS well_formed",
            f"coalesce({_variant_field_sql('_id', 'bigint')}, {_variant_field_sql('sort[1]', 'bigint')}) AS hit_id",
            f"array({_variant_field_sql('_index')}, coalesce({_variant_field_sql('_id')}, {_variant_field_sql('sort[1]')})) AS hit_key",
            *(f"source.`{key}` AS {column}" for column, key in SOURCE_KEYS.items()),
            "geo.country_name",
        )
    )


def explode_files(files: DataFrame) -> DataFrame:
    """Explode staged files into one row per entry, with raw fields mapped to log column names.

    Each file is parsed once, into variants, so a type mismatch in one entry does not affect the
    others. An input row with `first_pos` is a file chunk whose positions start at that offset.
    """
    first_pos = (
        col("first_pos") if "first_pos" in files.columns else lit(0).alias("first_pos")
    )
    return with_entry_fields(
        filter_staged_files(files)
        .select(
            "file_path",
            "file_text",
            first_pos,
            parse_json_elements("file_text").alias("entries"),
        )
        .select(
            "file_path",
            regexp_extract("file_path", STAGED_PATH_PATTERN, 1).alias("resource_name"),
            expr(
                "if(entries IS NULL, make_valid_utf8(file_text), NULL) AS broken_text"
            ),
            "first_pos",
            "entries",
        )
        .selectExpr(
            "* EXCEPT (entries)", "posexplode_outer(entries) AS (place, element)"
        )
        .selectExpr(
            "* EXCEPT (first_pos, place, element)",
            "nvl(first_pos + place, -1) AS pos",
            "element.*",
        )
    )


def extract_staged_hits(files: DataFrame, *extra_exprs: str) -> DataFrame:
    """Extract the hits from `files` built by `pack_files`, with their `folder_date` and resource.

    `extra_exprs` are SQL expressions for additional columns. They can read the full hit from the
    variant `entry`.
    """
    return (
        explode_files(files)
        .filter("pos >= 0")
        .selectExpr(
            "try_cast(replace(substring_index(file_path, '/', 3), '/', '-') AS date) folder_date",
            "resource_name",
            "try_variant_get(entry, '$._index', 'string') AS log_kind",
            "hit_id",
            *SOURCE_KEYS,
            "country_name",
            *extra_exprs,
        )
    )


def other_fields() -> str:
    """Build SQL for `other_fields`: the `_source` fields of `entry` that no load uses, as JSON."""
    known_keys = ", ".join(f"'{key}'" for key in [*SOURCE_KEYS.values(), "geo"])
    source_sql = _variant_field_sql("_source", "map<string, variant>")
    return f"to_json(map_filter({source_sql}, (key, value) -> key NOT IN ({known_keys}))) AS other_fields"


def _has_long_param_name() -> Column:
    max_length = schemas.MAX_PARAMETER_NAME
    param_names = map_keys(urls.query_parameters("url"))
    # Decoding never lengthens a name, so only URLs with a long raw name are decoded here.
    return (
        (octet_length("url") > max_length)
        & col("url").rlike(f"[?&][^&=]{{{max_length + 1}}}")
        & exists(param_names, lambda name: length(name) > max_length)
    )


def validation_status(
    rules: LoadRules, has_long_param_name: Column | None = None
) -> Column:
    """Return `VALID` if a parsed hit meets the store's constraints, else the first failure reason.

    Pass `has_long_param_name` to override the parameter name length check when the parameters
    are not in a `url` column.
    """
    too_long = (
        (length("resource_name") > schemas.MAX_RESOURCE_NAME)
        | (length("country_name") > schemas.MAX_COUNTRY_NAME)
        | (
            _has_long_param_name()
            if has_long_param_name is None
            else has_long_param_name
        )
    )
    return (
        when(col("request_timestamp").isNull(), BAD_TIME)
        .when(rules.out_of_range(), OUT_OF_RANGE)
        .when(too_long, TOO_LONG)
        .otherwise(VALID)
    )


_PARSED_COLUMNS = [*schemas.REQUEST_KEY, "url", "country_name", "verdict"]


def validate_entries(files: DataFrame, rules: LoadRules) -> DataFrame:
    """Return the `explode_files` rows with request fields and a validation status (`verdict`)."""
    status = (
        when(col("broken_text").isNotNull(), BAD_FILE)
        .when(col("pos") < 0, EMPTY_FILE)
        .when(~col("well_formed"), BAD_SHAPE)
        .otherwise(validation_status(rules))
    )
    return with_pushdown_barrier(
        parse_hits(explode_files(files), rules.ftp_fallback), "verdict", status
    )


def parse_files(files: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Parse and validate every entry in the staged files.

    An entry is identified by `origin` (the file path) and `pos` (its position in the file). Each
    row has the request fields, a `verdict` and, if the entry is invalid, its `raw` JSON.
    """
    return validate_entries(files, rules).selectExpr(
        "file_path AS origin",
        "pos",
        *_PARSED_COLUMNS,
        f"if(verdict = '{VALID}', NULL, coalesce(broken_text, verbatim, to_json(entry))) AS raw",
    )


def parse_routed(routed: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Parse unstaged hits like `parse_files`; `origin` is the log kind and `pos` is the hit id."""
    parsed = parse_hits(routed, rules.ftp_fallback)
    return with_pushdown_barrier(parsed, "verdict", validation_status(rules)).select(
        col("log_kind").alias("origin"),
        col("hit_id").alias("pos"),
        *_PARSED_COLUMNS,
        when(col("verdict") != VALID, entry_json(routed)).alias("raw"),
    )


def sound(entries: DataFrame) -> DataFrame:
    """Keep only the entries that passed validation."""
    return entries.filter(col("verdict") == VALID).drop("verdict", "raw")


def filter_parsable(entries: DataFrame) -> DataFrame:
    """Keep the entries that parse as a request, even if they violate the store's constraints."""
    return entries.filter(col("verdict").isin(PARSABLE_STATUSES)).drop("verdict", "raw")


def build_quarantine_rows(
    entries: DataFrame, accepted_statuses: list[str] | None = None
) -> DataFrame:
    """Build quarantine rows for corrupt files and for entries outside `accepted_statuses`."""
    return entries.filter(
        ~col("verdict").isin(EMPTY_FILE, *(accepted_statuses or [VALID]))
    ).selectExpr(
        "origin", "bigint(pos) AS pos", "resource_name", "verdict AS reason", "raw"
    )


def compute_load_stats(entries: DataFrame) -> DataFrame:
    """Compute load statistics per file.

    Each row has a corrupt-file flag, entry counts, and the number of distinct endpoints and
    countries among the valid entries.
    """
    is_valid = col("verdict") == VALID
    return entries.groupBy(col("origin").alias("file_path"), "resource_name").agg(
        bool_or(col("verdict") == BAD_FILE).alias("broken"),
        count_if(col("pos") >= 0).alias("total_entries"),
        count_if(is_valid).alias("processed"),
        count_if((col("pos") >= 0) & ~is_valid).alias("failed"),
        count_distinct(when(is_valid, col("endpoint_path"))).alias("unique_endpoints"),
        count_distinct(when(is_valid, col("country_name"))).alias("unique_countries"),
    )
