"""Reconcile loaded request counts with a row-by-row loader's lower counts after a migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    expr,
    getbit,
    greatest,
    is_variant_null,
    lit,
    variant_get,
)

from accesslens.functions.urls import url_path
from accesslens.operators.entries import (
    PARSABLE_STATUSES,
    VALID,
    LoadRules,
    validate_entries,
)

_METRIC_COLUMNS = [
    "requests",
    "without_file_names",
    "without_null_fields",
    "without_failed_files",
]


def load_parity(files: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Count distinct staged `requests` per resource and date, then apply row-by-row loader rules.

    The rules are cumulative. `without_file_names` never uses an FTP file name as the path.
    `without_null_fields` also skips entries whose `geo` or `url.path` is an explicit null.
    `without_failed_files` also drops every file in which a remaining entry violates a store limit.
    """
    paths = "$._source.geo", "$._source['url.path']"
    has_null = greatest(
        *(is_variant_null(variant_get("entry", p, "variant")) for p in paths)
    )
    entries = validate_entries(files, rules).filter(
        col("verdict").isin(PARSABLE_STATUSES)
    )
    entries = entries.withColumns(
        {"skipped": has_null, "sound": col("verdict") == VALID}
    )
    failed = bool_or(expr("NOT sound AND NOT skipped")).over(
        Window.partitionBy("file_path")
    )
    # Emit two path variants per entry, each with a bitmask of the metrics it counts toward.
    path_variants_sql = """
        inline(array(
            struct(endpoint_path AS path, 1 AS figures),
            struct(web_path AS path, if(skipped, 2, if(failed, 6, 14)) AS figures)))
    """
    return (
        entries.withColumns(
            {"failed": failed, "web_path": url_path(expr("nvl(url_path, '')"))}
        )
        .filter("sound")
        .selectExpr(
            "resource_name", "request_date", "request_timestamp", path_variants_sql
        )
        .groupBy("resource_name", "request_date", "request_timestamp", "path")
        .agg(bit_or("figures").alias("figures"))
        .groupBy("resource_name", "request_date")
        .agg(
            *(
                F.sum(getbit("figures", lit(i))).alias(name)
                for i, name in enumerate(_METRIC_COLUMNS)
            )
        )
    )
