"""Read hits from the web and FTP search indices, either from exports or live on the executors."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    substring,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from accesslens.functions.json_grammar import split_elements
from accesslens.functions.json_text import parse_json_elements
from accesslens.functions.times import utc_midnight
from accesslens.operators.entries import SOURCE_KEYS, hit_digest, with_entry_fields
from accesslens.operators.hits import FTP, WEB, filter_days
from accesslens.operators.routing import RULE_KEY, matches_rule
from accesslens.operators.tuning import with_pushdown_barrier
from accesslens.sources.index_client import IndexClient
from accesslens.sources.scratch import Scratch, checkpoint
from accesslens.sources.store import Quarantine

BAD_LINE = "bad_line"

_LOG_FIELDS = ["log_kind", "hit_id", *SOURCE_KEYS, "country_name", "digest", "document"]


def read_exported_hits(spark: SparkSession, path: str, log_kind: str) -> DataFrame:
    """Read an index export as log rows, keeping the raw JSON in `document`.

    Each line contains one search hit or an array of hits. Invalid JSON fails the job.
    """
    return _fail_on_invalid_json(_parse_lines(spark, path, log_kind)).select(
        *_LOG_FIELDS
    )


def read_export(spark: SparkSession, web_path: str, ftp_path: str) -> DataFrame:
    """Return the union of the web and FTP exports, which are reparsed on every action."""
    return read_exported_hits(spark, web_path, WEB).union(
        read_exported_hits(spark, ftp_path, FTP)
    )


def import_export(
    web_path: str,
    ftp_path: str,
    first_day: date,
    last_day: date,
    quarantine: Quarantine,
) -> DataFrame:
    """Like `read_export`, but materialized once for all steps of a fetch of the given UTC days.

    Invalid JSON lines go to `quarantine`, keyed by source file and a hash of their text.
    """
    spark = quarantine.spark
    parsed_df = _parse_lines(spark, web_path, WEB).union(
        _parse_lines(spark, ftp_path, FTP)
    )
    # A timestamp string starts with its local date, which is within one day of its UTC date.
    date_bounds = str(first_day - timedelta(days=1)), str(last_day + timedelta(days=2))
    filtered_df = parsed_df.filter(
        ~col("is_json") | col("ts_text").between(*date_bounds)
    )
    filtered_df = filtered_df.select(*_LOG_FIELDS, "is_json", "origin")
    materialized_df = Scratch(spark).save(filtered_df.sortWithinPartitions("ts_text"))
    quarantine.add(
        materialized_df.filter("NOT is_json").selectExpr(
            "origin",
            "xxhash64(document) AS pos",
            "'' AS resource_name",
            f"'{BAD_LINE}' AS reason",
            "make_valid_utf8(document) AS raw",
        )
    )
    return materialized_df.filter("is_json").select(*_LOG_FIELDS)


def _parse_lines(spark: SparkSession, path: str, log_kind: str) -> DataFrame:
    line = col("value")
    elements = when(line.rlike(r"\A\s*\["), split_elements("value")["text"])
    lines_df = spark.read.text(path).filter(line.rlike(r"\S"))
    return _parse_documents(
        lines_df.select(
            lit(log_kind).alias("log_kind"),
            col("_metadata.file_path").alias("origin"),
            explode(coalesce(elements, array(line))).alias("document"),
        )
    )


def _parse_documents(df: DataFrame) -> DataFrame:
    """Parse `document` into log columns, adding its `digest` and an `is_json` validity flag."""
    wrapped_df = with_pushdown_barrier(df, "alone", expr("'[' || document || ']'"))
    parsed_df = with_pushdown_barrier(
        wrapped_df, "elements", parse_json_elements("alone")
    ).selectExpr(
        *df.columns,
        "array_size(elements) <=> 1 AS is_json",
        "get(elements, 0).entry AS entry",
        "get(elements, 0).verbatim AS verbatim",
    )
    return with_entry_fields(parsed_df).withColumn("digest", hit_digest())


def _fail_on_invalid_json(parsed_df: DataFrame) -> DataFrame:
    """Raise on invalid JSON before a filter on the parsed fields can silently drop the row."""
    error = raise_error(concat(lit("not JSON: "), substring("document", 1, 80)))
    guard = when(~col("is_json"), error)
    return parsed_df.withColumns(
        {name: guard.otherwise(col(name)) for name in SOURCE_KEYS}
    )


@dataclass(frozen=True)
class SearchIndex:
    """A reader for the log indices that uses at most `connections` concurrent connections."""

    client: IndexClient
    connections: int = 16

    def probe(self, rules_df: DataFrame) -> None:
        """Fail fast if an index required by the rules is unreachable or authentication fails."""
        for log_kind in rules_df.agg(collect_set("log_kind")).first()[0]:
            self.client.search(log_kind, {"size": 1, "query": {"match_all": {}}})

    def scan(self, rules_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
        """Return one row per hit and matching rule in a UTC date range, for use by `fetch_logs`.

        Time and rule filters are pushed down to the index. Each rule's time range is split by hit
        count, so high-volume rules and hours are paginated in parallel. The index's phrase
        matching is less strict than a rule, so every hit is rechecked in Spark.
        """
        self.probe(rules_df)
        time_bounds = {
            "start_ms": unix_millis(utc_midnight(first_day)),
            "end_ms": unix_millis(utc_midnight(last_day, 1)),
        }
        ranges_df = rules_df.filter("host IS NOT NULL").withColumns(time_bounds)
        # Checkpoint the slices because a retried task could split a growing index differently.
        slices_df = checkpoint(
            ranges_df.repartition(self.connections).mapInArrow(
                self.client.split, ranges_df.schema
            )
        )
        documents_df = slices_df.repartition(self.connections).mapInArrow(
            self.client.read,
            StructType(list(ranges_df.schema)).add("document", "string"),
        )
        hits_df = _fail_on_invalid_json(_parse_documents(documents_df))
        matched_df = filter_days(hits_df.filter(matches_rule()), first_day, last_day)
        return matched_df.select(
            *RULE_KEY, *_LOG_FIELDS, "request_timestamp", "request_date"
        )
