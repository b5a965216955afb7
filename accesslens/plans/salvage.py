"""Recover a valid store from a corrupted one, dropping as few rows as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from accesslens import schemas
from accesslens.operators.integrity import ADVISORY, NATURAL_KEY, POINTS_TO, row_rules
from accesslens.operators.joins import lookup
from accesslens.operators.star import Star
from accesslens.plans.maintenance import copy_star
from accesslens.sources.scratch import Scratch, releasing_scratch
from accesslens.sources.store import Store
from accesslens.sources.table import Table

COUNTRY_CLEARED = "country_cleared"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def salvage(damaged: Star, target: Store) -> DataFrame:
    """Copy the valid rows of a star schema to `target` and return its `salvaged` report table.

    A row is rejected with the first reason that applies: `repeated_id`, `null_field`, `too_long`,
    `out_of_range` under the target's rules, `dangling` if its parent row is missing or rejected,
    and `repeated_key` if a retained row with a lower id has the same natural key. When ids are
    duplicated, a row that passes the row-level rules is preferred. A request whose country is
    missing or rejected is retained with a null `country_id` and reported as `country_cleared`.
    The report holds every affected row in full, as JSON, with its table, id and reason.
    The source is not modified, and an interrupted run is safe to retry.
    """
    report = Table(target.root / "salvaged", schemas.SALVAGED)
    valid_tables = {}
    violations = None
    with releasing_scratch():
        for table_name in schemas.STORE_SCHEMAS:
            columns = damaged.table(table_name).columns
            flagged_df = _validate_rows(
                table_name, damaged.table(table_name), valid_tables, target
            )
            valid_df = flagged_df.filter(
                f"reason IS NULL OR reason = '{COUNTRY_CLEARED}'"
            )
            if table_name == "requests":
                valid_df = valid_df.withColumn(
                    "country_id", expr("nvl2(reason, NULL, country_id)")
                )
            valid_tables[table_name] = valid_df.select(*columns)
            table_violations = flagged_df.filter("reason IS NOT NULL").select(
                lit(table_name).alias("table_name"),
                col(schemas.ID_COLUMN[table_name]).alias("row_id"),
                "reason",
                to_json(struct(*columns), _JSON_OPTIONS).alias("raw"),
            )
            violations = (
                table_violations
                if violations is None
                else violations.union(table_violations)
            )
        report.append(violations.exceptAll(report.read()))
        copy_star(Star(valid_tables.get), target)
    return report.read()


def _validate_rows(
    table_name: str, df: DataFrame, valid_tables: dict[str, DataFrame], target: Store
) -> DataFrame:
    """Add a `reason` column with each row's first violation, or null if the row is valid."""
    scratch = Scratch(target.spark)
    columns = df.columns
    primary_key = [schemas.ID_COLUMN[table_name]]
    rules = row_rules(table_name, columns, target.rules)
    failed_rule = coalesce(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    tracking_columns = {
        "row_no": monotonically_increasing_id(),
        "reason": lit(None).cast("string"),
    }
    df = scratch.save(df.withColumns(tracking_columns))
    input_df = df
    df = _flag_duplicates(df, primary_key, [failed_rule, *columns], "repeated_id")

    is_orphan = lit(False)
    for parent, foreign_key in POINTS_TO.get(table_name, {}).items():
        parent_keys = valid_tables[parent].select(
            *foreign_key, lit(True).alias(f"in_{parent}")
        )
        df = lookup(df, parent_keys, foreign_key, "left", keys_from=input_df)
        if parent != "countries":
            is_orphan |= col(f"in_{parent}").isNull()
    df = df.withColumn(
        "reason", coalesce("reason", failed_rule, when(is_orphan, "dangling"))
    )
    if (table_name, "repeated_key") not in ADVISORY:
        df = _flag_duplicates(
            scratch.save(df), NATURAL_KEY[table_name], primary_key, "repeated_key"
        )
    if "in_countries" in df.columns:
        country_reason = when(
            expr("country_id IS NOT NULL AND in_countries IS NULL"), COUNTRY_CLEARED
        )
        df = df.withColumn("reason", coalesce("reason", country_reason))
    return scratch.save(df.select(*columns, "reason"))


def _flag_duplicates(
    df: DataFrame, key: list[str], order_by: list[Column | str], reason: str
) -> DataFrame:
    """Set `reason` on all but the first unflagged row for each `key`, ordered by `order_by`.

    The first row is found by aggregation, which stays cheap even if corruption has skewed the key.
    """
    # Wrap the key in a struct to make the join null-safe.
    keyed_df = df.withColumn("key", struct(*key))
    first_rows = (
        keyed_df.filter("reason IS NULL")
        .groupBy("key")
        .agg(
            min_by("row_no", struct(*order_by, "row_no")).alias("first"),
            count("*").alias("n"),
        )
    )
    first_rows = Scratch(df.sparkSession).save(first_rows.filter("n > 1").drop("n"))
    updated_reason = coalesce("reason", when(col("row_no") != col("first"), reason))
    return (
        lookup(keyed_df, first_rows, "key", "left")
        .withColumn("reason", updated_reason)
        .drop("key", "first")
    )
