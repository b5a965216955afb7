"""Store maintenance: purge requests and materialize the daily stats view."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from accesslens import schemas
from accesslens.operators import star as model
from accesslens.operators.integrity import refuse_clashing_ids
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.search import filter_dates, matches_resource
from accesslens.session import run_concurrently
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch, leaves_only_result
from accesslens.sources.store import Store
from accesslens.sources.summary import SummaryTable


def purge(
    star: model.Star,
    target: Store,
    before: date | None = None,
    resources: Sequence[str] = (),
    tables: Iterable[str] = schemas.STORE_SCHEMAS,
) -> None:
    """Copy a store, excluding requests dated earlier than `before` or made to `resources`.

    The purge cascades to request parameters; dimensions listed in `tables` are copied in full. The
    source is not modified, and an interrupted purge is safe to rerun.
    """
    purge_condition = lit(False)
    for name in resources:
        purge_condition |= matches_resource(star, name)
    # Parameters share their request's date, so partition pruning applies to both tables.
    retained = model.delete_requests(filter_dates(star, start=before), purge_condition)
    copy_star(retained, target, tables)


def copy_star(
    star: model.Star, target: Store, tables: Iterable[str] = schemas.STORE_SCHEMAS
) -> None:
    """Copy a star's rows into a store, preserving ids, e.g. when migrating from a database.

    Raises `ValueError` without writing if an id already exists in the store with different
    content. Use `merge_stores` in that case.
    """
    tables = list(tables)

    def check_id_conflicts(name: str) -> None:
        refuse_clashing_ids(name, target.table(name).read(), star.table(name))

    checks = (partial(check_id_conflicts, name) for name in tables)
    daily_counts, *_ = run_concurrently(
        target.spark, lambda: count_rows_by_day(star.requests), *checks
    )

    def copy_table(name: str) -> None:
        table = target.table(name)
        table.append_missing(
            star.table(name), [table.id_column], daily_counts, keep_ids=True
        )

    run_concurrently(target.spark, *(partial(copy_table, name) for name in tables))
    target.update_tokens()


def daily_stats_table(folder: Location, expire: bool = False) -> SummaryTable:
    """Return the table that materializes the daily stats view."""
    return SummaryTable(folder, schemas.DAILY_STATS, "request_date", expire)


def write_daily_stats(
    star: model.Star, table: SummaryTable, dates: Sequence[date] | None = None
) -> None:
    """Refresh the daily stats table, either in full or for the `dates` affected by a load."""
    table.replace(
        model.daily_request_stats(star if dates is None else star.on_dates(dates)),
        dates,
    )


@leaves_only_result
def merge_staged_requests(
    star: model.Star, sound: DataFrame, table: SummaryTable
) -> DataFrame:
    """Upsert daily stats to include the valid staged entries in `sound` before they are loaded.

    Each group with new requests is set to its count in the star plus the delta, so the merge is
    idempotent. Only affected dates are rewritten. Returns those groups with their `added` counts.
    """
    scratch = Scratch(table.spark)
    staged = scratch.save(model.first_in_files(sound).drop("url"))
    star = star.on_dates(count_rows_by_day(staged))
    increments = model.new_requests(star, staged).selectExpr(
        *schemas.DAILY_KEY, "1L AS request_count", "1L AS added"
    )
    updates = scratch.save(
        model.daily_request_stats(star)
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(*schemas.DAILY_KEY)
        .agg(
            F.sum("request_count").alias("request_count"), F.sum("added").alias("added")
        )
        .filter("added > 0")
    )
    if dates := count_rows_by_day(updates):
        table.upsert(updates, "request_count", dates)
    return updates.drop("request_count")
