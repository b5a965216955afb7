"""Use the source logs to restore request parameters that earlier loads dropped or misassigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    collect_list,
    expr,
    map_entries,
    sort_array,
    struct,
)

from accesslens.functions import urls
from accesslens.operators import entries as staged
from accesslens.operators.joins import lookup
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.star import Star, with_dimension_names, request_parameters
from accesslens.operators.wide import collect_parameters
from accesslens.plans.maintenance import copy_star
from accesslens.plans.progress import ProgressCallback, log_step
from accesslens.schemas import PARENT_KEY, REQUEST_KEY
from accesslens.sources.scratch import Scratch, leaves_only_result
from accesslens.sources.store import Store


@leaves_only_result
def repair_parameters(
    star: Star, routed: DataFrame, target: Store, progress: ProgressCallback = log_step
) -> DataFrame:
    """Write the star's parameter table to `target`, repairing it from the `routed` hits.

    A request is repaired if it has valid hits with parameters, but none exactly matches its stored
    parameters. These are replaced with the parameters of the hit with the highest id. Returns each
    repaired request with `rows_before`, plus `rows_after` and `parameters` read back from `target`.
    The star is not modified, and an interrupted repair is safe to rerun.
    """
    scratch = Scratch(target.spark)
    hits = staged.sound(staged.parse_routed(routed, target.rules))
    hits = scratch.save(
        hits.filter(urls.has_parameters("url")).select(*REQUEST_KEY, "pos", "url")
    )
    corrupt_requests = scratch.save(
        _find_corrupt_requests(star.on_dates(count_rows_by_day(hits)), hits)
    )

    intact_params = lookup(
        star.request_params,
        corrupt_requests.select(*PARENT_KEY),
        PARENT_KEY,
        "left_anti",
    )
    copy_star(star.replace(request_params=intact_params), target, ["request_params"])
    progress("intact parameters")
    table = target.table("request_params")
    daily_counts = count_rows_by_day(corrupt_requests)
    table.append_missing(
        request_parameters(corrupt_requests), [*PARENT_KEY, "param_name"], daily_counts
    )
    progress("restored parameters")

    return corrupt_requests.join(
        collect_parameters(table.read(daily_counts)), PARENT_KEY
    ).selectExpr(*PARENT_KEY, "rows_before", "param_rows AS rows_after", "parameters")


def _find_corrupt_requests(star: Star, hits: DataFrame) -> DataFrame:
    """Return requests whose parameters match none of their hits, with the `url` to restore from."""
    param_struct = struct(
        col("param_name").alias("key"), col("param_value").alias("value")
    )
    stored_params = star.request_params.groupBy(*PARENT_KEY).agg(
        sort_array(collect_list(param_struct)).alias("pairs")
    )
    params_match = col("pairs").eqNullSafe(map_entries(urls.query_parameters("url")))
    return (
        hits.groupBy(*REQUEST_KEY, "url")
        .agg(F.max("pos").alias("hit_id"))
        .join(with_dimension_names(star, country=False), REQUEST_KEY)
        .join(stored_params, PARENT_KEY, "left")
        .groupBy(*PARENT_KEY, expr("bigint(nvl(array_size(pairs), 0)) AS rows_before"))
        .agg(
            bool_or(params_match).alias("agrees"),
            F.min(struct(bitwise_not("hit_id"), "url"))["url"].alias("url"),
        )
        .filter("NOT agrees")
    )
