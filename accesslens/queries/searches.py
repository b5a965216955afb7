"""Single and batch search queries over request usage data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from accesslens.functions.urls import KEEP_UNDERSCORE, NAMING, PLAIN_SEPARATOR
from accesslens.operators import search, search_batch
from accesslens.operators.star import Star
from accesslens.plans.load import load_files
from accesslens.queries import RULES
from accesslens.reports import ontologies, paths
from accesslens.session import run_concurrently
from accesslens.sources.scratch import Scratch
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.store import Store


def list_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searchable resources in sorted order."""
    return search.list_resources(Snapshot(spark, data_dir))


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searchable countries in sorted order."""
    return search.list_countries(Snapshot(spark, data_dir))


def search_resource_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with `trait=diabetes` to any GWAS API version from Dec 2024 to Feb 2025."""
    return search.search(
        Snapshot(spark, data_dir),
        "GWAS",
        start=date(2024, 12, 1),
        end=date(2025, 2, 28),
        endpoint="/gwas/api/v_/",
        parameters={"trait": "diabetes"},
    )


def search_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one country's requests to all resources since the start of 2025."""
    data = Snapshot(spark, data_dir)
    return search.search(
        data, search.ALL, start=date(2025, 1, 1), country="Zenmark, Republic of"
    )


def ontology_usage_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that reference the `efo` ontology in their path or as a parameter."""
    return search.search(Snapshot(spark, data_dir), "OLS", ontology_id="efo")


def ontology_request_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests for the `vex_core` ontology, with path and parameter match flags."""
    return search.ontology_requests(Snapshot(spark, data_dir), "vex_core")


def ontology_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ontologies by usage."""
    return ontologies.ontology_usage_ranking(Snapshot(spark, data_dir))


def requests_with_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that have both the `page=0` and `size=20` parameters."""
    star = search.filter_parameters(
        Snapshot(spark, data_dir), {"page": "0", "size": "20"}
    )
    return search.list_requests(star)


def answer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending API searches and return the status and match count of each."""
    data = Snapshot(spark, data_dir)
    results = search_batch.answer_searches(data, data.table("api_searches"))
    return results.select("search_id", "resource", "status", "matching_requests")


def answer_form_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all web form searches after applying the form's input normalization."""
    data = Snapshot(spark, data_dir)
    return search_batch.answer_forms(data, data.table("form_searches"))


def page_name_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 1,000 most requested page names, count the requests whose path contains each."""
    return paths.page_name_usage(Snapshot(spark, data_dir))


def search_with_stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ontology searches against a store's persisted tokens, before and after a load."""
    data = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=data, rules=RULES).keep_tokens()
    is_for_ontology = (upper("resource_name") == NAMING.resource) & (
        col("ontology_id") != ""
    )
    ontology_searches = data.table("api_searches").filter(is_for_ontology)

    def count_matches(metric_name: str, star: Star) -> DataFrame:
        results = search_batch.answer_searches(star, ontology_searches)
        return results.select("search_id", col("matching_requests").alias(metric_name))

    counts_before = count_matches("requests_before", store.read())
    added = load_files(data.files(), store).added.endpoints
    after = store.read()
    path_only = after.replace(request_params=after.request_params.limit(0))
    delta = path_only.replace(
        requests=after.requests.filter(col("endpoint_id") > added.after_id)
    )
    stars = {
        "requests_after": after,
        "path_requests": path_only,
        "new_endpoint_requests": delta,
    }
    counts = run_concurrently(
        spark, *(partial(count_matches, *item) for item in stars.items())
    )
    return reduce(
        lambda left, right: left.join(right, "search_id"), counts, counts_before
    )


def endpoint_search_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write endpoint tokens for two separators, and count endpoints and requests per token."""
    data = Snapshot(spark, data_dir)
    plain, underscored = (
        paths.endpoint_tokens(data, separator).withColumn("token_rule", lit(name))
        for name, separator in (
            ("plain", PLAIN_SEPARATOR),
            ("keep_underscore", KEEP_UNDERSCORE),
        )
    )
    return paths.token_traffic(
        data, Scratch(spark).save(plain.union(underscored)), "token_rule"
    )


def ontology_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms referenced in requests by usage within each ontology."""
    return ontologies.ontology_term_usage(Snapshot(spark, data_dir))
