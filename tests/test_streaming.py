"""Tests for file-based streams, covering late data, restarts and replayed micro-batches."""

import json
import os
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from accesslens import schemas
from accesslens.operators.hits import WEB, to_log_schema
from accesslens.plans.load import load_files, load_staging
from accesslens.plans.maintenance import daily_stats_table
from accesslens.sources.summary import SummaryTable
from accesslens.streaming import counters
from accesslens.streaming.runner import Run
from tests.support import to_multiset, column, staged

DAY = date(2025, 2, 28)
NOON = datetime(2025, 2, 28, 12)


@dataclass(frozen=True)
class CrashingRun(Run):
    """A runner that fails after processing a batch but before committing it to the checkpoint."""

    def start(self, df, handler, mode="append"):
        def handle_and_crash(batch, batch_id):
            handler(batch, batch_id)
            raise OSError("machine lost")

        return super().start(df, handle_and_crash, mode)


@pytest.fixture
def star(snapshot):
    return snapshot(
        resources=[(1, "OLS"), (2, "GWAS")],
        endpoints=[(1, "/search", 1), (2, "/efo", 1)],
        resource_config=[("OLS", "h", ["/*", "/a"])],
    )


@pytest.fixture
def arrive(spark, snapshot, work):
    """A helper that appends rows to a table's input directory and returns a stream over it."""

    def append(name, *rows):
        snapshot(**{name: rows}).table(name).write.parquet(f"{work}/{name}", "append")
        return spark.readStream.schema(schemas.SNAPSHOT_SCHEMAS[name]).parquet(
            f"{work}/{name}"
        )

    return append


def batch_sizes(query) -> list[int]:
    return [batch.numInputRows for batch in query.recentProgress if batch.numInputRows]


def test_replayed_batch_is_not_double_counted(star, arrive, work):
    table = daily_stats_table(work / "daily")

    def run_stream(runner, *rows):
        requests = arrive("requests", *rows)
        counters.count_daily_requests(
            requests, lambda: star, table, runner
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="machine lost"):
        run_stream(CrashingRun(f"{work}/checkpoint"), (1, DAY, 1, 1, NOON, None))
    run_stream(
        Run(f"{work}/checkpoint"), (2, DAY, 1, 1, NOON - timedelta(hours=1), None)
    )
    assert table.read().collect() == [(DAY, "OLS", "/search", None, 2)]


def test_hits_from_failed_batch_are_counted_exactly_once(
    star, arrive, work, monkeypatch
):
    hourly = counters.HourlyHits(work / "hourly")
    runner = Run(f"{work}/checkpoint")

    def run_stream(*hit_ids):
        web_hits = arrive(
            "web_hits", *[(n, str(NOON), "h", "/a", None, NOON) for n in hit_ids]
        )
        hourly.start(
            to_log_schema(web_hits, WEB), star.rules(), runner
        ).awaitTermination()

    def crash(*_):
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(SummaryTable, "add", crash)
        run_stream(1, 1, 2)
    run_stream(2, 3)
    assert hourly.counts().collect() == [("OLS", "web", NOON, 3)]


def test_parameters_and_requests_can_arrive_in_any_order(star, arrive, work):
    usage = counters.OntologyUsage(work / "usage", "efo")

    def run_stream(requests, param_request_ids):
        usage.start(
            arrive(
                "requests", *[(n, DAY, *ids, NOON, None) for n, ids in requests.items()]
            ),
            arrive(
                "request_params",
                *[(n, n, DAY, "ontologyId", "efo") for n in param_request_ids],
            ),
            lambda: star,
            Run(f"{work}/checkpoint"),
        ).awaitTermination()
        return usage.counts().collect()

    assert run_stream({1: (1, 1)}, param_request_ids=[2, 3, 4]) == []
    assert run_stream(
        {2: (1, 1), 3: (1, 2), 4: (2, 2), 5: (1, 2)}, param_request_ids=[1, 2]
    ) == [(DAY, 4)]
    assert run_stream({6: (1, 1)}, param_request_ids=[1, 3, 5]) == [(DAY, 4)]


def test_late_requests_split_and_retract_inactivity_gaps(star, arrive, work):
    gaps = counters.InactivityGaps(work / "silences")

    def run_stream(*minute_offsets):
        rows = [
            (n, DAY, 1, 1, NOON + timedelta(minutes=n), None) for n in minute_offsets
        ]
        runner = Run(f"{work}/checkpoint")
        gaps.start(arrive("requests", *rows), lambda: star, runner).awaitTermination()
        return [seconds / 60 for seconds in column(gaps.current(), "silent_seconds")]

    assert run_stream(0, 181) == [181]
    assert run_stream(61) == [61, 120]
    assert run_stream(1, 121) == []


def test_inactivity_gaps_rewrite_only_changed_month_partitions(
    star, arrive, work, tmp_path
):
    gaps = counters.InactivityGaps(work / "silences")

    def run_stream(*day_offsets):
        rows = [(n, DAY, 1, 1, NOON + timedelta(days=n), None) for n in day_offsets]
        runner = Run(f"{work}/checkpoint")
        gaps.start(arrive("requests", *rows), lambda: star, runner).awaitTermination()
        return sorted(
            folder.name[-5:-3] for folder in tmp_path.glob("silences/*/month=*")
        )

    assert run_stream(-40, -10, -5) == ["01", "02"]
    assert run_stream(0) == run_stream(-5) == ["01", "02", "02"]
    assert column(gaps.current(), "silent_seconds") == [n * 86_400 for n in (5, 5, 30)]


def test_summary_rejects_batch_id_from_reset_checkpoint(spark, work):
    table = SummaryTable(work, "day date, n bigint", "day")
    df = spark.sql(f"SELECT DATE'{DAY}' AS day, 1L AS n")
    table.add(df, "n", batch_id=5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.add(df, "n", batch_id=0)


def test_batches_append_deltas_until_partition_is_compacted(spark, work):
    table = SummaryTable(work, "day date, path string, n bigint", "day", expire=True)

    def add_batch(batch_id: int) -> None:
        path_expr = f"explode(array('/', '/{batch_id}')) AS path"
        table.add(
            spark.sql(f"SELECT DATE'{DAY}' AS day, {path_expr}, 1L AS n"),
            "n",
            batch_id,
            20,
        )

    for batch_id in range(20):
        add_batch(batch_id)
    assert spark.read.parquet(work.uri).count() == 2 * 20
    assert column(table.read(), "n") == [1] * 20 + [20]
    add_batch(20)
    assert (
        column(spark.read.parquet(work.uri), "n")
        == column(table.read(), "n")
        == [1] * 21 + [21]
    )


def test_failed_write_leaves_summary_unchanged(spark, work):
    table = SummaryTable(work, "day date, n bigint", "day")
    table.replace(spark.sql(f"SELECT DATE'{DAY}' AS day, 1L AS n"))
    with pytest.raises(Exception, match="no space"):
        table.replace(
            table.read().selectExpr("day", "bigint(raise_error('no space')) AS n")
        )
    assert to_multiset(table.read()) == to_multiset([(DAY, 1)])

    table.replace(table.read().selectExpr("day", "n + 1 AS n"))
    (work / "_versions/hint").write()
    assert to_multiset(table.read()) == to_multiset([(DAY, 2)])
