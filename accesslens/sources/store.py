"""The request store, backed by a folder of Parquet tables."""

import time
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas
from accesslens.functions.urls import PLAIN_SEPARATOR
from accesslens.operators.entries import LoadRules
from accesslens.operators.star import Star, daily_request_stats
from accesslens.sources.bucketed import BucketedTable
from accesslens.sources.filesystem import Location
from accesslens.sources.journal import Journal
from accesslens.sources.table import AppendResult, Table
from accesslens.sources.token_index import TokenIndex

# Sort files by the search filter columns so that Parquet statistics enable data skipping.
_SORT_BY = {
    "endpoints": ["resource_id", "endpoint_path"],
    "requests": ["resource_id", "request_timestamp"],
    "request_params": ["param_name", "param_value"],
}


class Quarantine(Table):
    """A table of rejected files, entries and hits, with the rejection reason and raw JSON."""

    def __init__(self, folder: Location):
        super().__init__(folder, schemas.QUARANTINE)

    def add(self, rejected_df: DataFrame) -> AppendResult:
        """Append the rejected records that are not already quarantined."""
        return self.append_missing(
            rejected_df.distinct(), ["origin", "pos", "resource_name", "reason"]
        )


class Store:
    """The five star schema tables under `root`. Both fact tables are partitioned by `request_date`.

    With a `base`, the store is a shallow clone of that star schema and stores only appended rows.
    Every load parses and validates entries according to `rules`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        base: Star | None = None,
        rules: LoadRules = LoadRules(),
    ):
        self.spark = spark
        self.rules = rules
        self.root = Location(spark, str(root))
        self.base = base
        self.journal = Journal(self.root / "_pending")
        self.quarantine = Quarantine(self.root / "quarantine")
        self.tokens = TokenIndex(self.root / "path_tokens")
        self.buckets: int | None = (self.root / "_buckets").read_json()

    def table(self, name: str) -> Table:
        table_factory = Table
        if self.buckets and name in schemas.FACT_TABLES:
            table_factory = partial(
                BucketedTable, bucket_column="request_id", buckets=self.buckets
            )
        return table_factory(
            self.root / name,
            schemas.STORE_SCHEMAS[name],
            id_column=schemas.ID_COLUMN[name],
            date_column="request_date" if name in schemas.FACT_TABLES else None,
            sort_by=_SORT_BY.get(name, ()),
            base=self.base.table(name) if self.base else None,
        )

    def create(self, buckets: int | None = None) -> "Store":
        """Create the tables that do not exist yet.

        With `buckets`, both fact tables are also bucketed by request ID, so requests join to their
        parameters without a shuffle. The bucket count determines the join's parallelism and the
        number of files each load writes per date. It must be set before the first load.
        """
        if buckets is not None and buckets != self.buckets:
            has_facts = any(
                self.table(name).own_folders(None) for name in schemas.FACT_TABLES
            )
            if buckets < 1 or self.buckets or has_facts:
                raise ValueError(
                    f"this store cannot have {buckets} buckets; copy it to a new one"
                )
            (self.root / "_buckets").publish(str(buckets))
            self.buckets = buckets
        for name in schemas.STORE_SCHEMAS:
            self.table(name).create()
        return self

    def keep_tokens(self, separator: str = PLAIN_SEPARATOR) -> "Store":
        """Build the endpoint token index used by searches. Later loads keep it up to date."""
        self.tokens.keep(separator, self.table("endpoints"))
        return self

    def update_tokens(self) -> None:
        """Index new endpoints. Jobs call this before writing requests that reference them."""
        self.tokens.update(self.table("endpoints"))

    def read(self, dates: Collection[date] | None = None) -> Star:
        """Read the store as a star schema, optionally limiting the fact tables to `dates`."""
        return Star(lambda name: self.table(name).read(dates), self.tokens.read)

    def read_settled(self, timeout: float = 3600) -> Star:
        """Like `read`, but ensure every request has its parameters, even during a concurrent load.

        Snapshot the requests first, then wait for any pending load before reading the other tables.
        """
        requests_df = self.table("requests").read()
        deadline = time.monotonic() + timeout
        while not self.journal.is_settled():
            if time.monotonic() >= deadline:
                raise TimeoutError(
                    f"a load into {self.root} is unfinished; run the load again"
                )
            time.sleep(1)
        return self.read().replace(requests=requests_df)

    def load_reports(self) -> DataFrame:
        """Return a report row for every file processed by any load."""
        return Table(self.root / "load_reports", schemas.FILE_REPORT).read()

    def additions(self) -> Star:
        """Return only the rows appended to this store, excluding the base."""
        return Star(lambda name: self.table(name).written())

    def register_views(self, prefix: str = "") -> Star:
        """Register snapshots of the five tables and `daily_request_stats` as temporary views."""
        star = self.read()
        for name in schemas.STORE_SCHEMAS:
            star.table(name).createOrReplaceTempView(f"{prefix}{name}")
        daily_request_stats(star).createOrReplaceTempView(
            f"{prefix}daily_request_stats"
        )
        return star
