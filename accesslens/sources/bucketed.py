"""Date-partitioned tables that are also hash-bucketed by one column.

Two such tables with the same bucket count can be joined and grouped on that column without a
shuffle. The files remain plain Parquet. Spark only uses bucketing recorded in its catalog, so the
folder is temporarily registered as an external table for each read or write.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from accesslens.operators.layout import ROWS_PER_TASK, DailyRowCounts
from accesslens.session import clone_session
from accesslens.sources.table import Table

# Bounds task memory, since a single task sorts and joins an entire bucket from each table.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(*tables: DataFrame) -> int:
    """Return a bucket count that keeps the combined rows per bucket under ROWS_PER_BUCKET."""
    return 2 + sum(table.count() for table in tables) // ROWS_PER_BUCKET


class BucketedTable(Table):
    """A `Table` bucketed by `bucket_column`. Each append writes one file per date and bucket."""

    def __init__(
        self, *args: object, bucket_column: str, buckets: int, **kwargs: object
    ):
        super().__init__(*args, **kwargs)
        self.bucket_column = bucket_column
        self.buckets = buckets

    def written(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the written rows, as in `Table.written`.

        Bucketing only applies when `dates` is None. Filters can still prune partitions.
        """
        if dates is not None or not self.own_folders(None):
            return super().written(dates)
        with self._declared() as table_name:
            return self.spark.table(table_name).select(*self.schema.names)

    def _lay_out(self, df: DataFrame, row_counts: DailyRowCounts | None) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            sum(row_counts.values()) // ROWS_PER_TASK if row_counts else self.buckets,
        )
        bucket_id = pmod(
            F.hash(col(self.bucket_column).cast("bigint")), lit(self.buckets)
        )
        return df.repartition(num_partitions, xxhash64(self.date_column, bucket_id))

    def _write(self, df: DataFrame, options: dict[str, object]) -> None:
        with self._declared(options) as table_name:
            df.select(*self.spark.table(table_name).columns).write.insertInto(
                table_name
            )

    @contextmanager
    def _declared(self, options: dict[str, object] | None = None) -> Iterator[str]:
        # Keep the folder layout as the only source of partition metadata, as for all other tables.
        ddl_session = clone_session(
            self.spark, {"spark.sql.hive.manageFilesourcePartitions": False}
        )
        table_name = f"default.accesslens_{uuid.uuid4().hex}"
        table_options = {**(options or {}), "path": self.folder.uri}
        ddl_session.sql(f"""
            CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet
            OPTIONS ({", ".join(f"{_quote_sql_literal(key)} {_quote_sql_literal(value)}" for key, value in table_options.items())})
            PARTITIONED BY ({self.date_column})
            CLUSTERED BY ({self.bucket_column}) SORTED BY ({", ".join(self.sort_by)})
            INTO {self.buckets:d} BUCKETS
            """)
        try:
            yield table_name
        finally:
            # Dropping an external table does not delete its files.
            ddl_session.sql(f"DROP TABLE {table_name}")


def _quote_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
