"""Append-only Parquet tables, readable by any tool. Concurrent writers are not supported."""

import json
import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accesslens.functions.times import on_dates
from accesslens.operators.joins import find_missing_rows
from accesslens.operators.layout import DailyRowCounts, repartition_by_date
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import checkpoint, releasing_scratch


def read_folders(root: Location, folders: list[str], schema: StructType) -> DataFrame:
    """Read `folders` of the Parquet table at `root`. An empty list gives an empty DataFrame."""
    if not folders:
        null_exprs = (
            f"cast(NULL AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
        return root.spark.range(0).selectExpr(*null_exprs).limit(0)
    reader = root.spark.read.schema(schema).option("basePath", root.uri)
    return reader.parquet(*folders).select(*schema.names)


def _contiguous_row_index(materialized_df: DataFrame) -> Column | None:
    """Build a contiguous zero-based row index from partition sizes, or return None if empty."""
    row_counts = dict(materialized_df.groupBy(spark_partition_id()).count().collect())
    if not row_counts:
        return None
    offsets = list(
        accumulate(
            (
                row_counts.get(partition_id, 0)
                for partition_id in range(max(row_counts))
            ),
            initial=0,
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[spark_partition_id()]
    # The lower 33 bits hold the row number within the partition.
    return offset + monotonically_increasing_id() % (1 << 33)


@dataclass(frozen=True)
class AppendResult:
    """The result of an append: the row count, the dates written and the previous highest ID."""

    table: "Table"
    count: int = 0
    dates: Sequence[date] = ()
    after_id: int = 0

    def rows(self) -> DataFrame:
        """Read back the rows that were assigned new IDs. Must be called before the next append."""
        is_new = lit(self.count > 0) & (col(self.table.id_column) > self.after_id)
        return self.table.written(self.dates).where(is_new)


class Table:
    """A folder of Parquet files with an explicit schema, optionally partitioned by date.

    With a `base`, the table is a shallow clone: reads union the base with the table's own files,
    and writes go only to the latter. The base must not change while the clone is in use.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        id_column: str | None = None,
        date_column: str | None = None,
        sort_by: Sequence[str] = (),
        base: DataFrame | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.id_column = id_column
        self.date_column = date_column
        self.sort_by = sort_by
        self.base = base

    def create(self) -> None:
        """Create the folder with a schema file for external readers, preserving existing data."""
        metadata_file = self.folder / "_common_metadata"
        if not metadata_file.exists():
            buffer = pa.BufferOutputStream()
            pq.write_metadata(to_arrow_schema(self.schema), buffer)
            metadata_file.write(buffer.getvalue().to_pybytes())

    def written(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table without its base. With `dates`, only those partitions are listed."""
        return read_folders(self.folder, self.own_folders(dates), self.schema)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, including the base, pruned to `dates` if partitioned."""
        if self.base is None:
            return self.written(dates)
        base_df = self.base
        if dates is not None and self.date_column:
            base_df = base_df.where(on_dates(self.date_column, dates))
        return (
            self.written(dates).unionByName(base_df)
            if self.own_folders(dates)
            else base_df
        )

    def own_folders(self, dates: Iterable[date] | None) -> list[str]:
        """Return the data paths for `dates`, or for all dates if None, excluding the base."""
        names = {
            name for name in self.folder.names() if not name.startswith(("_", "."))
        }
        if dates is None or not self.date_column:
            return [self.folder.uri] if names else []
        requested_partitions = {f"{self.date_column}={day}" for day in dates}
        return [
            f"{self.folder}/{name}" for name in sorted(names & requested_partitions)
        ]

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream existing and new files, excluding the base, up to `max_files` per micro-batch."""
        path = (
            f"{self.folder}/{self.date_column}=*"
            if self.date_column
            else self.folder.uri
        )
        # Micro-batches put the partition column last, even if the stream started on an empty table.
        stream_schema = StructType(
            sorted(self.schema, key=lambda field: field.name == self.date_column)
        )
        reader = self.spark.readStream.schema(stream_schema).option(
            "basePath", self.folder.uri
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path).select(*self.schema.names)

    def last_id(self) -> int:
        """Return the highest ID in use. Scan the table only if no completed append recorded it."""
        last_id_file = self.folder / "_last_id"
        id_text = last_id_file.read_text() if last_id_file.exists() else ""
        if not id_text.endswith("\n"):
            id_text = f"{self.read().agg(F.max(self.id_column)).first()[0] or 0}\n"
            last_id_file.write(id_text)
        return int(id_text)

    def with_new_ids(self, rows: DataFrame) -> DataFrame:
        """Assign unused surrogate IDs. They are nondeterministic, so write the result only once.

        Each task uses its own ID range, so IDs have gaps but need no coordination and,
        unlike hashes, cannot collide.
        """
        first_id = lit(self.last_id() + 1)
        return rows.withColumn(self.id_column, first_id + monotonically_increasing_id())

    def append(
        self,
        rows: DataFrame,
        daily_counts: DailyRowCounts | None = None,
        keep_ids: bool = False,
    ) -> AppendResult:
        """Append rows, assigning new IDs unless `keep_ids` is set.

        Approximate `daily_counts` help balance the write. New IDs are consecutive in
        unpartitioned tables, such as dimensions.
        """
        if self.date_column:
            rows = self._lay_out(rows, daily_counts)
            row_index = monotonically_increasing_id()
        elif (row_index := _contiguous_row_index(rows := checkpoint(rows))) is None:
            # Skip the write: Spark would create an empty file, and streams would accumulate them.
            return AppendResult(self)
        last_id = self.last_id() if self.id_column else 0
        partition_columns = [self.date_column] if self.date_column else []
        if self.id_column and not keep_ids:
            rows = rows.withColumn(self.id_column, row_index + (last_id + 1))
        observation = Observation()
        rows = rows.select(*self.schema.names).observe(
            observation,
            F.count("*").alias("count"),
            F.max(self.id_column or lit(0)).alias("last_id"),
            expr(f"collect_set(unix_date({self.date_column or 'NULL'})) AS days"),
        )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)

        self._record_last_id(None)
        # Use a random attempt ID so that this commit does not also publish a killed job's output.
        write_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._write(rows, write_options)
        metrics = observation.get
        self._record_last_id(
            max(last_id, metrics["last_id"]) if metrics["count"] else last_id
        )
        dates = [
            date(1970, 1, 1) + timedelta(days=day) for day in sorted(metrics["days"])
        ]
        return AppendResult(self, metrics["count"], dates, last_id)

    def append_missing(
        self,
        rows: DataFrame,
        join_keys: list[str],
        daily_counts: DailyRowCounts | None = None,
        keep_ids: bool = False,
    ) -> AppendResult:
        """Append rows with new `join_keys`, checking only the dates in `daily_counts` if given."""
        with releasing_scratch():
            return self.append(
                find_missing_rows(self.read(daily_counts), rows, join_keys),
                daily_counts,
                keep_ids,
            )

    def _lay_out(
        self, rows: DataFrame, daily_counts: DailyRowCounts | None
    ) -> DataFrame:
        return repartition_by_date(rows, self.date_column, daily_counts)

    def _write(self, rows: DataFrame, options: dict[str, object]) -> None:
        rows.write.options(**options).parquet(
            self.folder.uri, "append", self.date_column
        )

    def _record_last_id(self, last_id: int | None) -> None:
        if self.id_column:
            (self.folder / "_last_id").write("" if last_id is None else f"{last_id}\n")
