"""Track which hits are staged for a day without reparsing the staged files.

A sidecar index stores each file's hit count, checksum (sum of hashes) and digests per *slice*, that
is, per resource and hour. Counts and checksums are additive across files and include duplicates,
so they identify the slices that differ from the source. Digests are read only for those slices.
"""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    octet_length,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from accesslens.functions.times import HOUR, time_bucket
from accesslens.operators.entries import day_folder, hit_digest, explode_files
from accesslens.operators.hits import with_request_time
from accesslens.operators.joins import lookup
from accesslens.schemas import LISTED_FILES, STAGED_PATH_PATTERN
from accesslens.sources.scratch import Scratch
from accesslens.sources.staging import StagingFolder
from accesslens.sources.table import read_folders

_RECORD_SCHEMA = (
    f"{LISTED_FILES}, resource_name string, slice bigint, hits bigint, checksum decimal(38, 0), "
    "digests array<binary>"
)
_FILE_KEY = ["file_path", "size", "modified_at"]
_SLICE_KEY = ["resource_name", "slice"]
_DIGEST_HASH_SQL = "cast(xxhash64(digest) AS decimal(38, 0))"


class SliceDigests:
    """The digest index for one `day` of files in the staging folder and its archive.

    A record is valid only while a file with the same path, size and modification time exists.
    Unindexed files (edited, external or from an interrupted fetch) are parsed once and indexed.
    """

    def __init__(self, staging: StagingFolder, day: date):
        self.staging, self.day = staging, day
        self.place = staging.root / f"_digests/{day}"

    def write(self, packed_df: DataFrame) -> None:
        """Stage the output of `pack_files` and index it in the same job."""
        files_df = packed_df.withColumn(
            "size", octet_length("file_text").cast("bigint")
        )
        self._record(self.staging.written(files_df).select(*_FILE_KEY, inline("hits")))

    def missing(
        self, entries_df: DataFrame, file_filter: Column, scratch: Scratch
    ) -> DataFrame | None:
        """Return the multiset difference between the materialized `entries_df` and the staged hits.

        Only files matching `file_filter` are compared. Return None if the day has no folder.
        """
        staged = [
            self._records_of(
                folder, folder.staged(self.day).filter(file_filter), scratch
            )
            for folder in (self.staging, self.staging.archive_folder)
            if (folder.root / day_folder(self.day)).exists()
        ]
        if not staged:
            return None
        staged, entries_df = reduce(DataFrame.union, staged), entries_df.withColumn(
            "slice", _hour_slice()
        )
        changed_slices_df = scratch.save(
            entries_df.selectExpr(
                *_SLICE_KEY,
                "true AS wanted",
                "1L AS hits",
                f"{_DIGEST_HASH_SQL} AS checksum",
            )
            .union(staged.selectExpr(*_SLICE_KEY, "false", "-hits", "-checksum"))
            .groupBy(*_SLICE_KEY)
            .agg(
                expr(
                    "any(wanted) AND (sum(hits) != 0 OR sum(checksum) != 0) AS differs"
                )
            )
            .filter("differs")
            .drop("differs")
        )
        # Collect the changed hours (at most one step's worth) to enable predicate pushdown.
        hour_filter = col("slice").isin(
            changed_slices_df.agg(collect_set("slice")).first()[0]
        )
        staged, entries_df = (
            lookup(df.filter(hour_filter), changed_slices_df, _SLICE_KEY, "left_semi")
            for df in (staged, entries_df)
        )
        join_keys = ["resource_name", "digest"]
        staged_counts_df = (
            staged.withColumn("digest", explode("digests")).groupBy(*join_keys).count()
        )
        return (
            entries_df.groupBy(*join_keys, "request_timestamp")
            .agg(count("*").alias("wanted"), F.min("entry").alias("entry"))
            .join(staged_counts_df, join_keys, "left")
            .withColumn(
                "copy", expr("explode(array_repeat(true, int(wanted - nvl(count, 0))))")
            )
            .select(*join_keys, "request_timestamp", "entry")
        )

    def _records_of(
        self, folder: StagingFolder, files_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        unindexed_df = scratch.save(
            files_df.join(self._records(), _FILE_KEY, "left_anti")
        )
        if not unindexed_df.isEmpty():
            hits_df = with_request_time(explode_files(folder.read(unindexed_df)))
            digest = when(col("request_timestamp").isNotNull(), hit_digest()).alias(
                "digest"
            )
            hits_df = hits_df.select("file_path", "request_timestamp", digest)
            self._record(hits_df.join(unindexed_df, "file_path"))
        return self._records().join(files_df, _FILE_KEY, "left_semi")

    def _records(self) -> DataFrame:
        folders = [self.place.uri] if self.place.exists() else []
        return read_folders(self.place, folders, StructType.fromDDL(_RECORD_SCHEMA))

    def _record(self, hits_df: DataFrame) -> None:
        """Index the hits. One task writes all of a file's records, so this is atomic per file."""
        resource = regexp_extract("file_path", STAGED_PATH_PATTERN, 1).alias(
            "resource_name"
        )
        records_df = (
            hits_df.repartition("file_path")
            .groupBy(*_FILE_KEY, resource, _hour_slice())
            .agg(
                expr("count(digest) AS hits"),
                expr(f"sum({_DIGEST_HASH_SQL}) AS checksum"),
                expr("collect_list(digest) AS digests"),
            )
        )
        records_df.sortWithinPartitions("slice").write.parquet(
            f"{self.place}/run=r{uuid.uuid4().hex}"
        )


def _hour_slice() -> Column:
    return time_bucket("request_timestamp", HOUR).alias("slice")
