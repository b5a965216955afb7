"""Read-only snapshots with one Parquet file or folder, `NAME.parquet`, per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas
from accesslens.operators.entries import LoadRules, filter_files_by_day, parse_files
from accesslens.operators.hits import union_sources
from accesslens.operators.routing import route_logs, rules_from_config
from accesslens.operators.star import Star
from accesslens.operators.tuning import repartition_if_small
from accesslens.sources.filesystem import Location


class Snapshot(Star):
    """A star schema backed by the tables in `folder`. Only tables that are accessed must exist."""

    def __init__(self, spark: SparkSession, folder: str):
        def read_table(name: str) -> DataFrame:
            return spark.read.schema(schemas.SNAPSHOT_SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )

        super().__init__(read_table)

    def logs(self) -> DataFrame:
        """Return the union of the web and FTP hits."""
        return union_sources(self.table("web_hits"), self.table("ftp_hits"))

    def rules(self) -> DataFrame:
        """Return the routing rules defined in the resource config."""
        return rules_from_config(self.table("resource_config"))

    def routed(self) -> DataFrame:
        """Return one row per hit and matching rule."""
        return route_logs(self.logs(), self.rules())

    def files(self, day: date | None = None) -> DataFrame:
        """Return the staged files, optionally for one day, repartitioned as needed for parsing."""
        files_df = self.table("staged_files")
        return repartition_if_small(
            filter_files_by_day(files_df, day) if day else files_df, "file_path"
        )

    def entries(self, rules: LoadRules = LoadRules()) -> DataFrame:
        """Parse and validate the entries in the staged files."""
        return parse_files(self.files(), rules)


def export_star(star: Star, folder: Location) -> Snapshot:
    """Export the five star schema tables, e.g. from a database, to a new snapshot folder."""
    for name in schemas.STORE_SCHEMAS:
        star.table(name).write.parquet(f"{folder}/{name}.parquet")
    return Snapshot(folder.spark, folder.uri)
