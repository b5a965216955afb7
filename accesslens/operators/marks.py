"""Finding out what was appended to a table since some time, without reading what was there."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Mark(NamedTuple):
    """How many rows a table had, and its highest id."""

    rows: int = 0
    last_id: int | None = None

    def newer(self, table: DataFrame, id_column: str) -> DataFrame:
        """The rows with a higher id. Parquet statistics skip all others."""
        return (
            table
            if self.last_id is None
            else table.filter(f"{id_column} > {self.last_id:d}")
        )

    def advance(self, table: DataFrame, id_column: str) -> tuple["Mark", bool]:
        """The table's mark now, and whether the `newer` rows account for all of its change.

        They do not if rows were removed, or were added under lower ids. Counting reads no column.
        """
        rows, gained, last_id = (
            self.newer(table, id_column)
            .selectExpr("count(*) AS gained", f"max({id_column}) AS last_id")
            .select(table.selectExpr("count(*)").scalar(), "*")
            .first()
        )
        return (
            Mark(rows, last_id if gained else self.last_id),
            rows == self.rows + gained,
        )
