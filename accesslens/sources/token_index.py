"""An index of endpoint path tokens, persisted in the store so that searches skip tokenization."""

import hashlib
import json

from pyspark.sql import DataFrame

from accesslens.operators.joins import find_missing_rows
from accesslens.operators.marks import Mark
from accesslens.operators.star import path_tokens
from accesslens.schemas import PATH_TOKENS
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import releasing_scratch
from accesslens.sources.table import Table


class TokenIndex:
    """One `path_tokens` table per indexed separator, with files sorted by token."""

    def __init__(self, folder: Location):
        self.folder = folder

    def keep(self, separator: str, endpoints: Table) -> None:
        """Build the index for `separator`. Searches use it only once it is complete."""
        table = self._table(separator)
        if not (table.folder / "_separator").exists():
            _append_tokens(table, endpoints.read(), separator)
            (table.folder / "_separator").publish(separator)

    def update(self, endpoints: Table) -> None:
        """Index the endpoints added since the last completed update."""
        for separator, table in self.tables().items():
            _append_tokens(table, endpoints.read(), separator)

    def read(self, separator: str) -> DataFrame | None:
        """Return the tokens for `separator`, or None if it is not indexed."""
        table = self._table(separator)
        return table.read() if (table.folder / "_separator").exists() else None

    def tables(self) -> dict[str, Table]:
        """Return the fully built token tables, keyed by separator."""
        markers = (self.folder / f"{name}/_separator" for name in self.folder.names())
        separators = [marker.read_text() for marker in markers if marker.exists()]
        return {separator: self._table(separator) for separator in separators}

    def _table(self, separator: str) -> Table:
        name = hashlib.sha256(separator.encode()).hexdigest()[:16]
        return Table(self.folder / name, PATH_TOKENS, sort_by=["token"])


def _append_tokens(table: Table, endpoints_df: DataFrame, separator: str) -> None:
    """Append tokens past the high-water mark, skipping any written by an interrupted update."""
    previous_mark = Mark(*(table.folder / "_mark").read_json() or ())
    current_mark, is_append_only = previous_mark.advance(endpoints_df, "endpoint_id")
    if current_mark == previous_mark:
        return
    start_mark = previous_mark if is_append_only else Mark()
    existing_df, new_endpoints_df = (
        start_mark.newer(df, "endpoint_id") for df in (table.read(), endpoints_df)
    )
    with releasing_scratch():
        table.append(
            find_missing_rows(
                existing_df,
                path_tokens(new_endpoints_df, separator),
                table.schema.names,
            )
        )
    (table.folder / "_mark").write(json.dumps(current_mark))
