"""Helpers for building small test inputs and comparing results."""

import importlib.util
import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from accesslens.queries.catalog import all_queries

QUERIES = all_queries()

_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_TIME = pa.timestamp("us", "UTC")
_GEO_TYPE = pa.struct({"country_name": _TEXT})
_SEARCH_CRITERIA_FIELDS = dict(
    resource_name=_TEXT,
    start_date=_DATE,
    end_date=_DATE,
    ontology_id=_TEXT,
    country=_TEXT,
    endpoint=_TEXT,
)
_PARAM_PAIRS_TYPE = pa.list_(pa.struct({"param_name": _TEXT, "param_value": _TEXT}))
TABLE_SCHEMAS = {
    "web_hits": dict(
        hit_id=_ID,
        ts_text=_TEXT,
        dest_host=_TEXT,
        url_path=_TEXT,
        geo=_GEO_TYPE,
        indexed_at=_TIME,
    ),
    "ftp_hits": dict(
        hit_id=_ID, ts_text=_TEXT, file_name=_TEXT, geo=_GEO_TYPE, indexed_at=_TIME
    ),
    "resource_config": dict(
        resource_name=_TEXT, dest_host=_TEXT, patterns=pa.list_(_TEXT)
    ),
    "staged_files": dict(file_path=_TEXT, file_text=_TEXT, modified_at=_TIME),
    "resources": dict(resource_id=_ID, resource_name=_TEXT),
    "countries": dict(country_id=_ID, country_name=_TEXT),
    "endpoints": dict(endpoint_id=_ID, endpoint_path=_TEXT, resource_id=_ID),
    "requests": dict(
        request_id=_ID,
        request_date=_DATE,
        resource_id=_ID,
        endpoint_id=_ID,
        request_timestamp=_TIME,
        country_id=_ID,
    ),
    "request_params": dict(
        param_id=_ID,
        request_id=_ID,
        request_date=_DATE,
        param_name=_TEXT,
        param_value=_TEXT,
    ),
    "wide_requests": dict(
        insert_no=_ID,
        request_date=_DATE,
        request_timestamp=_TIME,
        resource=_TEXT,
        endpoint=_TEXT,
        country=_TEXT,
        parameters=_TEXT,
    ),
    "api_searches": dict(search_id=_ID, **_SEARCH_CRITERIA_FIELDS, parameters=_TEXT),
    "form_searches": dict(
        form_id=_ID, **_SEARCH_CRITERIA_FIELDS, pairs=_PARAM_PAIRS_TYPE
    ),
}


def write_snapshot(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables to `folder` as Parquet. Omitted tables are empty; naive timestamps are UTC."""
    assert rows.keys() <= TABLE_SCHEMAS.keys()
    for name, columns in TABLE_SCHEMAS.items():
        row_dicts = [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its companion `_sql` module, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB statement against the snapshot in `folder` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to 11 significant digits."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def column(df, name: str) -> list:
    return sorted(row[name] for row in df.collect())


def entry(timestamp: str, url: str, country: str | None = None) -> dict:
    return {
        "_source": {
            "@timestamp": timestamp,
            "url.path": url,
            "geo": {"country_name": country},
        }
    }


def staged(path: str, *entries) -> tuple:
    """Build a `staged_files` row with the entries serialized as JSON."""
    return path, json.dumps(entries), datetime(2025, 3, 1)


def write_text_file(root: Path, path: str, text: str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(text, encoding="utf-8")


def tree(root: Path) -> dict[str, str]:
    """Return the text of each file under the year directories of `root`, keyed by relative path."""
    files = (path for path in root.glob("[0-9]*/**/*") if path.is_file())
    return {
        str(path.relative_to(root)): path.read_text(encoding="utf-8") for path in files
    }


def explain_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
