"""Reader for the manually maintained YAML resource config."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas
from accesslens.sources.filesystem import Location

_CONFIG_SCHEMA = pa.schema(
    {
        "resource_name": pa.string(),
        "dest_host": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


class ConfigError(ValueError):
    """The resource config is missing or malformed."""


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """Read `resources: [{name, destination-host, endpoints}]` into a config DataFrame."""
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "reading a config file needs PyYAML; or pass a DataFrame"
        ) from error
    file = Location(spark, path)
    if not file.exists():
        raise ConfigError(f"resource config not found: {path}")
    try:
        document = yaml.safe_load(file.read_text())
    except yaml.YAMLError as error:
        raise ConfigError(f"{path} is not valid YAML: {error}") from error
    if not isinstance(document, dict) or not isinstance(
        document.get("resources"), list
    ):
        raise ConfigError(f"{path} must hold a list named 'resources'")
    rows = [_parse_config_row(path, item) for item in document["resources"]]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _CONFIG_SCHEMA), schemas.RESOURCE_CONFIG
    )


def _parse_config_row(path: str, item: object) -> dict:
    if not isinstance(item, dict) or not isinstance(item.get("name"), str):
        raise ConfigError(f"{path}: every resource needs a name, got {item!r}")
    host = item.get("destination-host")
    patterns = item.get("endpoints") or []
    if not isinstance(patterns, list):
        raise ConfigError(f"{path}: the endpoints of {item['name']} must be a list")
    if not all(value is None or isinstance(value, str) for value in [host, *patterns]):
        raise ConfigError(
            f"{path}: the host and endpoints of {item['name']} must be text"
        )
    return {"resource_name": item["name"], "dest_host": host, "patterns": patterns}
