"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from accesslens.sources.filesystem import Location

_active_scratches: ContextVar[list["Scratch"] | None] = ContextVar("made", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="accesslens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


class Scratch(Location):
    """A uniquely named scratch directory, under the shared root by default.

    When used as a context manager, it is deleted on exit. Scratch directories are the only data
    this library deletes, and each can be deleted only by the instance that created it.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: Location | None = None,
        prefix: str = "accesslens",
    ):
        super().__init__(
            spark, f"{parent or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        if parent is None and (scratches := _active_scratches.get()) is not None:
            scratches.append(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def save(
        self, df: DataFrame, name: str | None = None, **options: object
    ) -> DataFrame:
        """Materialize `df` as Parquet for the column pruning and size stats a checkpoint lacks."""
        path = f"{self}/{name or uuid.uuid4().hex}"
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete every `Scratch` this thread created under the shared root in the block."""
    token = _active_scratches.set(scratches := [])
    try:
        yield
    finally:
        _active_scratches.reset(token)
        for scratch in scratches:
            scratch.discard()


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with releasing_scratch():
            result_df = job(*args, **kwargs)
            result_scratch = Scratch(result_df.sparkSession)
            materialized_df = result_scratch.save(result_df)
            _active_scratches.get().remove(result_scratch)
        if (outer_scratches := _active_scratches.get()) is not None:
            outer_scratches.append(result_scratch)
        return materialized_df

    return wrapper
