"""Materialize intermediate results in the cluster's shared folder to survive executor loss."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from planledger.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="planledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It is required except in local mode, which falls back to a temporary folder deleted on exit.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _get_local_temp_folder().name


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs called without an output path."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet and read it back, to compute once and truncate lineage.

    Unlike a checkpoint, a written table has accurate size statistics: downstream joins broadcast
    it when it is small enough, and size estimates don't compound across loop iterations.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    rows.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, to limit storage use in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


class IterationScope:
    """A scratch scope for loops. Each iteration's data is deleted when the next iteration ends."""

    def __init__(self):
        self._previous = ExitStack()
        if scope := _scratch_scope.get():
            scope.push(self._previous)

    @contextmanager
    def next(self) -> Iterator[None]:
        current = ExitStack()
        token = _scratch_scope.set(current)
        try:
            yield
        finally:
            _scratch_scope.reset(token)
            self._previous.close()
            self._previous.push(current)


def keeping_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate results."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        iterations = IterationScope()
        with iterations.next():
            result = compute(*args, **kwargs)
        with iterations.next():
            return materialize(result)

    return wrapper
