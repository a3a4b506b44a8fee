"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet so that they survive executor loss.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.files import Folder

_root_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_scope.get() or scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted on exit.

    A job's result may depend on scratch data, so it must be consumed inside the scope.
    """
    with Folder(spark, scratch_root(spark)).temporary_subfolder() as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to scratch space and return a DataFrame backed by the written files.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, prefix), compression)


class LoopMaterializer:
    """Materializes the results of a loop in which each iteration needs only the previous one."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = Folder(spark, scratch_folder(spark, prefix))
        self._current: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous result, which must not be read again."""
        previous_dir, self._current = self._current, self._folder.new_name("step-")
        materialized_df = _write_and_reload(df, self._folder.locate(self._current))
        if previous_dir is not None:
            self._folder.remove_if_own(previous_dir)
        return materialized_df


def scratch_root(spark: SparkSession) -> str:
    """Return the shared root directory for scratch data, regardless of the active scope."""
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or _context_checkpoint_dir(spark)
    return f"{checkpoint_dir.rstrip('/')}/reelmart"


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _context_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _root_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="reelmart-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
