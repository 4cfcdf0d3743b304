"""Shared directories for job outputs and for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import folders
from tillwatch.sources.sinks import store_parquet

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/tillwatch-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, which lasts until the application or the ``scratch_step`` ends.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the optimizer size statistics.
    """
    return store_parquet(rows, _scratch_folder(rows.sparkSession))


def _scratch_folder(spark: SparkSession) -> str:
    if step_folder := _step_folder.get():
        return f"{step_folder}/{uuid.uuid4().hex}"
    folder = new_folder_path(spark, "scratch")
    fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


class Relay:
    """Checkpoint an iterative computation to a scratch table, replacing the previous checkpoint on each write.

    Executor loss therefore costs at most one iteration, and at most two checkpoints are on disk at a time. When used
    as a context manager, it also deletes the final checkpoint on exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self._folder = spark, None

    def store(self, rows: DataFrame) -> DataFrame:
        checkpoint_df = store_parquet(rows, folder := _scratch_folder(self.spark))
        self._replace(folder)
        return checkpoint_df

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_: object) -> None:
        self._replace(None)

    def _replace(self, folder: str | None) -> None:
        if self._folder:
            fs, hadoop_path = folders.resolve_hadoop_path(self.spark, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = folder


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory and delete it on exit, so streams do not accumulate them."""
    folder = new_folder_path(spark, "scratch")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
