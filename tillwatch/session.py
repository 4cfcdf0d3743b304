"""Helpers for creating and configuring Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tillwatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
MAX_CONCURRENT_ACTIONS = 16

Result = TypeVar("Result")


def start_session() -> SparkSession:
    """Get or create the Spark session. The master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName("tillwatch").getOrCreate()


def clone_session_with_conf(
    spark: SparkSession, key: str, value: object
) -> SparkSession:
    """Clone the session with one config override that is isolated from other jobs. The cluster and catalog are shared."""
    cloned_session = spark.newSession()
    for conf_key, conf_value in (
        spark.conf.getAll.items() - cloned_session.conf.getAll.items()
    ):
        cloned_session.conf.set(conf_key, conf_value)
    cloned_session.conf.set(key, str(value))
    return cloned_session


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent actions concurrently under the caller's job group, and return their results in input order."""
    wrapped_actions = [
        partial(copy_context().run, inheritable_thread_target(spark)(action))
        for action in actions
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(call, wrapped_actions))
