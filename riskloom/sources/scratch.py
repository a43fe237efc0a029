"""Intermediate tables in the shared directory that are deleted as soon as a job no longer needs them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_temp_path
from riskloom.sources.output import resolve_hadoop_path, write_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDir:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    Like a checkpoint, a stored table survives executor loss. It is also compressed, supports column
    pruning and has size statistics, which Spark uses to choose broadcast joins. Any result needed after
    the block must be written or materialized before the block exits.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_temp_path(spark, name)
        self._tables = 0

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df``, clean up its shuffle files and read it back."""
        with freeing_shuffles(self._spark):
            return write_table(df, self.new_path())

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        self._tables += 1
        return f"{self._folder}/{self._tables}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in a ``with`` block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
