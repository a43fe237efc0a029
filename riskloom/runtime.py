"""Spark session utilities for shared storage, task sizing and shipping this package to executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import RDD, Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.riskloom.rowsPerTask"

_contexts_with_package = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    It is configured by ``spark.checkpoint.dir``. Only a local session may leave that unset, in which
    case a temporary directory is created and removed on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is not recomputed on reuse or executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def short_lived_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy it on exit, so broadcasts created in a loop do not accumulate."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def prefetch(spark: SparkSession, items: Iterator) -> Iterator:
    """Yield ``items``, computing the next one in a background thread while the caller processes the current one."""
    sentinel = object()
    fetch_next = inheritable_thread_target(spark)(lambda: next(items, sentinel))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not sentinel:
            future = pool.submit(fetch_next)
            yield item


@contextmanager
def saving_behind(
    spark: SparkSession, save: Callable[[object], None]
) -> Iterator[Callable[[object], None]]:
    """Yield a function that saves a value asynchronously. A newer value cancels any save that has not started.

    Exiting the ``with`` block waits for the last save. A failed save raises on a later call or on exit.
    """
    futures = []

    def submit_save(value: object) -> None:
        for previous in futures:
            if not previous.cancel() and previous.done():
                previous.result()
        futures[:] = [previous for previous in futures if not previous.cancelled()]
        futures.append(pool.submit(inheritable_thread_target(spark)(save), value))

    with ThreadPoolExecutor(1) as pool:
        yield submit_save
    for future in futures:
        future.result()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-bound stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that is processed by a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "50000"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count for generated rows: at least one per core, with at most a few million rows each."""
    return max(spark.sparkContext.defaultParallelism, num_rows // 4_000_000)


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled.

    The size of a stream is unknown, so it is repartitioned only if ``like``, a static table representative
    of its micro-batches, would be.
    """
    reference_df = df if like is None else like
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if reference_df.isStreaming or reference_df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)


def select_partitions(rdd: RDD, partition_ids: range) -> RDD:
    """Prune ``rdd`` to the given partitions. Unlike a filter, this neither reads nor schedules tasks for the rest."""
    jvm = rdd.context._jvm
    partition_id_set = jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
    pruned = getattr(jvm, "org.apache.spark.rdd.PartitionPruningRDD").create(
        rdd._jrdd.rdd(), partition_id_set
    )
    return RDD(pruned.toJavaRDD(), rdd.context, rdd._jrdd_deserializer)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    sc.addPyFile(str(archive_path))
    _contexts_with_package.add(sc)
