"""Batch and streaming folder readers that list and read files on the executors.

Spark's built-in file sources list a folder on the driver, keep the listing there, and skip empty files.
Here the listing is a DataFrame from a partitioned data source. File contents are a column computed from the file
name, so a job that filters by name reads only the matching files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.arrow import map_column
from riskloom.runtime import materialize, get_parallelism, ship_package
from riskloom.sources.listing import FolderListing
from riskloom.sources.output import resolve_hadoop_path

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that Arrow supports.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3a": "s3",
    "s3": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_MAX_LISTING_TASKS = 16
_BYTES_PER_BATCH = 32 << 20
_BYTES_PER_TASK = 128 << 20


def resolve_folder_uri(spark: SparkSession, path: str) -> str | None:
    """Return the Arrow URI of ``path``, or None for a non-directory (such as a glob) or a Hadoop-only file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() not in _SCHEMES or not file_system.isDirectory(hadoop_path):
        return None
    return f"{_SCHEMES[uri.getScheme()]}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def read_folder(spark: SparkSession, uri: str) -> DataFrame:
    """Read the ``file_name``, ``modified_at`` and ``file_bytes`` of every file currently in a folder.

    Subfolders and names starting with a dot or an underscore are skipped, as in Spark's file sources.
    """
    listing = materialize(
        spark.read.load(
            uri, _register_listing_source(spark), listers=_num_listing_tasks(spark)
        )
    )
    total_bytes = listing.agg(F.sum("n_bytes")).first()[0] or 0
    return _with_file_bytes(
        listing,
        uri,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _BYTES_PER_TASK),
        ),
    )


def stream_folder(
    spark: SparkSession, uri: str, settle_seconds: float = 10.0
) -> DataFrame:
    """Stream a folder with the same schema as ``read_folder``. A file is emitted again whenever it changes.

    Each micro-batch covers a range of arrival times, so the stream's offset is a single timestamp.
    A file is picked up once it has been unchanged for ``settle_seconds``, which must exceed the delay between
    a file being timestamped and becoming visible, plus any clock skew.
    """
    listing = spark.readStream.load(
        uri,
        _register_listing_source(spark),
        listers=_num_listing_tasks(spark),
        settle=settle_seconds,
    )
    return _with_file_bytes(listing, uri, get_parallelism(spark))


def _register_listing_source(spark: SparkSession) -> str:
    ship_package(spark)
    spark.dataSource.register(FolderListing)
    return FolderListing.name()


def _num_listing_tasks(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)


def _with_file_bytes(listing: DataFrame, uri: str, num_partitions: int) -> DataFrame:
    def read_contents(name_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in name_batches:
            yield from _read_files(uri, batch.to_pylist())

    file_bytes = map_column(
        listing.sparkSession, col("file_name"), read_contents, "binary"
    )
    return listing.repartition(num_partitions, "file_name").select(
        "file_name", "modified_at", file_bytes.alias("file_bytes")
    )


def _read_files(uri: str, file_names: Iterable[str]) -> Iterator[pa.Array]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    batch, batch_bytes = [], 0
    for file_name in file_names:
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            batch.append(file.read())
        batch_bytes += len(batch[-1])
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.array(batch, pa.binary())
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch, pa.binary())
