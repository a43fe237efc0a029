"""Utilities for writing a job's tables to its output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

Tables = dict[str, DataFrame]

# Columns with hundreds of kilobytes per row. Small row groups limit memory use when writing and reading them.
_LARGE_BINARY_NAMES = ("pixels", "tensor", "restored", "heat_map")
_LARGE_BINARY_COLUMNS = {
    (prefix + name, "binary")
    for prefix in ("", "compact_")
    for name in _LARGE_BINARY_NAMES
}
_LARGE_BINARY_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "32",
    "parquet.page.size.row.check.min": "1",
}


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its target and creates the ``_SUCCESS`` marker checked by ``is_committed``."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    for name, _ in _LARGE_BINARY_COLUMNS.intersection(df.dtypes):
        # Disable statistics, or the writer keeps every row group's full min and max in memory until the file closes.
        options |= _LARGE_BINARY_WRITE_OPTIONS | {
            f"parquet.column.statistics.enabled#{name}": "false"
        }
    return df.write.mode("overwrite").options(**options)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [
        marker.getPath().getParent().toString()
        for marker in file_system.globStatus(marker_glob) or ()
    ]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` has completed successfully."""
    return bool(list_committed_folders(spark, path))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV folder at ``path``, with a header in each file, and read it back.

    The round trip is lossless: strings keep their whitespace and line breaks, and nulls are written as
    empty fields while empty strings are quoted.
    """
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    overwrite_writer(df).csv(path, **options)
    has_string_columns = any(dtype == "string" for _, dtype in df.dtypes)
    # Set nullValue to a sentinel that never occurs, so only unquoted empty fields are read as null.
    return df.sparkSession.read.csv(
        path,
        df.schema,
        nullValue="\0",
        multiLine=has_string_columns,
        mode="FAILFAST",
        **options,
    )


def _fingerprint(df: DataFrame) -> str:
    """Return the row count and an order-independent checksum. Binary columns, the bulk of the data, are not read."""
    row_hash = xxhash64(*sorted(name for name, dtype in df.dtypes if dtype != "binary"))
    return "{}:{}".format(
        *df.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).first()
    )


class OutputWriter:
    """Writes each table of a job to its own subfolder and tracks the results in ``tables``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.tables: Tables = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and read it back."""
        self.tables[name] = write_table(df, self.path(name), partition_by)
        return self.tables[name]

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the CSV folder ``name`` and read it back."""
        self.tables[name] = write_csv(df, self.path(name))
        return self.tables[name]

    def claim(
        self, spark: SparkSession, name: str, *inputs: DataFrame | str | None
    ) -> None:
        """Record a fingerprint of the job's inputs under ``name``. Raise if an earlier run recorded a different one."""
        fingerprint = " ".join(
            (
                _fingerprint(job_input)
                if isinstance(job_input, DataFrame)
                else str(job_input)
            )
            for job_input in inputs
        )
        if not is_committed(spark, self.path(name)):
            write_table(
                spark.range(1, numPartitions=1).select(
                    lit(fingerprint).alias("inputs")
                ),
                self.path(name),
            )
        elif spark.read.parquet(self.path(name)).first()["inputs"] != fingerprint:
            raise ValueError(f"{self.folder} belongs to a run with other inputs.")

    def stage(
        self, spark: SparkSession, name: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the table ``name``, building and writing it only if no earlier attempt committed it."""
        if not is_committed(spark, self.path(name)):
            return self.table(name, build())
        self.tables[name] = spark.read.parquet(self.path(name))
        return self.tables[name]
