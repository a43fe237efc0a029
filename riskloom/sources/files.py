"""Read folders of CSV, text and image files as DataFrames."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from riskloom.arrow import create_small_dataframe
from riskloom.runtime import materialize
from riskloom.sources.folders import resolve_folder_uri, read_folder


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    number_as: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, selecting the columns of ``schema`` by name.

    Integers may be written as ``52.0``, and NaN becomes null. ``number_as`` names a column for the row
    number across all files. ``multi_line`` allows line breaks in quoted fields, but limits the scan to one
    task per file. A malformed value fails the read; use ``sources.deliveries`` for untrusted files.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
    )
    typed_columns = [
        _cast_or_raise(field).alias(field.name) for field in StructType.fromDDL(schema)
    ]
    if number_as is None:
        return raw_df.select(*typed_columns)
    numbered_df = (
        raw_df
        if number_as in raw_df.columns
        else _with_row_numbers(raw_df, number_as, per_file=False)
    )
    return numbered_df.select(col(number_as).cast("bigint"), *typed_columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no`` (1-based within each file), ``file_name`` and ``line_text``."""
    lines = spark.read.text(path, lineSep="\n").withColumn(
        "file_name", _extract_file_name()
    )
    return _with_row_numbers(lines, "line_no", per_file=True).selectExpr(
        "line_no", "file_name", "value AS line_text"
    )


def read_picture_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's files, including empty ones, as ``file_name``, ``modified_at`` and ``file_bytes``.

    Files are listed and read on the executors. Glob patterns and file systems that only Hadoop supports fall back
    to Spark's ``binaryFile`` source, which keeps the file listing on the driver.
    """
    uri = resolve_folder_uri(spark, path)
    return read_folder(spark, uri) if uri else _scan_files(spark, path)


def _scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read with ``binaryFile``, adding the empty files it skips from its input listing with a null ``modified_at``."""
    scan_df = spark.read.format("binaryFile").load(path)
    files = scan_df.select(
        _extract_file_name().alias("file_name"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
    )
    empty_files = (
        _list_input_files(scan_df)
        .select(_extract_file_name("uri").alias("file_name"))
        .join(files, "file_name", "left_anti")
    )
    return files.unionByName(
        empty_files.withColumn("file_bytes", lit(b"")), allowMissingColumns=True
    )


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def _extract_file_name(uri_column: str = "_metadata.file_path") -> Column:
    """Extract the URL-decoded file name from a URI, preserving literal plus signs."""
    return url_decode(
        replace(substring_index(uri_column, "/", -1), lit("+"), lit("%2B"))
    )


def _cast_or_raise(field: StructField) -> Column:
    text = col(field.name)
    if isinstance(field.dataType, (IntegralType, FractionalType)):
        text = when(~lower(text).isin("na", "nan"), text)
    if isinstance(field.dataType, IntegralType):
        text = regexp_replace(text, r"\.0*\z", "")
    cast_error = raise_error(concat(lit(f"{field.name} cannot be: "), text))
    return when(text.isNotNull(), coalesce(text.try_cast(field.dataType), cast_error))


def _with_row_numbers(
    scan_df: DataFrame, column_name: str, per_file: bool
) -> DataFrame:
    """Add 1-based row numbers to a file scan, in file order.

    A task reads each file split in order, so the row count per split is enough to compute the offsets.
    The collected counts are no larger than the list of splits Spark already keeps to plan the scan. The
    scan is materialized because Spark would split the files differently if the executor count changed.
    """
    split_keys = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    rows = materialize(
        scan_df.withColumns({**split_keys, "_id": monotonically_increasing_id()})
    )
    running_counts, offsets = Counter(), []
    for file_path, block_start, min_id, num_rows in sorted(
        rows.groupBy(*split_keys).agg(F.min("_id"), count("*")).collect()
    ):
        count_key = file_path if per_file else None
        offsets.append(
            {
                "_file": file_path,
                "_start": block_start,
                "_shift": running_counts[count_key] + 1 - min_id,
            }
        )
        running_counts[count_key] += num_rows
    joined_df = rows.join(
        create_small_dataframe(
            scan_df.sparkSession, offsets, "_file string, _start bigint, _shift bigint"
        ),
        [*split_keys],
    )
    return joined_df.select(
        *scan_df.columns, (col("_id") + col("_shift")).alias(column_name)
    )
