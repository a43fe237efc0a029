"""Batch jobs over an image directory: storing operator results and screening image quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from riskloom.arrow import create_small_dataframe
from riskloom.operators.encoding import select_image_source_columns
from riskloom.operators.pictures import is_readable
from riskloom.operators.quality import (
    FAULTS,
    QUALITY_SCHEMA,
    QualityLimits,
    measure_quality,
)
from riskloom.runtime import materialize, session_settings
from riskloom.sources.output import OutputWriter, Tables

# Keep one writer open per file format so that tasks need not sort images by the partition column before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def store_images(results: DataFrame, out_dir: str) -> Tables:
    """Write an image operator's results to ``pictures`` and list the unreadable files in ``quarantine``.

    The table is partitioned by ``file_format``, which separates out the unreadable files in a single pass.
    """
    writer = OutputWriter(out_dir)
    with session_settings(results.sparkSession, _UNSORTED_WRITE_CONF):
        written = writer.table("pictures", results, partition_by=["file_format"])
    writer.table(
        "quarantine",
        written.where(~is_readable()).select(
            "file_name", col("file_format").alias("reason")
        ),
    )
    return writer.tables


def screen_images(
    files: DataFrame, out_dir: str, limits: QualityLimits | None = None
) -> Tables:
    """Write each file's ``quality`` metrics and faults, the failing files for ``review``, and the ``limits`` used.

    If ``limits`` is not given, each limit is half the median of its metric over these files.
    """
    writer = OutputWriter(out_dir)
    metrics = materialize(measure_quality(select_image_source_columns(files)))
    limits = limits or QualityLimits.fit(metrics)
    writer.table(
        "limits",
        create_small_dataframe(files.sparkSession, [limits._asdict()], QUALITY_SCHEMA),
    )
    quality = writer.table(
        "quality", metrics.select("file_name", *FAULTS, limits.faults().alias("faults"))
    )
    writer.table("review", quality.where(size("faults") > 0))
    return writer.tables


def load_quality_limits(spark: SparkSession, screen_dir: str) -> QualityLimits:
    """Load the limits saved by a previous ``screen_images`` run, for screening new images."""
    return QualityLimits(
        **spark.read.parquet(OutputWriter(screen_dir).path("limits")).first().asDict()
    )
