"""Jobs that generate, ingest, export and merge cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskloom.functions.clinical import present
from riskloom.operators.matching import (
    assign_ids,
    donor_join,
    label_graded,
    rename_manifest,
)
from riskloom.operators.profiling import cohort_report
from riskloom.operators.synthetic import generate_cohort
from riskloom.runtime import run_concurrently, materialize, repartition_if_small
from riskloom.sources.deliveries import (
    get_accepted_rows,
    summarize_deliveries,
    parse_lines,
    get_rejected_lines,
)
from riskloom.sources.output import OutputWriter, Tables
from riskloom.spec import COHORT_COLUMNS, SEED


def write_synthetic_cohort(
    spark: SparkSession, out_dir: str, size: int = 2000, seed: int = SEED
) -> Tables:
    """Write a synthetic ``cohort`` as CSV, along with a summary ``report``."""
    writer = OutputWriter(out_dir)
    writer.table(
        "report",
        cohort_report(writer.csv("cohort", generate_cohort(spark, size, seed))),
    )
    return writer.tables


def ingest_deliveries(lines: DataFrame, out_dir: str) -> Tables:
    """Parse CSV lines and write the typed ``cohort``, a ``quarantine`` of rejected lines and a per-file ``report``."""
    writer = OutputWriter(out_dir)
    parsed = materialize(parse_lines(repartition_if_small(lines)))
    run_concurrently(
        lines.sparkSession,
        lambda: writer.table("cohort", get_accepted_rows(parsed)),
        lambda: writer.table("quarantine", get_rejected_lines(parsed)),
        lambda: writer.table("report", summarize_deliveries(parsed)),
    )
    return writer.tables


def export_cohort(records: DataFrame, out_dir: str) -> Tables:
    """Write the ``cohort`` as CSV that round-trips losslessly. Missing values become empty fields."""
    writer = OutputWriter(out_dir)
    writer.csv(
        "cohort",
        records.select(
            "record_no", *(present(name).alias(name) for name in COHORT_COLUMNS)
        ),
    )
    return writer.tables


def plan_renames(graded_with_ids: DataFrame, files: DataFrame, out_dir: str) -> Tables:
    """Write the ``manifest`` mapping graded images to ID-based file names, and its row counts by status."""
    writer = OutputWriter(out_dir)
    manifest = writer.table("manifest", rename_manifest(graded_with_ids, files))
    writer.table(
        "manifest_report", manifest.groupBy("status").agg(count("*").alias("n_rows"))
    )
    return writer.tables


def merge_graded(
    graded: DataFrame,
    donors: DataFrame,
    files: DataFrame,
    out_dir: str,
    seed: int = SEED,
) -> Tables:
    """Write the graded images as a labelled ``cohort`` CSV, taking each row's features from a donor record.

    Also writes the ``plan_renames`` tables and a ``quarantine`` of rows without a diagnosis.
    The ``report`` is written last.
    """
    writer = OutputWriter(out_dir)
    graded_with_ids = materialize(assign_ids(graded))
    ungraded = graded_with_ids.where(col("diagnosis").isNull()).withColumn(
        "reason", lit("no_diagnosis")
    )
    cohort, rename_tables, _ = run_concurrently(
        graded.sparkSession,
        lambda: writer.csv(
            "cohort", donor_join(label_graded(graded_with_ids), donors, seed)
        ),
        lambda: plan_renames(graded_with_ids, files, out_dir),
        lambda: writer.table("quarantine", ungraded),
    )
    writer.table("report", cohort_report(cohort))
    return writer.tables | rename_tables
