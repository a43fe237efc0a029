"""Queries that generate, ingest, export and profile cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from riskloom.functions.clinical import age_group
from riskloom.operators import profiling
from riskloom.operators.matching import assign_ids, label_graded
from riskloom.plans import cohort
from riskloom.runtime import new_temp_path, repartition_if_small
from riskloom.sources.deliveries import parse_lines, get_rejected_lines
from riskloom.sources.output import write_table
from riskloom.sources.tables import read_table, read_tables
from riskloom.spec import COHORT_COLUMNS


def cohort_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic cohort with the same row count as ``ehr_records`` and save it as CSV."""
    n_records = read_table(spark, data_dir, "ehr_records").count()
    return cohort.write_synthetic_cohort(
        spark, new_temp_path(spark, "synthetic"), n_records
    )["cohort"]


def cohort_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines and return the accepted ones as typed rows."""
    tables = cohort.ingest_deliveries(
        read_table(spark, data_dir, "ehr_csv_lines"), new_temp_path(spark, "ingest")
    )
    return tables["cohort"].select("line_no", *COHORT_COLUMNS)


def cohort_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV lines with the reason and offending column, for reporting back to their senders."""
    rejected = get_rejected_lines(
        parse_lines(repartition_if_small(read_table(spark, data_dir, "ehr_csv_lines")))
    )
    return write_table(rejected, new_temp_path(spark, "quarantine")).drop("line_text")


def cohort_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort to CSV and read it back."""
    return cohort.export_cohort(
        read_table(spark, data_dir, "ehr_records"), new_temp_path(spark, "export")
    )["cohort"]


def graded_patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded image's sequential patient ID and the label derived from its grade."""
    return label_graded(assign_ids(read_table(spark, data_dir, "graded_images")))


def graded_cohort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled cohort from the graded images, taking features from a random donor with the same grade."""
    inputs = read_tables(spark, data_dir, "graded_images", "ehr_records", "image_files")
    return cohort.merge_graded(*inputs, new_temp_path(spark, "merge"))["cohort"]


def image_rename_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest mapping raw image files to ID-based file names."""
    graded, files = read_tables(spark, data_dir, "graded_images", "image_files")
    return cohort.plan_renames(
        assign_ids(graded), files, new_temp_path(spark, "renames")
    )["manifest"]


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cohort's size, prevalence and missing data."""
    return profiling.cohort_summary(read_table(spark, data_dir, "ehr_records"))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per grade in the cohort and the graded images, showing how many donors each grade has."""
    grades_by_source = {
        "record": read_table(spark, data_dir, "ehr_records").select("dr_grade"),
        "graded": read_table(spark, data_dir, "graded_images").select("diagnosis"),
    }
    counts = profiling.grade_distribution(grades_by_source)
    return counts.withColumnsRenamed(
        {"record_count": "n_records", "graded_count": "n_graded"}
    )


def age_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cohort by the age bands used in the fairness audit."""
    age_band = coalesce(age_group(), lit("none")).alias("age_group")
    summary = profiling.cohort_summary(
        read_table(spark, data_dir, "ehr_records"), [age_band]
    )
    return summary.drop("missing_cells", "n_complete")


def cohort_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature against its valid input range."""
    return profiling.audit_ranges(read_table(spark, data_dir, "ehr_records"))


def feature_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's clinical features to long format."""
    unpivoted = profiling.unpivot_features(
        read_table(spark, data_dir, "ehr_records"), ["record_no", "patient_id"]
    )
    return unpivoted.select(
        "record_no", "feature", "patient_id", "feature_no", "feature_value"
    )
