"""Queries that split, impute, scale and sample the cohort for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features, sampling
from riskloom.operators.lookalikes import split_by_image_group
from riskloom.operators.matching import assign_ids, donor_join, label_graded
from riskloom.operators.profiling import cohort_summary
from riskloom.plans.preparation import prepare_samples
from riskloom.runtime import new_temp_path, materialize
from riskloom.sources.output import write_table
from riskloom.sources.tables import read_table
from riskloom.spec import CLINICAL_FEATURE_SPEC, LABEL

MEDIAN_RANK_ERROR = 0.0005


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ehr_records")


def _read_records_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _read_records(spark, data_dir)
    return sampling.with_split(records, sampling.group_split(records))


def patient_first_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each patient's first record and flag patients with conflicting labels."""
    return sampling.get_first_labels(_read_records(spark, data_dir)).withColumnRenamed(
        "first_label", "patient_label"
    )


def patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each patient's assignment in the 70/15/15 split used by every job on this cohort."""
    assignment = sampling.group_split(_read_records(spark, data_dir)).withColumnRenamed(
        "first_label", "patient_label"
    )
    return write_table(assignment, new_temp_path(spark, "assignment"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, prevalence and missing values of each split."""
    summary = cohort_summary(_read_records_with_split(spark, data_dir), ["split_name"])
    return summary.select(
        "split_name",
        "n_patients",
        "n_records",
        "n_positive",
        "prevalence",
        "missing_cells",
    )


def held_out_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of the patients in the test split, for evaluation."""
    records = _read_records(spark, data_dir)
    return sampling.select_split(records, sampling.group_split(records), "test")


def donor_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the merged cohort by donor record so that reused clinical rows cannot leak across splits."""
    recipients = label_graded(assign_ids(read_table(spark, data_dir, "graded_images")))
    columns = ["patient_id", LABEL, "donor_record_no"]
    merged = materialize(
        donor_join(recipients, _read_records(spark, data_dir)).select(*columns)
    )
    assignment = sampling.group_split(
        merged, key="donor_record_no", order_by="patient_id"
    )
    return sampling.with_split(merged, assignment, "donor_record_no").select(
        *columns, "split_name"
    )


def picture_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients with near-duplicate images to the same split and write the assignment table for training."""
    assignment = split_by_image_group(
        _read_records(spark, data_dir), read_table(spark, data_dir, "image_files")
    )
    return write_table(assignment, new_temp_path(spark, "assignment"))


def cohort_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with exact medians and missing flags with zero."""
    records = _read_records(spark, data_dir)
    return features.impute(records, features.fit_medians(records)).select(
        "record_no", *CLINICAL_FEATURE_SPEC.features, "n_filled"
    )


def split_local_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median of its own split and the training median for each missing numeric value."""
    imputations = features.compare_split_imputations(
        _read_records_with_split(spark, data_dir), ["record_no", "patient_id"]
    )
    return imputations.select(
        "record_no",
        "feature",
        "patient_id",
        "split_name",
        "filled_value",
        "train_median",
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact median, mean and scale, and save them for later scoring."""
    statistics = features.fit_statistics(_read_records(spark, data_dir))
    return write_table(statistics, new_temp_path(spark, "scaler")).drop("n_present")


def approx_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaler statistics using approximate medians, which avoid a shuffle."""
    return features.fit_statistics(
        _read_records(spark, data_dir), rank_error=MEDIAN_RANK_ERROR
    )


def cohort_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's standardised feature vector using a scaler fitted on the whole cohort."""
    records = _read_records(spark, data_dir)
    scaler = features.Scaler.from_statistics(features.fit_statistics(records))
    return records.select("record_no", LABEL, scaler.feature_vector().alias("features"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both classes equal total weight."""
    records = _read_records(spark, data_dir)
    return records.select(
        "record_no", LABEL, sampling.class_weight(records).alias("sample_weight")
    )


def balanced_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw class-balanced samples and assign them to batches for each training epoch."""
    return sampling.balanced_resample(_read_records(spark, data_dir))


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to numbered batches in record order."""
    batches = sampling.assign_batches(
        _read_records(spark, data_dir).select("record_no")
    )
    return batches.withColumnRenamed("is_full", "kept_in_training")


def training_data_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare model-ready training, validation and test samples."""
    image_files = read_table(spark, data_dir, "image_files")
    return prepare_samples(
        _read_records(spark, data_dir), image_files, new_temp_path(spark, "prepared")
    )["samples"]
