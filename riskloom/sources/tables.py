"""Schemas and batch and streaming readers for the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.spec import CLINICAL_FEATURE_SPEC, COHORT_COLUMNS

COHORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COHORT_COLUMNS.items())
GRADED_SCHEMA = "id_code string, diagnosis int"

BYTES_PER_BATCH_SETTING = "spark.riskloom.bytesPerBatch"

_FORM_SCHEMA = ", ".join(
    f"{name} {'string' if name in CLINICAL_FEATURE_SPEC.flags else 'double'}"
    for name in CLINICAL_FEATURE_SPEC.features
)

SCHEMAS = {
    "ehr_records": f"record_no bigint, {COHORT_SCHEMA}",
    "record_outcomes": "record_no bigint, kidney_label int, nerve_label int",
    "ehr_csv_lines": "line_no bigint, file_name string, line_text string",
    "graded_images": f"row_no bigint, {GRADED_SCHEMA}",
    "image_files": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "risk_requests": (
        f"request_id bigint, submitted_at timestamp_ntz, {_FORM_SCHEMA}, upload_name string, upload_bytes binary"
    ),
    "predictions": (
        "prediction_id bigint, model_id bigint, record_no bigint, y_true int, y_prob double, scored_at timestamp_ntz"
    ),
    "step_outputs": (
        "run_id bigint, epoch_no int, split_name string, batch_no int, n_labels int, "
        "logits array<float>, targets array<int>, logged_at timestamp_ntz"
    ),
    "trials": (
        "trial_id bigint, study_id bigint, trial_state string, params struct<lr double, weight_decay double, "
        "batch_size int, freeze_ratio double, fine_tune_epoch int>, started_at timestamp_ntz"
    ),
    "trial_scalars": "trial_id bigint, epoch_no int, metric_name string, metric_value double, logged_at timestamp_ntz",
    "checkpoints": (
        "checkpoint_id bigint, file_name string, epoch_no int, val_pr_auc double, "
        "hparams struct<lr double, weight_decay double, max_epochs int>"
    ),
    "model_tensors": "checkpoint_id bigint, tensor_name string, dims array<int>, tensor_values array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from a Parquet file or directory in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the standard table ``name`` as a stream of existing and newly arriving files.

    Micro-batches are limited to ``files_per_batch`` files if given, otherwise to ``spark.riskloom.bytesPerBatch``
    bytes, so a failure reprocesses one micro-batch rather than the whole backlog.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            int(spark.conf.get(BYTES_PER_BATCH_SETTING, str(32 << 30))),
        )
    # The streaming file source only accepts a single file through a glob, which also matches a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
