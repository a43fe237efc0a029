"""Queries that stream all available rows of a table and return the resulting output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_temp_path, repartition_if_small
from riskloom.sources.models import load_served_model
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming import intake, monitoring


def _read_repartitioned_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return repartition_if_small(
        stream_table(spark, data_dir, table_name),
        like=read_table(spark, data_dir, table_name),
    )


def request_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each form submission, plus the risk and triage of accepted ones."""
    requests = _read_repartitioned_stream(spark, data_dir, "risk_requests")
    model = load_served_model(spark, data_dir)
    job = intake.score_requests(requests, model, new_temp_path(spark, "requests"))
    return job.catch_up()["verdicts"].drop("risk_pct", "pooled_norm")


def cohort_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality summary for each delivered cohort file."""
    lines = _read_repartitioned_stream(spark, data_dir, "ehr_csv_lines")
    return intake.ingest_deliveries(
        lines, new_temp_path(spark, "deliveries")
    ).catch_up()["summary"]


def backbone_cache_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics of the cached backbone features for each file."""
    files = _read_repartitioned_stream(spark, data_dir, "image_files")
    model = load_served_model(spark, data_dir)
    cache = intake.cache_backbone_features(
        files, model, new_temp_path(spark, "backbone")
    ).catch_up()["cache"]
    return cache.select(
        "file_name",
        "checkpoint_id",
        "readable",
        "pooled_mean",
        "pooled_max",
        "pooled_norm",
    )


def running_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts and classification metrics for each model."""
    job = monitoring.track_metrics(
        stream_table(spark, data_dir, "predictions"), new_temp_path(spark, "metrics")
    )
    return job.catch_up()["metrics"].select(
        "model_id",
        "n_invalid",
        "tp",
        "fp",
        "fn",
        "tn",
        "sensitivity",
        "specificity",
        "f1",
        "brier_score",
    )


def daily_score_distribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily score distribution and referral rate, for drift monitoring."""
    job = monitoring.track_daily_scores(
        stream_table(spark, data_dir, "predictions"), new_temp_path(spark, "daily")
    )
    return job.catch_up()["daily"]


def latest_risk_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk score and verdict for each patient."""
    predictions = stream_table(spark, data_dir, "predictions")
    records = read_table(spark, data_dir, "ehr_records")
    job = monitoring.track_latest_risk(
        predictions, records, new_temp_path(spark, "register")
    )
    return job.catch_up()["register"].select(
        "patient_id", "prediction_id", "model_id", "record_no", "y_prob", "verdict"
    )


def epoch_loss_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and NaN count for each epoch and split of the active training runs."""
    job = monitoring.track_epoch_loss(
        stream_table(spark, data_dir, "step_outputs"), new_temp_path(spark, "losses")
    )
    return job.catch_up()["losses"]


def early_stop_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early stopping status of each trial."""
    job = monitoring.watch_trials(
        stream_table(spark, data_dir, "trial_scalars"), new_temp_path(spark, "trials")
    )
    return job.catch_up()["status"]
