"""Queries over the logs of past training runs and hyperparameter studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators import run_logs, selection
from riskloom.operators.ordering import SlicePlan, plan_slices
from riskloom.operators.proposals import propose_settings
from riskloom.runtime import new_temp_path
from riskloom.sources.output import write_table
from riskloom.sources.tables import read_table


def _load_samples_and_slice_plan(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SlicePlan]:
    """Return the deduplicated valid samples and a slice plan for ranking them, computed before deduplication."""
    steps = read_table(spark, data_dir, "step_outputs").where(col("n_labels") == 1)
    slice_plan = plan_slices(run_logs.usable_samples(steps), run_logs.EPOCH, "logit")
    return run_logs.usable_samples(run_logs.distinct_batches(steps)), slice_plan


def _load_epoch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.epoch_scores(read_table(spark, data_dir, "trial_scalars"))


def focal_loss_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample focal loss for single-label runs."""
    steps = run_logs.distinct_batches(
        read_table(spark, data_dir, "step_outputs").where(col("n_labels") == 1)
    )
    losses = run_logs.with_focal_loss(run_logs.logged_values(steps))
    return losses.select(
        *run_logs.BATCH, col("position").alias("sample_no"), "y_true", "loss"
    )


def multilabel_focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label and overall focal loss for multi-label runs."""
    steps = run_logs.distinct_batches(
        read_table(spark, data_dir, "step_outputs").where(col("n_labels") > 1)
    )
    return run_logs.multilabel_loss(run_logs.logged_values(steps))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves for single-label runs and write them to a history table."""
    samples, slice_plan = _load_samples_and_slice_plan(spark, data_dir)
    return write_table(
        run_logs.learning_curves(samples, slices=slice_plan),
        new_temp_path(spark, "history"),
    )


def validation_tuned_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's test metrics at the threshold tuned on its validation samples."""
    samples, slice_plan = _load_samples_and_slice_plan(spark, data_dir)
    return run_logs.tuned_test_report(samples, slices=slice_plan)


def epoch_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trial's early stopping epoch and the checkpoints to retain."""
    return selection.select_epochs(_load_epoch_scores(spark, data_dir))


def trial_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which trials the median stopping rule prunes, and at which epoch."""
    return selection.prune_trials(
        read_table(spark, data_dir, "trials"), _load_epoch_scores(spark, data_dir)
    )


def study_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best trial and its hyperparameters."""
    return selection.best_trials(
        read_table(spark, data_dir, "trials"), _load_epoch_scores(spark, data_dir)
    )


def study_next_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose hyperparameters for each stored study's next trial, based on its finished trials."""
    trials = read_table(spark, data_dir, "trials")
    scored_trials = trials.join(
        selection.trial_values(_load_epoch_scores(spark, data_dir)), "trial_id"
    ).select("*", "params.*")
    proposal_requests = trials.select(
        "study_id", lit(0).alias("proposal_no")
    ).distinct()
    return propose_settings(scored_trials, proposal_requests).drop("proposal_no")
