"""Streaming jobs that monitor deployed models and active training runs.

Late rows are always included. Aggregations are partially computed before the shuffle, and their state holds
one small row per output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, size, try_divide, zip_with
from pyspark.sql.types import StructType

from riskloom.functions.clinical import classify_risk
from riskloom.functions.columns import array_sum
from riskloom.functions.metrics import focal_loss, is_valid_probability
from riskloom.operators.classification import confusion_metrics, score_distribution
from riskloom.operators.run_logs import BATCH, PASS
from riskloom.operators.selection import epoch_scores, stall_status
from riskloom.runtime import materialize
from riskloom.sources.changes import BatchedTable, latest_rows
from riskloom.spec import EARLY_STOPPING_PATIENCE
from riskloom.streaming.job import StreamJob, build_deduplication_job, build_upsert_job

_TRIAL_STATUS_SCHEMA = "trial_id bigint, n_epochs int, best_score double, best_epoch int, epochs_since_best int, should_stop boolean"


def track_metrics(predictions: DataFrame, out_dir: str) -> StreamJob:
    """Maintain each model's confusion matrix counts, rates and Brier score in the ``metrics`` table."""
    return build_upsert_job(
        confusion_metrics(predictions, ["model_id"]), out_dir, "metrics", ["model_id"]
    )


def track_daily_scores(predictions: DataFrame, out_dir: str) -> StreamJob:
    """Maintain each model's daily score distribution in ``daily``. Late rows update the date they were scored on."""
    key_cols = ["model_id", "score_date"]
    scores_df = predictions.where(is_valid_probability()).withColumn(
        "score_date", col("scored_at").cast("date")
    )
    return build_upsert_job(
        score_distribution(scores_df, key_cols), out_dir, "daily", key_cols
    )


def track_latest_risk(
    predictions: DataFrame, records: DataFrame, out_dir: str
) -> StreamJob:
    """Maintain each patient's latest risk score and classification in the ``register`` table.

    The table resolves which score is newer, so the stream is stateless. Each micro-batch is deduplicated to
    one row per record before joining the record-to-patient lookup, which is materialized once at job start.
    """
    patient_lookup_df = materialize(records.select("record_no", "patient_id"))
    order_cols = ["scored_at", "prediction_id"]

    def get_latest_risk(batch_df: DataFrame) -> DataFrame:
        latest_per_record_df = latest_rows(
            batch_df.where(is_valid_probability()).drop("y_true"),
            ["record_no"],
            order_cols,
        )
        matched_df = latest_per_record_df.join(patient_lookup_df, "record_no")
        return latest_rows(matched_df, ["patient_id"], order_cols).withColumn(
            "verdict", classify_risk(col("y_prob"))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        risk_table.write(get_latest_risk(batch_df), batch_id)

    risk_table = BatchedTable(
        f"{out_dir}/register",
        get_latest_risk(predictions).schema,
        ["patient_id"],
        order_cols,
    )
    return StreamJob(
        predictions, write_batch, {"register": risk_table}, out_dir, "append"
    )


def track_epoch_loss(steps: DataFrame, out_dir: str) -> StreamJob:
    """Maintain mean focal loss and overflow count per epoch and split in ``losses``, deduplicating logged batches."""
    losses = array_compact(
        zip_with("logits", "targets", lambda logit, target: focal_loss(logit, target))
    )
    step_losses_df = steps.withColumn("losses", losses).select(
        *BATCH,
        lit(1).alias("n_batches"),
        size("losses").alias("n_values"),
        (size("logits") - size("losses")).alias("n_nan"),
        array_sum("losses").alias("total"),
    )
    sum_cols = ("n_batches", "n_values", "n_nan", "total")

    def aggregate_losses(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*PASS).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return totals_df.withColumn("loss", try_divide("total", "n_values")).drop(
            "total"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = losses_table.read(
            batch_df.sparkSession, batch_id - 1, matching=batch_df.select(*PASS)
        )
        previous_df = previous_df.withColumn("total", col("loss") * col("n_values"))
        losses_table.write(
            aggregate_losses(
                batch_df.unionByName(previous_df, allowMissingColumns=True)
            ),
            batch_id,
        )

    losses_table = BatchedTable(
        f"{out_dir}/losses", aggregate_losses(step_losses_df).schema, PASS
    )
    return build_deduplication_job(
        step_losses_df, BATCH, write_batch, {"losses": losses_table}, out_dir
    )


def watch_trials(
    scalars: DataFrame, out_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> StreamJob:
    """Maintain per-epoch scores in ``scores`` and each trial's early stopping status in ``status``."""
    score_updates_df = epoch_scores(scalars)
    scores_table = BatchedTable(
        f"{out_dir}/scores", score_updates_df.schema, key=["trial_id", "epoch_no"]
    )
    status_table = BatchedTable(
        f"{out_dir}/status", StructType.fromDDL(_TRIAL_STATUS_SCHEMA), key=["trial_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = scores_table.write(batch_df, batch_id)
        trial_scores_df = scores_table.read(
            batch_df.sparkSession, batch_id, matching=written_df.select("trial_id")
        )
        status_table.write(stall_status(trial_scores_df, patience), batch_id)

    return StreamJob(
        score_updates_df,
        write_batch,
        {"scores": scores_table, "status": status_table},
        out_dir,
    )
