"""Queries that evaluate every model in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from riskloom.functions.metrics import RATES, is_valid_probability, is_valid
from riskloom.operators import binned, classification, ranking, subgroups
from riskloom.operators.bootstrap import AREAS, with_intervals
from riskloom.operators.comparison import compare_with_baseline
from riskloom.operators.skew import lookup_join
from riskloom.operators.subgroups import SUBGROUP
from riskloom.plans.evaluation import audit_predictions
from riskloom.plans.oversight import recalibrate, report_drift
from riskloom.runtime import new_temp_path
from riskloom.sources.output import write_csv
from riskloom.sources.tables import read_table, read_tables

MODEL_KEY = ("model_id",)


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions").where(is_valid())


def _read_predictions_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_valid_predictions(spark, data_dir).drop("scored_at"), read_table(
        spark, data_dir, "ehr_records"
    )


def _rank_predictions(spark: SparkSession, data_dir: str) -> ranking.RankedScores:
    return ranking.rank_scores(_read_valid_predictions(spark, data_dir), MODEL_KEY)


def _rank_subgroup_predictions(
    spark: SparkSession, data_dir: str
) -> ranking.RankedScores:
    return subgroups.rank_subgroups(
        *_read_predictions_and_records(spark, data_dir), MODEL_KEY
    )


def _areas_with_intervals(
    ranked: ranking.RankedScores,
    method: str = "exact",
    bounded: tuple[str, ...] = AREAS,
) -> DataFrame:
    ranked = ranked.materialized()
    auc_df = ranking.ranking_areas(ranked).withColumn(
        "n_samples", col("n_positive") + col("n_negative")
    )
    return with_intervals(
        auc_df.drop("n_positive", "n_negative"), ranked, method=method, areas=bounded
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and derived rates at the default threshold."""
    metrics = classification.confusion_metrics(
        _read_valid_predictions(spark, data_dir), MODEL_KEY
    )
    return metrics.select(*MODEL_KEY, "tp", "fp", "fn", "tn", *RATES)


def brier_score_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score and its valid and invalid row counts."""
    metrics = classification.confusion_metrics(
        read_table(spark, data_dir, "predictions"), MODEL_KEY
    )
    return metrics.select(*MODEL_KEY, "n_valid", "n_invalid", "brier_score")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return ranking.roc_curve(_rank_predictions(spark, data_dir))


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return ranking.pr_curve(_rank_predictions(spark, data_dir))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC."""
    return ranking.ranking_areas(_rank_predictions(spark, data_dir)).drop("pr_auc")


def average_precision_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact average precision, the model selection metric."""
    n_samples = col("n_positive") + col("n_negative")
    auc_df = ranking.ranking_areas(_rank_predictions(spark, data_dir)).select(
        *MODEL_KEY,
        n_samples.alias("n_samples"),
        (col("n_positive") / n_samples).alias("prevalence"),
        "pr_auc",
    )
    return ranking.rank_groups(auc_df, "pr_auc", "model_rank")


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's monthly and overall AUCs from binned scores, with a guaranteed error bound."""
    month = substring(col("scored_at").cast("date").cast("string"), 1, len("YYYY-MM"))
    return binned.approx_ranking_areas(
        _read_valid_predictions(spark, data_dir).withColumn("month_name", month),
        MODEL_KEY,
        "month_name",
    )


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J for each model."""
    return ranking.youden_threshold(_rank_predictions(spark, data_dir))


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for each model."""
    return ranking.f1_threshold(_rank_predictions(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration bins for each model's reliability diagram."""
    return classification.calibration_curve(
        _read_valid_predictions(spark, data_dir), MODEL_KEY
    )


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's expected calibration error."""
    errors = classification.calibration_error(
        _read_valid_predictions(spark, data_dir), MODEL_KEY
    )
    return errors.select(*MODEL_KEY, "n_samples", "n_bins", "calibration_error")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's classification report at the default threshold."""
    return classification.classification_report(
        _rank_predictions(spark, data_dir).materialized()
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's ROC-AUC and PR-AUC."""
    return _areas_with_intervals(_rank_predictions(spark, data_dir)).drop(
        "auc_roc", "pr_auc"
    )


def poisson_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for ROC-AUC and PR-AUC using independent Poisson row weights."""
    return _areas_with_intervals(_rank_predictions(spark, data_dir), "poisson").drop(
        "auc_roc", "pr_auc"
    )


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit's curves and subgroup metrics, and return each model's report at its tuned threshold."""
    inputs = read_tables(spark, data_dir, "predictions", "ehr_records")
    return audit_predictions(*inputs, new_temp_path(spark, "audit"))["report"]


def subgroup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by gender, age group, residence and hypertension, and write them to CSV."""
    return write_csv(
        subgroups.subgroup_audit(_rank_subgroup_predictions(spark, data_dir)),
        new_temp_path(spark, "subgroups"),
    )


def subgroup_fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgroup metric gaps and the lowest-sensitivity subgroup for each model and attribute."""
    return subgroups.fairness_gaps(_rank_subgroup_predictions(spark, data_dir))


def subgroup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration metrics per model and subgroup to detect over- or underestimated risk."""
    subgroup_predictions = subgroups.match_subgroups(
        *_read_predictions_and_records(spark, data_dir)
    )
    errors = classification.calibration_error(
        subgroup_predictions, [*MODEL_KEY, *SUBGROUP]
    )
    return errors.where(col("n_samples") >= subgroups.MIN_ROWS).drop("n_bins")


def subgroup_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for subgroup ROC-AUC, to distinguish real gaps from sampling noise."""
    intervals = _areas_with_intervals(
        subgroups.auditable(_rank_subgroup_predictions(spark, data_dir)),
        bounded=("auc_roc",),
    )
    return intervals.select(
        *MODEL_KEY, *SUBGROUP, "n_samples", "auc_roc", "auc_roc_lo", "auc_roc_hi"
    )


def prediction_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid logged probability to a risk percentage, referral verdict and risk band."""
    triaged = classification.add_triage_columns(
        read_table(spark, data_dir, "predictions").where(is_valid_probability())
    )
    return triaged.select(
        "prediction_id", *MODEL_KEY, "record_no", "risk_pct", "verdict", "risk_band"
    )


def referral_rates_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute specialist referral counts and rates per model and disease grade."""
    predictions, records = read_tables(spark, data_dir, "predictions", "ehr_records")
    scores = predictions.where(is_valid_probability()).select(
        "prediction_id", *MODEL_KEY, "record_no", "y_prob"
    )
    joined = lookup_join(scores, records, ["record_no"])
    return classification.referral_rates(joined, [*MODEL_KEY, "dr_grade"])


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ROC-AUC with the most used model's, using DeLong's test on the records both scored."""
    return compare_with_baseline(_read_valid_predictions(spark, data_dir))


def risk_recalibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a per-model isotonic regression on the logged outcomes, and recalibrate the logged probabilities."""
    return recalibrate(
        read_table(spark, data_dir, "predictions"), new_temp_path(spark, "calibration")
    )["calibrated"]


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly feature drift in accepted requests relative to the cohort."""
    inputs = read_tables(spark, data_dir, "risk_requests", "ehr_records")
    return report_drift(*inputs, new_temp_path(spark, "drift"))["report"]
