"""DuckDB SQL equivalents of the deterministic evaluation queries."""

from riskloom.queries.cohort_sql import AGE_GROUP

SCORED_PREDICTIONS = (
    "SELECT * FROM predictions WHERE y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)"
)
VALID_PREDICTIONS = f"{SCORED_PREDICTIONS} AND y_true IN (0, 1)"

_SUBGROUP_KEY = "model_id, group_col, group_val"
_SUBGROUP_PREDICTIONS = f"""
SELECT * FROM (
    SELECT model_id, y_true, y_prob, unnest(['gender', 'rural_urban', 'hypertension', 'age_group']) AS group_col,
        unnest([gender::TEXT, rural_urban::TEXT, hypertension::TEXT, {AGE_GROUP}]) AS group_val
    FROM ({VALID_PREDICTIONS}) JOIN ehr_records USING (record_no)
) WHERE group_val IS NOT NULL
"""


def build_confusion_sql(
    source_sql: str, keys: str, positive_expr: str = "y_prob >= 0.5"
) -> str:
    """Build SQL for the confusion counts and rates of ``source_sql``, grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) FILTER ({positive_expr} AND y_true = 1) AS tp, count(*) FILTER ({positive_expr} AND y_true = 0) AS fp,
        count(*) FILTER (y_true = 1) - tp AS fn, count(*) FILTER (y_true = 0) - fp AS tn,
        tp / greatest(tp + fn, 1) AS sensitivity, tn / greatest(tn + fp, 1) AS specificity,
        tp / greatest(tp + fp, 1) AS ppv, tn / greatest(tn + fn, 1) AS npv,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM ({source_sql}) GROUP BY {keys}
    """


def build_areas_sql(source_sql: str, keys: str, score_col: str = "y_prob") -> str:
    """Build SQL for each group's ROC-AUC (rank-sum formula) and average precision."""
    return f"""
    SELECT {keys}, count(*) AS n_samples, count(*) FILTER (y_true = 1) AS n_positive,
        n_samples - n_positive AS n_negative,
        (sum(mid_rank * y_true) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc_roc,
        if(n_negative > 0, favg(hit_rate) FILTER (y_true = 1), NULL) AS pr_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            avg(y_true) OVER (PARTITION BY {keys} ORDER BY {score_col} DESC) AS hit_rate
        FROM ({source_sql}) WINDOW rising AS (PARTITION BY {keys} ORDER BY {score_col})
    ) GROUP BY {keys}
    """


def build_thresholds_sql(source_sql: str, keys: str, score_col: str = "y_prob") -> str:
    """Build SQL for the cumulative class counts at or above each distinct score in a group."""
    return f"""
    SELECT {keys}, {score_col} AS threshold, sum(y_true) AS pos, sum(1 - y_true) AS neg,
        (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
        sum(pos) OVER (PARTITION BY {keys}) AS positives, sum(neg) OVER (PARTITION BY {keys}) AS negatives,
        row_number() OVER falling > 1 AND pos = lead(pos) OVER falling AND neg = lead(neg) OVER falling AS straight
    FROM ({source_sql}) GROUP BY {keys}, {score_col} WINDOW falling AS (PARTITION BY {keys} ORDER BY {score_col} DESC)
    """


def build_youden_sql(source_sql: str, keys: str, score_col: str = "y_prob") -> str:
    """Build SQL for the Youden threshold of each group that contains both classes."""
    return f"""
    SELECT {keys}, if(gain > 0, threshold, 'inf'::DOUBLE) AS threshold, gain / (positives * negatives) AS youden_j,
        if(gain > 0, tp / positives, 0) AS sensitivity, if(gain > 0, (negatives - fp) / negatives, 1) AS specificity
    FROM (
        SELECT *, tp * negatives - fp * positives AS gain FROM ({build_thresholds_sql(source_sql, keys, score_col)})
        WHERE positives > 0 AND negatives > 0
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY gain DESC, threshold DESC) = 1
    )
    """


def build_calibration_sql(source_sql: str, keys: str) -> str:
    """Build SQL for each group's expected calibration error."""
    return f"""
    SELECT {keys}, sum(size)::BIGINT AS n_samples, count(*)::INT AS n_bins,
        sum(size * gap) / n_samples AS calibration_error
    FROM (
        SELECT {keys}, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= y_prob]) AS bin_no, count(*) AS size,
            abs(avg(y_true) - avg(y_prob)) AS gap
        FROM ({source_sql}) GROUP BY ALL
    ) GROUP BY {keys}
    """


CONFUSION_METRICS = build_confusion_sql(VALID_PREDICTIONS, "model_id")

BRIER_SCORES = f"""
SELECT model_id, count(error) AS n_valid, count(*) - n_valid AS n_invalid, avg(error) AS brier_score
FROM predictions LEFT JOIN (SELECT prediction_id, (y_prob - y_true) ** 2 AS error FROM ({VALID_PREDICTIONS})) USING (prediction_id)
GROUP BY model_id
"""

ROC_POINTS = f"""
WITH points AS (SELECT * FROM ({build_thresholds_sql(VALID_PREDICTIONS, "model_id")}) WHERE positives > 0 AND negatives > 0)
SELECT model_id, tp, fp, threshold, tp / positives AS tpr, fp / negatives AS fpr FROM points WHERE straight IS NOT TRUE
UNION ALL SELECT DISTINCT model_id, 0, 0, 'inf'::DOUBLE, 0, 0 FROM points
"""

PR_POINTS = f"""
WITH points AS (SELECT * FROM ({build_thresholds_sql(VALID_PREDICTIONS, "model_id")}) WHERE positives > 0)
SELECT model_id, tp, fp, threshold, tp / (tp + fp) AS ppv, tp / positives AS recall FROM points
UNION ALL SELECT DISTINCT model_id, 0, 0, NULL, 1, 0 FROM points
"""

ROC_AREAS = f"SELECT model_id, n_positive, n_negative, auc_roc FROM ({build_areas_sql(VALID_PREDICTIONS, 'model_id')})"

MODEL_RANKING = f"""
SELECT model_id, n_samples, n_positive / n_samples AS prevalence, pr_auc,
    if(pr_auc IS NULL, NULL, rank() OVER (ORDER BY round(pr_auc, 9) DESC NULLS LAST)) AS model_rank
FROM ({build_areas_sql(VALID_PREDICTIONS, "model_id")})
"""

YOUDEN_THRESHOLDS = f"""
SELECT * FROM (SELECT DISTINCT model_id FROM ({VALID_PREDICTIONS})) LEFT JOIN ({build_youden_sql(VALID_PREDICTIONS, "model_id")}) USING (model_id)
"""

F1_THRESHOLDS = f"""
WITH best AS (
    SELECT model_id, threshold, tp / (tp + fp) AS ppv, tp / positives AS recall,
        2 * ppv * recall / (ppv + recall + 1e-8) AS f1
    FROM ({build_thresholds_sql(VALID_PREDICTIONS, "model_id")}) WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold) = 1
)
SELECT model_id, threshold, f1, ppv, recall
FROM (SELECT DISTINCT model_id FROM ({VALID_PREDICTIONS})) LEFT JOIN best USING (model_id)
"""

CALIBRATION_BINS = f"""
SELECT model_id, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < y_prob])::INT AS bin_no, count(*) AS n_samples,
    avg(y_prob) AS mean_prob, avg(y_true) AS positive_rate
FROM ({VALID_PREDICTIONS}) GROUP BY ALL
"""

CALIBRATION_ERRORS = build_calibration_sql(VALID_PREDICTIONS, "model_id")

_SUBGROUP_METRICS = f"""
SELECT * FROM ({build_areas_sql(_SUBGROUP_PREDICTIONS, _SUBGROUP_KEY)}) JOIN ({build_confusion_sql(_SUBGROUP_PREDICTIONS, _SUBGROUP_KEY)}) USING ({_SUBGROUP_KEY})
WHERE n_samples >= 10 AND n_positive > 0
"""

SUBGROUP_AUDIT = f"""
SELECT {_SUBGROUP_KEY}, n_samples, n_positive,
    round_even(round(COLUMNS(['auc_roc', 'pr_auc', 'f1']) * 1e4, 9), 0) / 1e4
FROM ({_SUBGROUP_METRICS})
"""

FAIRNESS_GAPS = f"""
SELECT model_id, group_col, count(*)::INT AS n_groups, max(auc_roc) - min(auc_roc) AS auc_gap,
    max(sensitivity) - min(sensitivity) AS sensitivity_gap, max(specificity) - min(specificity) AS specificity_gap,
    first(group_val ORDER BY sensitivity, group_val) AS weakest_group
FROM ({_SUBGROUP_METRICS}) WHERE n_negative > 0 GROUP BY ALL HAVING n_groups >= 2
"""

SUBGROUP_CALIBRATION = f"""
SELECT {_SUBGROUP_KEY}, n_samples, avg(y_prob) AS mean_prob, avg(y_true) AS positive_rate,
    avg((y_prob - y_true) ** 2) AS brier_score, calibration_error
FROM ({_SUBGROUP_PREDICTIONS}) JOIN ({build_calibration_sql(_SUBGROUP_PREDICTIONS, _SUBGROUP_KEY)}) USING ({_SUBGROUP_KEY}) WHERE n_samples >= 10 GROUP BY ALL
"""

TRIAGE = f"""
SELECT prediction_id, model_id, record_no, 100 * y_prob AS risk_pct, if(y_prob >= 0.5, 'HIGH', 'LOW') AS verdict,
    CASE WHEN y_prob < 0.4 THEN 'low' WHEN y_prob < 0.6 THEN 'medium' ELSE 'high' END AS risk_band
FROM ({SCORED_PREDICTIONS})
"""

REFERRAL_RATES = f"""
SELECT model_id, dr_grade, count(*) AS n_rows, count(*) FILTER (y_prob >= 0.5) AS n_high,
    n_high / n_rows AS referral_rate, count(DISTINCT patient_id) AS n_patients,
    count(DISTINCT patient_id) FILTER (y_prob >= 0.5) AS n_patients_referred
FROM ({SCORED_PREDICTIONS}) JOIN ehr_records USING (record_no) GROUP BY model_id, dr_grade
"""

# DeLong's test over all positive-negative record pairs. The p-value integrates the normal tail using Simpson's rule.
PAIRED_AUC_TESTS = f"""
WITH latest AS (
    SELECT * FROM ({VALID_PREDICTIONS}) WHERE record_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, record_no ORDER BY scored_at DESC, prediction_id DESC) = 1
), paired AS (
    SELECT m.model_id, b.model_id AS baseline_id, record_no, y_true, m.y_prob, b.y_prob AS baseline_prob
    FROM latest m JOIN latest b USING (record_no, y_true)
    WHERE m.model_id <> b.model_id
        AND b.model_id = (SELECT model_id FROM latest GROUP BY model_id ORDER BY count(*) DESC, model_id LIMIT 1)
), placed AS (
    SELECT own.model_id, own.baseline_id, own.y_true, nullif(count(other.y_true), 0) AS rivals,
        (2 * own.y_true - 1) * sum(sign(own.y_prob - other.y_prob)) AS margin,
        (2 * own.y_true - 1) * sum(sign(own.baseline_prob - other.baseline_prob)) AS baseline_margin,
        (margin - baseline_margin) / (2 * rivals) AS difference
    FROM paired own LEFT JOIN paired other ON own.model_id = other.model_id AND own.y_true <> other.y_true
    GROUP BY own.model_id, own.baseline_id, own.y_true, own.record_no
), tested AS (
    SELECT model_id, baseline_id, count(*) FILTER (y_true = 1) AS n_positive, count(*) - n_positive AS n_negative,
        (1 + avg(margin / rivals) FILTER (y_true = 1)) / 2 AS auc_roc,
        (1 + avg(baseline_margin / rivals) FILTER (y_true = 1)) / 2 AS baseline_auc,
        sqrt(var_samp(difference) FILTER (y_true = 1) / n_positive
            + var_samp(difference) FILTER (y_true = 0) / n_negative) AS std_error,
        (auc_roc - baseline_auc) / nullif(std_error, 0) AS z_score
    FROM placed GROUP BY model_id, baseline_id
)
SELECT *, sqrt(2 / pi()) / 1500 * list_sum(
    [if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-pow(abs(z_score) + i / 500, 2) / 2) FOR i IN range(5000)]
) AS p_value
FROM tested
"""
