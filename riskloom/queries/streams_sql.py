"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from riskloom.queries.evaluation_sql import (
    BRIER_SCORES,
    CONFUSION_METRICS,
    SCORED_PREDICTIONS,
)
from riskloom.queries.runs_sql import EPOCH_SCORES, LOGGED_VALUES, EPOCH_SPLIT_KEYS

RUNNING_METRICS = f"""
SELECT model_id, n_invalid, coalesce(COLUMNS(['tp', 'fp', 'fn', 'tn', 'sensitivity', 'specificity', 'f1']), 0),
    brier_score
FROM ({BRIER_SCORES}) LEFT JOIN ({CONFUSION_METRICS}) USING (model_id)
"""

DAILY_SCORES = f"""
SELECT model_id, scored_at::DATE AS score_date, count(*) AS n_scores, avg(y_prob) AS mean_prob,
    count(*) FILTER (y_prob < 0.4) AS n_low, count(*) FILTER (y_prob >= 0.4 AND y_prob < 0.6) AS n_medium,
    count(*) FILTER (y_prob >= 0.6) AS n_high, count(*) FILTER (y_prob >= 0.5) / count(*) AS referral_rate
FROM ({SCORED_PREDICTIONS}) GROUP BY ALL
"""

LATEST_RISKS = f"""
SELECT patient_id, prediction_id, model_id, record_no, y_prob, if(y_prob >= 0.5, 'HIGH', 'LOW') AS verdict
FROM ({SCORED_PREDICTIONS}) JOIN ehr_records USING (record_no)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY scored_at DESC, prediction_id DESC) = 1
"""

EPOCH_LOSSES = f"""
SELECT {EPOCH_SPLIT_KEYS}, count(DISTINCT batch_no) AS n_batches, count(loss) AS n_values,
    count(*) FILTER (isnan(logit)) AS n_nan, avg(loss) AS loss
FROM ({LOGGED_VALUES}) GROUP BY ALL
"""

STALLED_TRIALS = f"""
SELECT trial_id, count(*)::INT AS n_epochs, max(score) AS best_score, best_epoch,
    (count(*) FILTER (epoch_no > best_epoch))::INT AS epochs_since_best, epochs_since_best >= 7 AS should_stop
FROM (
    SELECT *, first_value(epoch_no) OVER (PARTITION BY trial_id ORDER BY score DESC, epoch_no) AS best_epoch
    FROM ({EPOCH_SCORES})
) GROUP BY trial_id, best_epoch
"""
