"""DuckDB SQL equivalents of the training log queries."""

from riskloom.queries.evaluation_sql import (
    build_areas_sql,
    build_calibration_sql,
    build_confusion_sql,
    build_youden_sql,
)

EPOCH_SPLIT_KEYS = "run_id, epoch_no, split_name"

LOGGED_VALUES = f"""
SELECT *, if(y_true = 1, logit, -logit) AS margin,
    CASE WHEN isnan(logit) THEN NULL WHEN margin < 0 THEN ln(1 + exp(margin)) - margin
        ELSE ln(1 + exp(-margin)) END AS surprise,
    if(y_true = 1, 0.25, 0.75) * (1 - exp(-surprise)) ** 2 * surprise AS loss
FROM (
    SELECT {EPOCH_SPLIT_KEYS}, batch_no, n_labels, unnest(range(len(logits)))::INT AS place, unnest(logits)::DOUBLE AS logit,
        unnest(targets) AS y_true
    FROM (SELECT DISTINCT * FROM step_outputs)
)
"""

EPOCH_SCORES = """
SELECT trial_id, epoch_no, first(metric_value ORDER BY logged_at DESC, metric_value DESC) AS score
FROM trial_scalars WHERE metric_name = 'val/pr_auc' AND NOT isnan(metric_value) GROUP BY ALL
"""

_SAMPLES = f"SELECT *, 1 / (1 + exp(-logit)) AS y_prob FROM ({LOGGED_VALUES}) WHERE n_labels = 1 AND NOT isnan(logit)"

SAMPLE_LOSSES = f"SELECT {EPOCH_SPLIT_KEYS}, batch_no, place AS sample_no, y_true, loss FROM ({LOGGED_VALUES}) WHERE n_labels = 1"

LABEL_LOSSES = f"""
SELECT {EPOCH_SPLIT_KEYS}, coalesce(place % n_labels, -1) AS label_no, count(*) AS n_values, avg(loss) AS loss
FROM ({LOGGED_VALUES}) WHERE n_labels > 1 AND NOT isnan(logit) GROUP BY {EPOCH_SPLIT_KEYS}, ROLLUP (place % n_labels)
"""

LEARNING_CURVES = f"""
SELECT {EPOCH_SPLIT_KEYS}, n_samples, if(split_name = 'test', NULL, loss) AS loss, pr_auc,
    if(split_name = 'train', NULL, auc_roc) AS auc_roc, if(split_name = 'train', NULL, f1) AS f1,
    if(split_name = 'val', calibration_error, NULL) AS calibration_error
FROM ({build_areas_sql(_SAMPLES, EPOCH_SPLIT_KEYS, "logit")})
JOIN ({build_confusion_sql(_SAMPLES, EPOCH_SPLIT_KEYS, "logit >= 0")}) USING ({EPOCH_SPLIT_KEYS})
JOIN ({build_calibration_sql(_SAMPLES, EPOCH_SPLIT_KEYS)}) USING ({EPOCH_SPLIT_KEYS}, n_samples)
JOIN (SELECT {EPOCH_SPLIT_KEYS}, avg(loss) AS loss FROM ({_SAMPLES}) GROUP BY ALL) USING ({EPOCH_SPLIT_KEYS})
"""

_TEST_SAMPLES = f"""
SELECT run_id, epoch_no, threshold AS threshold_logit, logit, y_true FROM ({_SAMPLES} AND split_name = 'test')
JOIN ({build_youden_sql(_SAMPLES + " AND split_name = 'val'", "run_id, epoch_no", "logit")}) USING (run_id, epoch_no)
"""

TUNED_TEST_REPORT = f"""
SELECT * EXCLUDE (ppv, npv)
FROM ({build_confusion_sql(_TEST_SAMPLES, "run_id, epoch_no, threshold_logit", "logit >= threshold_logit")})
"""

SELECTED_EPOCHS = f"""
WITH gains AS (
    SELECT *, coalesce(score > max(score) OVER (
        PARTITION BY trial_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS gain
    FROM ({EPOCH_SCORES})
), stalls AS (
    SELECT *, NOT bool_or(gain) OVER (PARTITION BY trial_id ORDER BY epoch_no ROWS 6 PRECEDING) AS stalled FROM gains
), run AS (
    SELECT *, min(epoch_no) FILTER (stalled) OVER (PARTITION BY trial_id) AS stop_epoch FROM stalls
    QUALIFY stop_epoch IS NULL OR epoch_no <= stop_epoch
)
SELECT trial_id, stop_epoch, list(epoch_no ORDER BY score DESC, epoch_no)[1] AS best_epoch, max(score) AS best_score,
    list(epoch_no ORDER BY score DESC, epoch_no)[2] AS second_epoch, max(epoch_no) AS last_epoch
FROM run GROUP BY trial_id, stop_epoch
"""

PRUNED_TRIALS = f"""
WITH scores AS (
    SELECT *, max(score) OVER (PARTITION BY trial_id ORDER BY epoch_no) AS best_so_far FROM ({EPOCH_SCORES})
), peers AS (
    SELECT own.trial_id, own.study_id, peer.trial_id AS peer_id,
        count(peer.trial_id) OVER (PARTITION BY own.trial_id) AS n_peers
    FROM trials own LEFT JOIN trials peer
        ON peer.study_id = own.study_id AND peer.trial_id < own.trial_id AND peer.trial_state = 'COMPLETE'
), fired AS (
    SELECT own.trial_id, own.epoch_no AS prune_epoch, own.best_so_far, median(peer.score) AS peer_median
    FROM scores own JOIN peers USING (trial_id)
    JOIN scores peer ON peer.trial_id = peer_id AND peer.epoch_no = own.epoch_no
    WHERE n_peers >= 5 GROUP BY 1, 2, 3 HAVING peer_median - own.best_so_far > 1e-9
    QUALIFY row_number() OVER (PARTITION BY own.trial_id ORDER BY own.epoch_no) = 1
)
SELECT * FROM (SELECT DISTINCT trial_id, study_id, n_peers FROM peers) LEFT JOIN fired USING (trial_id)
"""

BEST_TRIALS = f"""
WITH studies AS (
    SELECT study_id, count(*) AS n_trials, count(*) FILTER (trial_state = 'COMPLETE') AS n_complete
    FROM trials GROUP BY study_id
), winners AS (
    SELECT study_id, trial_id AS best_trial_id, score AS best_value, params.*
    FROM trials JOIN ({EPOCH_SCORES}) USING (trial_id) WHERE trial_state = 'COMPLETE'
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY score DESC, trial_id) = 1
)
SELECT * FROM studies LEFT JOIN winners USING (study_id)
"""
