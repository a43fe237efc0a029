"""DuckDB SQL equivalents of the deterministic data preparation queries."""

from riskloom.queries.cohort_sql import FEATURE_VALUES, RECORDS_WITHOUT_NAN
from riskloom.spec import CLINICAL_FEATURE_SPEC

FIRST_LABELS = """
SELECT patient_id, min(record_no) AS first_record_no, arg_min(complication_label, record_no) AS patient_label,
    count(*) AS n_records, count(DISTINCT complication_label) > 1 AS labels_conflict
FROM ehr_records GROUP BY patient_id
"""

IMPUTED_COHORT = f"""
SELECT record_no,
    {", ".join(f"coalesce(r.{name}, median(r.{name}::DOUBLE) OVER ()) AS {name}" for name in CLINICAL_FEATURE_SPEC.measures)},
    {", ".join(f"coalesce(r.{name}, 0) AS {name}" for name in CLINICAL_FEATURE_SPEC.flags)},
    {" + ".join(f"(r.{name} IS NULL)::INT" for name in CLINICAL_FEATURE_SPEC.features)} AS n_filled
FROM ({RECORDS_WITHOUT_NAN}) r
"""

SCALER_STATISTICS = f"""
SELECT feature, count(*) - count(feature_value) AS n_missing, median_value,
    favg(coalesce(feature_value, median_value)) AS mean_value,
    coalesce(nullif(stddev_pop(coalesce(feature_value, median_value)), 0), 1) AS scale_value
FROM (SELECT *, median(feature_value) OVER (PARTITION BY feature) AS median_value FROM ({FEATURE_VALUES}))
WHERE feature_no < {len(CLINICAL_FEATURE_SPEC.measures)} GROUP BY feature, median_value
"""

FEATURE_MATRIX = f"""
SELECT record_no, complication_label,
    list(coalesce((coalesce(feature_value, median_value) - mean_value) / scale_value, feature_value, 0)::FLOAT
        ORDER BY feature_no) AS features
FROM ({FEATURE_VALUES}) LEFT JOIN ({SCALER_STATISTICS}) USING (feature) JOIN ehr_records USING (record_no)
GROUP BY ALL
"""

CLASS_WEIGHTS = """
SELECT record_no, complication_label,
    if(complication_label = 1, sum(1 - complication_label) OVER () / sum(complication_label) OVER (), 1)
        AS sample_weight
FROM ehr_records
"""

BATCHES = """
WITH numbered AS (SELECT record_no, row_number() OVER (ORDER BY record_no) - 1 AS place FROM ehr_records)
SELECT record_no, place // 32 AS batch_no, (place % 32)::INT AS slot_no,
    (count(*) OVER (PARTITION BY place // 32))::INT AS batch_rows, batch_rows = 32 AS kept_in_training
FROM numbered
"""
