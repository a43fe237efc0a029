"""DuckDB SQL reference implementations of the cohort queries."""

from riskloom.operators.profiling import INPUT_RANGES
from riskloom.spec import CLINICAL_FEATURE_SPEC, COHORT_COLUMNS

AGE_GROUP = """CASE WHEN age BETWEEN 1 AND 45 THEN '<45' WHEN age BETWEEN 46 AND 60 THEN '45-60'
    WHEN age BETWEEN 61 AND 100 THEN '>60' END"""

RECORDS_WITHOUT_NAN = f"""
SELECT record_no, {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in COHORT_COLUMNS)}
FROM ehr_records
"""

FEATURE_VALUES = f"""
SELECT record_no, unnest({list(CLINICAL_FEATURE_SPEC.features)}) AS feature, patient_id,
    unnest(range({len(CLINICAL_FEATURE_SPEC.features)}))::INT AS feature_no,
    unnest([{", ".join(f"{name}::DOUBLE" for name in CLINICAL_FEATURE_SPEC.features)}]) AS feature_value
FROM ({RECORDS_WITHOUT_NAN})
"""

_VALIDATED_LINES = f"""
WITH columns AS (
    SELECT unnest(range(1, 21)) AS place, unnest({list(COHORT_COLUMNS)}) AS name,
        unnest({list(COHORT_COLUMNS.values())}) AS kind
), lines AS (
    SELECT line_no, file_name, regexp_replace(line_text, chr(13) || '$', '') AS text,
        text = '' OR starts_with(text, 'patient_id,') AS skipped,
        regexp_extract_all(text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS fields
    FROM ehr_csv_lines
), cells AS (
    SELECT line_no, place, name, trim(regexp_replace(trim(fields[place], ' '), '^"(.*)"$', '\\1'), ' ') AS token,
        token IN ('', 'NA', 'NaN', 'nan') AS absent,
        if(regexp_full_match(token, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), token, NULL) AS digits,
        try_cast(digits AS DOUBLE) AS number,
        regexp_extract(digits, '([0-9]*)[.]?([0-9]*)(?:[eE](.*))?$', ['units', 'decimals', 'exponent']) AS parts,
        rtrim(parts['units'] || parts['decimals'], '0') AS significant,
        significant = ''
            OR len(significant) - len(parts['units']) <= coalesce(try_cast(parts['exponent'] AS DOUBLE), 0) AS whole,
        isfinite(number) AND CASE kind
            WHEN 'int' THEN whole AND try_cast(digits AS INT) IS NOT NULL
            WHEN 'bigint' THEN whole AND try_cast(digits AS BIGINT) IS NOT NULL
            ELSE true END AS fits
    FROM lines, columns WHERE NOT skipped AND len(fields) = 20
), faults AS (
    SELECT line_no, 1 AS gravity, 0 AS place, 'field_count' AS reason, NULL AS column_name
    FROM lines WHERE NOT skipped AND len(fields) <> 20
    UNION ALL SELECT line_no, 2, place, 'bad_value', name FROM cells WHERE NOT absent AND fits IS NOT TRUE
    UNION ALL SELECT line_no, 3, place, 'missing_required', name FROM cells WHERE absent AND place <= 3
    UNION ALL SELECT line_no, 4, place, 'bad_label', name FROM cells WHERE place = 3 AND number NOT IN (0, 1)
), judged AS (
    SELECT line_no, file_name, skipped, reason, column_name FROM lines LEFT JOIN faults USING (line_no)
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY gravity, place) = 1
)
"""

_TYPED_CELLS = ", ".join(
    f"try_cast(max(digits) FILTER (name = '{name}') AS {dtype}) AS {name}"
    for name, dtype in COHORT_COLUMNS.items()
)

ACCEPTED_LINES = f"""{_VALIDATED_LINES}
SELECT line_no, {_TYPED_CELLS} FROM cells ANTI JOIN faults USING (line_no) GROUP BY line_no
"""

REJECTED_LINES = f"""{_VALIDATED_LINES}
SELECT line_no, file_name, reason, column_name FROM judged WHERE reason IS NOT NULL
"""

DELIVERY_SUMMARY = f"""{_VALIDATED_LINES}, accepted AS (
    SELECT line_no, count(*) FILTER (absent) AS gaps, max(number) FILTER (place = 3) AS label
    FROM cells ANTI JOIN faults USING (line_no) GROUP BY line_no
)
SELECT file_name, count(*) FILTER (skipped) AS n_skipped, count(reason) AS n_rejected, count(label) AS n_accepted,
    count(*) FILTER (label = 1) AS n_positive, coalesce(sum(gaps), 0)::BIGINT AS missing_cells
FROM judged LEFT JOIN accepted USING (line_no) GROUP BY file_name
"""

GRADED_LABELS = """
SELECT row_number() OVER (ORDER BY row_no) - 1 AS patient_id, id_code, diagnosis AS dr_grade,
    (diagnosis >= 2)::INT AS complication_label
FROM graded_images QUALIFY diagnosis IS NOT NULL
"""

RENAME_MANIFEST = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY row_no) - 1 AS patient_id, id_code FROM graded_images
), looked_up AS (
    SELECT patient_id, id_code, patient_id || '.jpg' AS target_name, target.file_name IS NOT NULL AS done,
        [name FOR name IN [png.file_name, jpg.file_name] IF name IS NOT NULL] AS sources
    FROM numbered
    LEFT JOIN image_files target ON target.file_name = patient_id || '.jpg'
    LEFT JOIN image_files png ON png.file_name = id_code || '.png'
    LEFT JOIN (FROM image_files ANTI JOIN numbered ON file_name = patient_id || '.jpg') jpg
        ON jpg.file_name = id_code || '.jpg'
)
SELECT patient_id, id_code,
    if(done, NULL, sources[row_number() OVER (PARTITION BY id_code, done ORDER BY patient_id)]) AS source_name,
    target_name,
    CASE WHEN done THEN 'target_exists' WHEN source_name IS NULL THEN 'no_source' ELSE 'renamed' END AS status
FROM looked_up
"""

COHORT_SUMMARY = f"""
WITH gaps AS (SELECT record_no, count(*) - count(feature_value) AS gaps FROM ({FEATURE_VALUES}) GROUP BY record_no)
SELECT count(*) AS n_records, count(DISTINCT patient_id) AS n_patients,
    count(*) FILTER (complication_label = 1) AS n_positive, avg(complication_label) AS prevalence,
    coalesce(sum(gaps), 0)::BIGINT AS missing_cells, count(*) FILTER (gaps = 0) AS n_complete
FROM ehr_records JOIN gaps USING (record_no)
"""

GRADE_DISTRIBUTION = """
WITH counts AS (
    SELECT grade, count(*) FILTER (is_record) AS n_records, count(*) FILTER (NOT is_record) AS n_graded
    FROM (SELECT dr_grade AS grade, true AS is_record FROM ehr_records
        UNION ALL SELECT diagnosis, false FROM graded_images)
    WHERE grade IS NOT NULL GROUP BY grade
)
SELECT *, n_records / nullif(sum(n_records) OVER (), 0) AS record_share,
    n_graded / nullif(sum(n_graded) OVER (), 0) AS graded_share
FROM counts
"""

AGE_BAND_PROFILE = f"""
SELECT coalesce({AGE_GROUP}, 'none') AS age_group, count(*) AS n_records, count(DISTINCT patient_id) AS n_patients,
    count(*) FILTER (complication_label = 1) AS n_positive, avg(complication_label) AS prevalence
FROM ehr_records GROUP BY ALL
"""

RANGE_AUDIT = f"""
WITH limits(feature, lowest, highest) AS (
    VALUES {", ".join(str((name, *limits)) for name, limits in INPUT_RANGES.items())}
)
SELECT feature, count(record_no) - count(feature_value) AS n_missing,
    count(*) FILTER (feature_value < lowest) AS n_below, count(*) FILTER (feature_value > highest) AS n_above,
    count(*) FILTER (feature_value BETWEEN lowest AND highest) AS n_ok,
    min(feature_value) AS min_value, max(feature_value) AS max_value
FROM limits LEFT JOIN ({FEATURE_VALUES}) USING (feature) GROUP BY feature
"""
