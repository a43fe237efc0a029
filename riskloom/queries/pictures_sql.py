"""DuckDB SQL equivalents of the image queries that require no decoding."""

RECORD_IMAGE_DIGESTS = """
WITH candidates AS (
    SELECT patient_id, unnest([patient_id || '.jpg', patient_id || '.jpeg', patient_id || '.png']) AS file_name,
        unnest([1, 2, 3]) AS preference
    FROM (SELECT DISTINCT patient_id FROM ehr_records)
), chosen AS (
    SELECT * FROM candidates JOIN image_files USING (file_name)
    QUALIFY preference = min(preference) OVER (PARTITION BY patient_id)
)
SELECT record_no, patient_id, file_name AS image_file, octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS digest
FROM ehr_records LEFT JOIN chosen USING (patient_id)
"""
