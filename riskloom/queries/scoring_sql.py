"""DuckDB SQL equivalents of the scoring queries that require no image decoding or model inference."""

from riskloom.spec import CLINICAL_FEATURE_SPEC, FORM_CHOICES

_SERVED_TENSORS = """
SELECT * FROM model_tensors
JOIN (SELECT * FROM checkpoints ORDER BY val_pr_auc DESC, checkpoint_id LIMIT 1) USING (checkpoint_id)
"""

TENSOR_CHECKSUMS = f"""
SELECT tensor_name, checkpoint_id, epoch_no, hparams.lr AS lr, dims, len(tensor_values) AS n_values,
    list_sum([abs(value::DOUBLE) * place FOR value, place IN tensor_values]) AS checksum
FROM ({_SERVED_TENSORS})
"""

REQUEST_VECTORS = f"""
WITH scaler AS (
    SELECT max(tensor_values::DOUBLE[]) FILTER (tensor_name = 'scaler.median') AS medians,
        max(tensor_values::DOUBLE[]) FILTER (tensor_name = 'scaler.mean') AS means,
        max(tensor_values::DOUBLE[]) FILTER (tensor_name = 'scaler.scale') AS scales
    FROM ({_SERVED_TENSORS})
), answers AS (
    SELECT DISTINCT request_id,
        [{", ".join(f"if(isnan({name}), NULL, {name})" for name in CLINICAL_FEATURE_SPEC.measures)}] AS measures,
        [{", ".join(f"if({name} = '{true_value}', 1, 0)" for name, (_, true_value) in FORM_CHOICES.items())}] AS flags
    FROM risk_requests
)
SELECT request_id,
    ([(coalesce(value, medians[i]) - means[i]) / scales[i] FOR value, i IN measures] || flags)::FLOAT[] AS features,
    (len(measures) - list_count(measures))::INT AS n_imputed
FROM answers, scaler
"""
