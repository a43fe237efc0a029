"""Model persistence: the checkpoint tables of a model registry, and self-contained bundles.

A bundle is a Parquet table with one row per checkpoint and tensor (weights, scaler and background). Every row
also stores its checkpoint's feature order, hyperparameters and training history, and an optional ONNX encoder
takes one extra row. A bundle is therefore published in a single write and contains everything needed for serving.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit, size, to_json, when

from riskloom.arrow import create_small_dataframe
from riskloom.kernels.encoders import ExternalEncoder, OnnxBackbone
from riskloom.model import RiskModel, expected_shapes
from riskloom.sources.output import overwrite_writer
from riskloom.sources.tables import read_table
from riskloom.spec import CLINICAL_FEATURE_SPEC, LABEL, FeatureSpec

_BUNDLE_SCHEMA = (
    "checkpoint_id bigint, epoch_no int, val_pr_auc double, enhance_contrast boolean, external boolean, "
    "measures array<string>, flags array<string>, labels array<string>, hparams string, history string, "
    "tensor_name string, dims array<int>, tensor_values array<float>, onnx binary"
)
_PASSTHROUGH_COLUMNS = ("checkpoint_id", "epoch_no", "val_pr_auc", "enhance_contrast")


def sort_checkpoints_by_score(checkpoints: DataFrame) -> DataFrame:
    """Sort checkpoints by descending validation PR AUC, breaking ties by lowest ID. The first one is served."""
    return checkpoints.orderBy(desc("val_pr_auc"), "checkpoint_id")


def load_registered_models(
    checkpoint_rows: Sequence[Row], tensors: DataFrame
) -> list[RiskModel]:
    """Build a model for each given row of the ``checkpoints`` table, using its tensors from ``model_tensors``."""
    tensors_by_checkpoint = _group_tensors_by_checkpoint(
        tensors.where(
            col("checkpoint_id").isin([row["checkpoint_id"] for row in checkpoint_rows])
        ).toArrow()
    )
    return [
        RiskModel(
            tensors_by_checkpoint[row["checkpoint_id"]],
            checkpoint_id=row["checkpoint_id"],
            epoch_no=row["epoch_no"],
            val_pr_auc=row["val_pr_auc"],
            hparams=row["hparams"].asDict(),
        )
        for row in checkpoint_rows
    ]


def load_served_model(
    spark: SparkSession, data_dir: str, checkpoint_id: int | None = None
) -> RiskModel:
    """Load the given checkpoint, or the best one by default, from the registry tables in ``data_dir``."""
    checkpoint = _select_checkpoint(
        read_table(spark, data_dir, "checkpoints"), checkpoint_id
    )
    return load_registered_models(
        [checkpoint], read_table(spark, data_dir, "model_tensors")
    )[0]


def publish_checkpoint(
    checkpoints: DataFrame,
    tensors: DataFrame,
    path: str,
    checkpoint_id: int | None = None,
) -> None:
    """Overwrite the bundle at ``path`` with the given or best registry checkpoint, without collecting its tensors."""
    selected_df = checkpoints.where(
        col("checkpoint_id")
        == _select_checkpoint(checkpoints, checkpoint_id)["checkpoint_id"]
    )
    constant_columns = {
        "enhance_contrast": False,
        "external": False,
        "measures": list(CLINICAL_FEATURE_SPEC.measures),
        "flags": list(CLINICAL_FEATURE_SPEC.flags),
        "labels": [LABEL],
        "history": "[]",
    }
    metadata_df = selected_df.select(
        "checkpoint_id", "epoch_no", "val_pr_auc", to_json("hparams").alias("hparams")
    )
    metadata_df = metadata_df.withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )
    overwrite_writer(tensors.join(metadata_df, "checkpoint_id")).parquet(path)


def save_bundle(spark: SparkSession, models: Sequence[RiskModel], path: str) -> None:
    """Overwrite the bundle at ``path``. An external encoder that is a Python function must be passed again on load."""
    bundle_df = create_small_dataframe(
        spark,
        (row for model in models for row in _to_bundle_rows(model)),
        _BUNDLE_SCHEMA,
    )
    overwrite_writer(bundle_df.coalesce(2)).option(
        "parquet.enable.dictionary#tensor_values.list.element", False
    ).parquet(path)


def read_bundle_tensors(spark: SparkSession, path: str) -> DataFrame:
    """Read a bundle's tensor rows without collecting them. Raise if a tensor is missing or has the wrong shape."""
    tensors_df = (
        spark.read.schema(_BUNDLE_SCHEMA)
        .parquet(path)
        .where(col("tensor_name").isNotNull())
        .drop("onnx")
    )
    channels = F.max(when(col("tensor_name") == "image.weight", get("dims", 1)))
    model_configs = (
        tensors_df.groupBy(
            "checkpoint_id", "measures", "flags", size("labels"), "external"
        )
        .agg(channels)
        .collect()
    )
    expected_rows = (
        {"checkpoint_id": checkpoint_id, "tensor_name": name, "shape": shape}
        for checkpoint_id, measures, flags, num_labels, is_external, channels in model_configs
        for name, shape in expected_shapes(
            FeatureSpec(measures, flags), num_labels, channels or 0, is_external
        ).items()
    )
    expected_df = create_small_dataframe(
        spark,
        expected_rows,
        "checkpoint_id bigint, tensor_name string, shape array<int>",
    )
    error_message = expr(
        """CASE WHEN dims IS NULL THEN 'The model lacks the tensor ' || tensor_name
        WHEN size(dims) <> size(shape) OR array_contains(zip_with(dims, shape, (a, b) -> a <> b), true)
            THEN 'The tensor ' || tensor_name || ' has the shape ' || string(dims) || ', not ' || string(shape)
        WHEN NOT size(array_compact(tensor_values)) <=> aggregate(dims, 1L, (n, size) -> n * size)
            THEN 'The values of the tensor ' || tensor_name || ' do not fill the shape ' || string(dims) END"""
    )
    first_error = (
        tensors_df.join(expected_df, ["checkpoint_id", "tensor_name"], "full")
        .agg(F.min(error_message))
        .first()[0]
    )
    if first_error or not model_configs:
        raise ValueError(f"{first_error or 'The bundle is empty'}.")
    return tensors_df


def load_bundle(
    spark: SparkSession, path: str, external: ExternalEncoder | None = None
) -> list[RiskModel]:
    """Load all checkpoints from the bundle at ``path``, ordered by ID."""
    return _from_bundle_rows(spark.read.schema(_BUNDLE_SCHEMA).parquet(path), external)


def load_model(
    spark: SparkSession,
    path: str,
    checkpoint_id: int | None = None,
    external: ExternalEncoder | None = None,
) -> RiskModel:
    """Load the given checkpoint, or the best one by default, from the bundle at ``path``."""
    bundle_df = spark.read.schema(_BUNDLE_SCHEMA).parquet(path)
    checkpoint = _select_checkpoint(
        bundle_df.select("checkpoint_id", "val_pr_auc"), checkpoint_id
    )
    return _from_bundle_rows(
        bundle_df.where(col("checkpoint_id") == checkpoint["checkpoint_id"]), external
    )[0]


def _select_checkpoint(checkpoints: DataFrame, checkpoint_id: int | None) -> Row:
    if checkpoint_id is not None:
        checkpoints = checkpoints.where(col("checkpoint_id") == checkpoint_id)
    checkpoint = sort_checkpoints_by_score(checkpoints).first()
    if checkpoint is None:
        raise LookupError(
            "There is no checkpoint"
            + ("." if checkpoint_id is None else f" {checkpoint_id}.")
        )
    return checkpoint


def _to_bundle_rows(model: RiskModel) -> Iterator[dict]:
    metadata = {
        **{name: getattr(model, name) for name in _PASSTHROUGH_COLUMNS},
        "external": model.external is not None,
        "measures": model.spec.measures,
        "flags": model.spec.flags,
        "labels": model.labels,
        "hparams": json.dumps(dict(model.hparams)),
        "history": json.dumps(list(model.history)),
    }
    for name, values in model.tensors.items():
        yield {
            **metadata,
            "tensor_name": name,
            "dims": values.shape,
            "tensor_values": values.astype("f4").ravel(),
        }
    if model.external and isinstance(model.external.backbone, OnnxBackbone):
        yield {
            **metadata,
            "onnx": model.external.backbone.graph,
            "dims": [model.external.channels],
        }


def _from_bundle_rows(
    bundle_df: DataFrame, external: ExternalEncoder | None
) -> list[RiskModel]:
    arrow_table = bundle_df.toArrow()
    tensors = _group_tensors_by_checkpoint(arrow_table)
    metadata = {}
    encoders = {}
    for row in arrow_table.drop_columns("tensor_values").to_pylist():
        metadata[row["checkpoint_id"]] = row
        if row["onnx"]:
            encoders[row["checkpoint_id"]] = OnnxBackbone(row["onnx"]).encoder(
                *row["dims"]
            )
    return [
        RiskModel(
            tensors[checkpoint_id],
            spec=FeatureSpec(tuple(row["measures"]), tuple(row["flags"])),
            labels=tuple(row["labels"]),
            external=external or encoders.get(checkpoint_id),
            hparams=json.loads(row["hparams"]),
            history=json.loads(row["history"]),
            **{name: row[name] for name in _PASSTHROUGH_COLUMNS},
        )
        for checkpoint_id, row in sorted(metadata.items())
    ]


def _group_tensors_by_checkpoint(
    arrow_table: pa.Table,
) -> dict[int, dict[str, np.ndarray]]:
    """Convert collected tensor rows to NumPy arrays, keyed by checkpoint ID and tensor name."""
    tensors_by_checkpoint = defaultdict(dict)
    rows = arrow_table.select(["checkpoint_id", "tensor_name", "dims"]).to_pylist()
    for row, values in zip(rows, arrow_table["tensor_values"]):
        if name := row["tensor_name"]:
            if len(values) != np.prod(row["dims"]):
                raise ValueError(
                    f"The values of the tensor {name} do not fill the shape {row['dims']}."
                )
            tensors_by_checkpoint[row["checkpoint_id"]][
                name
            ] = values.values.to_numpy().reshape(row["dims"])
    return tensors_by_checkpoint
