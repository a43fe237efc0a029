"""Embedding, fusing and scoring with a broadcast model.

A *sample* is a row with ``features``, the model's feature vector, and ``picture``, a packed vector from
``operators.encoding`` that is null where there is no readable picture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from riskloom.arrow import Columns, append_columns, to_matrix, unpack_vectors
from riskloom.kernels.network import InferenceNetwork, sigmoid
from riskloom.model import SCALER_TENSORS, RiskModel
from riskloom.operators.encoding import (
    encode_embeddings,
    encode_images,
    select_image_source_columns,
)
from riskloom.operators.features import Scaler
from riskloom.operators.pictures import (
    attach_images,
    image_status,
    is_readable,
    filter_patient_files,
)
from riskloom.operators.quality import QualityLimits
from riskloom.runtime import repartition_if_small

# What a forward pass can add. The first two are those of the model's first label.
OUTPUT_TYPES = {
    "logit": "double",
    "y_prob": "double",
    "y_probs": "array<double>",
    "image_embedding": "array<float>",
    "tabular_embedding": "array<float>",
    "gates": "array<float>",
    "fused": "array<float>",
    "fused_norm": "double",
}


def feature_vector(model: RiskModel) -> Column:
    """A record's input to ``model``, made with the scaler that was saved with it."""
    return Scaler(
        model.spec, *(model.tensors[name].tolist() for name in SCALER_TENSORS)
    ).feature_vector()


def build_clinical_samples(
    records: DataFrame, model: RiskModel, keep: Sequence[Column | str] = ("record_no",)
) -> DataFrame:
    """The columns to ``keep`` and the ``features`` of each record."""
    return repartition_if_small(records).select(
        *keep, feature_vector(model).alias("features")
    )


def build_cohort_samples(
    records: DataFrame,
    files: DataFrame,
    model: RiskModel,
    keep: Sequence[str] = (),
    screen: QualityLimits | None = None,
) -> DataFrame:
    """One sample per record, with its ids, ``image_file``, ``image_status`` and the columns to ``keep``.

    A picture that fails the ``screen`` has the status "faulty" and counts as absent.
    """
    pictures = encode_embeddings(
        select_image_source_columns(filter_patient_files(files, records)),
        model,
        screen=screen,
    )
    rows = records.select(
        "record_no", "patient_id", *keep, feature_vector(model).alias("features")
    )
    return _join_images(rows, pictures)


def embed_tabular(samples: DataFrame, model: RiskModel) -> DataFrame:
    """Replace ``features`` by the tabular ``embedding`` and that vector's length."""
    shared = samples.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> Columns:
        embedding = shared.value.network.tabular_embedding(to_matrix(batch["features"]))
        return {
            "embedding": embedding,
            "embedding_norm": np.linalg.norm(embedding, axis=1),
        }

    return append_columns(
        samples, compute, "embedding array<float>, embedding_norm double", ["features"]
    )


def fuse_embeddings(
    pairs: DataFrame, model: RiskModel, outputs: Sequence[str] = ("gates", "fused")
) -> DataFrame:
    """Replace a stored ``image_embedding`` and ``tabular_embedding`` by the named ``OUTPUTS``."""
    shared = pairs.sparkSession.sparkContext.broadcast(model)
    inputs = ["image_embedding", "tabular_embedding"]

    def compute(batch: pa.RecordBatch) -> Columns:
        return _fuse(shared.value.network, *(to_matrix(batch[name]) for name in inputs))

    return append_columns(pairs, compute, _output_schema(outputs), inputs)


def score_samples(
    samples: DataFrame, model: RiskModel, outputs: Sequence[str] = ("logit", "y_prob")
) -> DataFrame:
    """Replace ``features`` and ``picture``, an image embedding, by the named ``OUTPUTS`` of one forward pass."""
    shared = samples.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> Columns:
        image = unpack_vectors(batch["picture"], shared.value.blank_embedding)
        return _forward(shared.value.network, image, to_matrix(batch["features"]))

    return append_columns(
        samples, compute, _output_schema(outputs), ["features", "picture"]
    )


def score_with_image_ablation(samples: DataFrame, model: RiskModel) -> DataFrame:
    """Like ``score_samples``, giving ``y_prob`` and beside it ``y_prob_blank``, had the picture been absent."""
    shared = samples.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> Columns:
        network = shared.value.network
        blank = shared.value.blank_embedding
        tabular = network.tabular_embedding(to_matrix(batch["features"]))
        images = {
            "y_prob": unpack_vectors(batch["picture"], blank),
            "y_prob_blank": blank,
        }
        return {
            name: _fuse(network, image, tabular)["y_prob"]
            for name, image in images.items()
        }

    return append_columns(
        samples, compute, "y_prob double, y_prob_blank double", ["features", "picture"]
    )


def score_with_models(
    records: DataFrame,
    files: DataFrame,
    models: Sequence[RiskModel],
    keep: Sequence[str],
) -> DataFrame:
    """The columns to ``keep`` and ``y_probs``, one per model, from a single pass over the files and one join."""
    shared = records.sparkSession.sparkContext.broadcast(list(models))
    vectors = [f"_features{place}" for place in range(len(models))]

    def prepare(pixels: np.ndarray, _: dict) -> list[np.ndarray]:
        return [model.encoder.prepare(pixels) for model in shared.value]

    def embeddings(prepared: list[list[np.ndarray]]) -> np.ndarray:
        return np.hstack(
            [model.embeddings(own) for model, own in zip(shared.value, zip(*prepared))]
        )

    def compute(batch: pa.RecordBatch) -> Columns:
        blank = np.array([model.blank_embedding for model in shared.value])
        images = np.hsplit(unpack_vectors(batch["picture"], blank), len(blank))
        probabilities = [
            _forward(model.network, image, to_matrix(batch[vector]))["y_prob"]
            for model, image, vector in zip(shared.value, images, vectors)
        ]
        return {"y_probs": np.column_stack(probabilities)}

    pictures = encode_images(
        select_image_source_columns(filter_patient_files(files, records)),
        prepare,
        embeddings,
    )
    features = (
        feature_vector(model).alias(name) for name, model in zip(vectors, models)
    )
    samples = _join_images(records, pictures).select(*keep, *features, "picture")
    return append_columns(
        samples, compute, "y_probs array<double>", [*vectors, "picture"]
    )


def _output_schema(outputs: Sequence[str]) -> str:
    return ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)


def _forward(
    network: InferenceNetwork, image: np.ndarray, features: np.ndarray
) -> dict[str, np.ndarray]:
    return _fuse(network, image, network.tabular_embedding(features))


def _fuse(
    network: InferenceNetwork, image: np.ndarray, tabular: np.ndarray
) -> dict[str, np.ndarray]:
    """All ``OUTPUTS`` for a batch of embeddings."""
    gates, signal = network.fuse(image, tabular)
    fused = gates * signal
    logits = network.logits(fused)
    return {
        "logit": logits[:, 0],
        "y_prob": sigmoid(logits[:, 0]),
        "y_probs": sigmoid(logits),
        "image_embedding": image,
        "tabular_embedding": tabular,
        "gates": gates,
        "fused": fused,
        "fused_norm": np.linalg.norm(fused, axis=1),
    }


def _join_images(records: DataFrame, pictures: DataFrame) -> DataFrame:
    joined = attach_images(
        records, pictures.select("file_name", "file_format", "picture")
    )
    status = when(is_readable() & col("picture").isNull(), "faulty").otherwise(
        image_status()
    )
    return joined.select(
        *records.columns, "image_file", status.alias("image_status"), "picture"
    )
