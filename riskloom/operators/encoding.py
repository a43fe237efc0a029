"""Batched image encoding, run once per file in the task that scans it.

Any job that accepts image files for scoring or training also accepts a *backbone cache*, the table produced by
``extract_pooled_features``. Cached images are not decoded or encoded again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.arrow import Columns, append_columns, pack
from riskloom.design import Design
from riskloom.kernels.encoders import Encoder
from riskloom.model import RiskModel
from riskloom.operators.pictures import augmentation_plan, map_images
from riskloom.operators.quality import QualityLimits
from riskloom.runtime import repartition_if_small
from riskloom.spec import SEED

_POOLED_SCHEMA = (
    "pooled array<float>, pooled_mean double, pooled_max double, pooled_norm double"
)
_EMBEDDING_SCHEMA = "embedding array<float>, embedding_norm double"


def select_image_source_columns(files_df: DataFrame) -> DataFrame:
    """Select the columns needed for encoding from image files or a backbone cache."""
    if _is_backbone_cache(files_df):
        return files_df.select("file_name", "file_format", "encoder_id", "pooled")
    return repartition_if_small(files_df.select("file_name", "file_bytes"))


def extract_pooled_features(files_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace each file's bytes with its ``pooled`` feature vector, the vector's summary statistics and ``encoder_id``."""
    encoder_bc = files_df.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(images: list[np.ndarray]) -> Iterator[dict]:
        for pooled in encoder_bc.value.pooled(encoder_bc.value.codes(images)).astype(
            np.float64
        ):
            yield {
                "pooled": pooled.astype(np.float32),
                "pooled_mean": pooled.mean(),
                "pooled_max": pooled.max(),
                "pooled_norm": np.linalg.norm(pooled),
            }

    pooled = map_images(
        files_df,
        lambda pixels, _: encoder_bc.value.prepare(pixels),
        _POOLED_SCHEMA,
        finish=encode_batch,
    )
    return pooled.withColumn("encoder_id", lit(encoder.fingerprint()).cast("bigint"))


def embed_images(files_df: DataFrame, model: RiskModel) -> DataFrame:
    """Replace each file's bytes with its image ``embedding`` array and the embedding's L2 norm."""
    model_bc = files_df.sparkSession.sparkContext.broadcast(model)

    def encode_batch(images: list[np.ndarray]) -> Iterator[dict]:
        for embedding in model_bc.value.embeddings(images):
            yield {
                "embedding": embedding.astype(np.float32),
                "embedding_norm": np.linalg.norm(embedding),
            }

    return map_images(
        files_df,
        lambda pixels, _: model_bc.value.encoder.prepare(pixels),
        _EMBEDDING_SCHEMA,
        finish=encode_batch,
    )


def encode_embeddings(
    files_df: DataFrame,
    model: RiskModel,
    content_col: str = "file_bytes",
    screen: QualityLimits | None = None,
) -> DataFrame:
    """Add ``picture``, the packed image embedding, which is the only image input needed for scoring.

    Raw files, unlike a cache, also get ``pooled_norm``, the L2 norm of the pooled vector, used to monitor upload drift.
    Images that fail the ``screen`` quality check are not encoded and get nulls.
    """
    model_bc = files_df.sparkSession.sparkContext.broadcast(model)
    if _is_backbone_cache(files_df) and not screen:
        return _encode_from_cache(
            files_df,
            model.encoder,
            lambda pooled: model_bc.value.network.image_embedding(pooled),
        )
    _require_image_files(files_df)

    def encode_batch(images: list[np.ndarray]) -> Iterator[dict]:
        pooled = model_bc.value.encoder.pooled(
            model_bc.value.encoder.codes(images)
        ).astype(np.float64)
        for embedding, norm in zip(
            model_bc.value.network.image_embedding(pooled),
            np.linalg.norm(pooled, axis=1),
        ):
            yield {"picture": pack(embedding), "pooled_norm": norm}

    def preprocess(pixels: np.ndarray, _: dict) -> np.ndarray | None:
        return (
            None
            if screen and not screen.admit(pixels)
            else model_bc.value.encoder.prepare(pixels)
        )

    return map_images(
        files_df,
        preprocess,
        "picture binary, pooled_norm double",
        content_col,
        encode_batch,
    )


def encode_saliency_codes(
    files_df: DataFrame, model: RiskModel, content_col: str = "file_bytes"
) -> DataFrame:
    """Add ``picture``, the packed encoder output used to compute a saliency map."""
    encoder_bc = files_df.sparkSession.sparkContext.broadcast(model.encoder)
    return encode_images(
        files_df,
        lambda pixels, _: encoder_bc.value.prepare(pixels),
        lambda images: encoder_bc.value.codes(images),
        content_col,
    )


def encode_training_views(
    files_df: DataFrame, design: Design, epoch: int | None = None, seed: int = SEED
) -> DataFrame:
    """Add ``picture``, the packed training view for a model of ``design``, augmented if an ``epoch`` is given."""
    if _is_backbone_cache(files_df) and epoch is None and not design.tune_encoder:
        return _encode_from_cache(files_df, design.encoder, np.asarray)
    design_bc = files_df.sparkSession.sparkContext.broadcast(design)
    return encode_images(
        (
            files_df
            if epoch is None
            else files_df.withColumn("_plan", augmentation_plan(epoch, seed))
        ),
        lambda pixels, row: design_bc.value.encoder.prepare(pixels, row.get("_plan")),
        lambda images: design_bc.value.views(design_bc.value.encoder.codes(images)),
    ).drop("_plan")


def encode_images(
    files_df: DataFrame,
    preprocess: Callable[[np.ndarray, dict], object],
    encode: Callable[[list], Iterable[np.ndarray]],
    content_col: str = "file_bytes",
) -> DataFrame:
    """Replace each file's bytes with ``picture``, its packed vector from running ``encode`` on a preprocessed batch."""
    _require_image_files(files_df)

    def encode_batch(images: list) -> Iterator[dict]:
        return ({"picture": pack(vector)} for vector in encode(images))

    return map_images(files_df, preprocess, "picture binary", content_col, encode_batch)


def _is_backbone_cache(files_df: DataFrame) -> bool:
    return "encoder_id" in files_df.columns


def _require_image_files(files_df: DataFrame) -> None:
    if _is_backbone_cache(files_df):
        raise ValueError(
            "This job needs the picture files themselves, not a backbone cache of them."
        )


def _encode_from_cache(
    cache_df: DataFrame, encoder: Encoder, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    encoder_id = encoder.fingerprint()
    channels = encoder.channels

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        if set(batch["encoder_id"].to_pylist()) != {encoder_id}:
            raise ValueError("The backbone cache was made by another encoder.")
        vectors = map(
            pack, transform(batch["pooled"].flatten().to_numpy().reshape(-1, channels))
        )
        return {
            "picture": [
                next(vectors) if is_valid else None
                for is_valid in batch["pooled"].is_valid().to_pylist()
            ]
        }

    return append_columns(
        cache_df, encode_batch, "picture binary", ["encoder_id", "pooled"]
    )
