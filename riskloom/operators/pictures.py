"""Transformations on DataFrames of image files.

Each runs in a single pass: the JVM decodes the files that a task scanned, and NumPy computes only the requested
outputs. File bytes and pixels are never shuffled; downstream joins use only names, sizes or short vectors.

Every result keeps the other input columns and adds ``file_format``, ``height`` and ``width``. An unreadable
file keeps its row, with the format "unreadable" and nulls. Pixels are stored as row-major bytes with three
channels; tensors as float32 bytes of shape 3 x 224 x 224. A tensor takes 600 kB regardless of image size,
so use ``compact`` when persisting tensors; ``expand_tensors`` restores them losslessly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, min_by, struct, when
from pyspark.sql.types import StructType

from riskloom.arrow import Columns, append_columns, pack, unpack_vectors
from riskloom.functions.columns import alias_columns
from riskloom.functions.decoding import UNREADABLE, decode_picture
from riskloom.functions.draws import KeyedRandom
from riskloom.functions.pictures import parse_patient_id, extension_priority
from riskloom.kernels import pixels as px
from riskloom.kernels.compact import compact_tensor, full_tensor
from riskloom.kernels.memory import reuse_freed_memory
from riskloom.operators.skew import lookup_join, filter_by_keys
from riskloom.runtime import materialize
from riskloom.spec import SEED

DescribeFn = Callable[[np.ndarray, dict], object]
FinalizeFn = Callable[[list], Iterable[Mapping[str, object]]]
TransformFn = Callable[[np.ndarray], np.ndarray]

CHANNEL_MEANS_SCHEMA = "red_mean double, green_mean double, blue_mean double"

_IMAGES_PER_BATCH = 32
_PIXEL_BYTES_PER_BATCH = 256 << 20
_TENSOR_STATS_SCHEMA = "tensor_mean double, tensor_std double, cell_rms array<double>"
_RESTORED_STATS_SCHEMA = f"{CHANNEL_MEANS_SCHEMA}, max_value double"


def is_readable() -> Column:
    """Return whether the file decoded to a complete image. Use on the output of ``map_images``."""
    return col("file_format") != UNREADABLE


def map_images(
    files: DataFrame,
    describe_fn: DescribeFn | None = None,
    schema: str = "",
    content_col: str = "file_bytes",
    finish: FinalizeFn = iter,
) -> DataFrame:
    """Replace ``content_col`` with the ``schema`` columns, computed by ``describe_fn`` from the pixels and the row.

    If given, ``finish`` converts a batch of ``describe_fn`` results to column values in a single call.
    Images for which ``describe_fn`` returns None get nulls. Without ``describe_fn``, only the format and
    dimensions are added, and no Python UDF runs.
    """
    passthrough_cols = [name for name in files.columns if name != content_col]
    decoded_df = files.select(
        *passthrough_cols,
        decode_picture(files.sparkSession, content_col).alias("_decoded"),
    )
    metadata_cols = ["_decoded.file_format", "_decoded.height", "_decoded.width"]
    if describe_fn is None:
        return decoded_df.select(*passthrough_cols, *metadata_cols)
    output_cols = StructType.fromDDL(schema).names

    def process_batch(batch: pa.RecordBatch) -> Columns:
        reuse_freed_memory()
        rows = batch.drop_columns("_pixels").to_pylist()
        outputs = [
            (
                describe_fn(
                    np.frombuffer(pixels.as_buffer(), np.uint8).reshape(
                        row["height"], row["width"], 3
                    ),
                    row,
                )
                if pixels.is_valid
                else None
            )
            for row, pixels in zip(rows, batch["_pixels"])
        ]
        valid_outputs = [output for output in outputs if output is not None]
        finalized = iter(finish(valid_outputs) if valid_outputs else ())
        results = [{} if output is None else next(finalized) for output in outputs]
        return {name: [result.get(name) for result in results] for name in output_cols}

    images_df = decoded_df.select(
        *passthrough_cols, *metadata_cols, col("_decoded.pixels").alias("_pixels")
    )
    return append_columns(
        images_df,
        process_batch,
        schema,
        ["_pixels"],
        _IMAGES_PER_BATCH,
        _PIXEL_BYTES_PER_BATCH,
    )


def channel_means(channels: np.ndarray) -> dict[str, float]:
    """Compute the ``CHANNEL_MEANS_SCHEMA`` fields from a channel-first array."""
    return {
        name: channel.mean()
        for name, channel in zip(("red_mean", "green_mean", "blue_mean"), channels)
    }


def decode_pictures(files: DataFrame) -> DataFrame:
    """Add the RGB ``pixels``, their channel means and the mean intensity of the top-left quadrant."""

    def describe(pixels: np.ndarray, _: dict) -> dict:
        top_left = pixels[: (pixels.shape[0] + 1) // 2, : (pixels.shape[1] + 1) // 2]
        return {
            **channel_means(pixels.transpose(2, 0, 1)),
            "top_left_mean": top_left.mean(),
            "pixels": pixels.tobytes(),
        }

    return map_images(
        files, describe, f"{CHANNEL_MEANS_SCHEMA}, top_left_mean double, pixels binary"
    )


def enhance_pictures(files: DataFrame, sigma: float = 10.0) -> DataFrame:
    """Add illumination-corrected ``pixels``, masked to grey outside the retina, and their statistics."""

    def describe(pixels: np.ndarray, _: dict) -> dict:
        enhanced = px.enhance(pixels, sigma)
        return {
            "n_inside": np.count_nonzero(px.retina_mask(*enhanced.shape[:2])),
            **channel_means(enhanced.transpose(2, 0, 1)),
            "level_std": enhanced.std(),
            "pixels": enhanced.tobytes(),
        }

    return map_images(
        files,
        describe,
        f"n_inside bigint, {CHANNEL_MEANS_SCHEMA}, level_std double, pixels binary",
    )


def preprocess_pictures(
    files: DataFrame,
    enhance: bool = False,
    transform: TransformFn | None = None,
    compact: bool = False,
) -> DataFrame:
    """Add the model input as ``tensor`` (600 kB) or ``compact_tensor``, along with its statistics.

    Optional contrast enhancement is applied to the pixels first, followed by the optional ``transform``.
    """

    def describe(pixels: np.ndarray, _: dict) -> dict:
        return _describe_tensor(
            _preprocess_pixels(pixels, enhance, transform), compact=compact
        )

    return map_images(
        files,
        describe,
        f"{_TENSOR_STATS_SCHEMA}, {_tensor_column_name('tensor', compact)} binary",
    )


def augmentation_plan(epoch: Column | int = 0, seed: int = SEED) -> Column:
    """Build a struct of random augmentation parameters determined only by the seed, epoch and ``file_name``."""
    rng = KeyedRandom(seed, lit(epoch).cast("int"), "file_name")
    ranges = {
        "rotation_deg": (-15, 15),
        "brightness": (0.7, 1.3),
        "contrast": (0.7, 1.3),
        "saturation": (0.8, 1.2),
        "hue_shift": (-0.05, 0.05),
        "shift_x": (-0.05, 0.05),
        "shift_y": (-0.05, 0.05),
        "zoom": (0.95, 1.05),
    }
    params = {
        **{
            name: rng.index(name, px.CROP_MARGIN + 1).cast("int")
            for name in ("crop_top", "crop_left")
        },
        "flip_horizontal": rng.happens("flip_horizontal", 0.5),
        "flip_vertical": rng.happens("flip_vertical", 0.2),
        **{name: rng.uniform(name, low, high) for name, (low, high) in ranges.items()},
        "erase_share": when(
            rng.happens("erase", 0.1), rng.uniform("erase_share", 0.02, 0.08)
        ).otherwise(0.0),
        "erase_aspect": rng.log_uniform("erase_aspect", 0.3, 3.3),
        **{name: rng.uniform(name) for name in ("erase_x", "erase_y")},
    }
    return struct(*alias_columns(params))


def augment_pictures(
    files: DataFrame,
    copies: int = 1,
    seed: int = SEED,
    enhance: bool = False,
    transform: TransformFn | None = None,
    compact: bool = False,
) -> DataFrame:
    """Like ``preprocess_pictures``, but emit ``copies`` augmented rows per file, each with its ``epoch_no`` and ``plan``."""

    def describe(pixels: np.ndarray, row: dict) -> dict:
        return _describe_tensor(
            _preprocess_pixels(pixels, enhance, transform), row["plan"], compact
        )

    epochs_df = files.withColumn("epoch_no", explode(lit(list(range(copies)))))
    planned_df = epochs_df.withColumn("plan", augmentation_plan(col("epoch_no"), seed))
    return map_images(
        planned_df,
        describe,
        f"{_TENSOR_STATS_SCHEMA}, {_tensor_column_name('tensor', compact)} binary",
    )


def expand_tensors(df: DataFrame, tensor_col: str = "tensor") -> DataFrame:
    """Replace the compact form of ``tensor_col`` with the full tensor. Filter rows before calling this."""
    compact_col = _tensor_column_name(tensor_col, compact=True)

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {
            tensor_col: [
                value and pack(full_tensor(value))
                for value in batch[compact_col].to_pylist()
            ]
        }

    return append_columns(
        df, process_batch, f"{tensor_col} binary", [compact_col], _IMAGES_PER_BATCH
    )


def denormalize_tensors(tensors_df: DataFrame) -> DataFrame:
    """Replace ``tensor`` with the denormalized image ``restored``, in the same binary layout, and its statistics."""
    schema = f"{_RESTORED_STATS_SCHEMA}, restored binary"
    output_cols = StructType.fromDDL(schema).names

    def process_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            _denormalize_tensor(tensor.reshape(3, px.CROP_SIZE, px.CROP_SIZE))
            for tensor in unpack_vectors(batch["tensor"])
        ]
        return {name: [row[name] for row in rows] for name in output_cols}

    return append_columns(
        tensors_df.dropna(subset="tensor"),
        process_batch,
        schema,
        ["tensor"],
        _IMAGES_PER_BATCH,
    )


def model_views(files: DataFrame, compact: bool = False) -> DataFrame:
    """Render each model input as an image, combining ``preprocess_pictures`` and ``denormalize_tensors`` in one pass."""

    def describe(pixels: np.ndarray, _: dict) -> dict:
        return _denormalize_tensor(
            px.to_model_tensor(pixels), pixels if compact else None
        )

    return map_images(
        files,
        describe,
        f"{_RESTORED_STATS_SCHEMA}, {_tensor_column_name('restored', compact)} binary",
    )


def filter_patient_files(files: DataFrame, records_df: DataFrame) -> DataFrame:
    """Keep the preferred image of each patient in ``records_df``, filtering by file name before any decoding."""
    patients_df = records_df.select("patient_id").distinct()
    selected_df = select_patient_images(files.select("file_name")).join(
        patients_df, "patient_id", "left_semi"
    )
    return filter_by_keys(
        files, col("file_name"), materialize(selected_df.select("image_file"))
    )


def select_patient_images(images_df: DataFrame) -> DataFrame:
    """Deduplicate to one image per ``patient_id``, preferring <id>.jpg, then <id>.jpeg, then <id>.png.

    ``file_name`` is renamed to ``image_file``, and ``n_candidates`` counts the patient's files.
    """
    other_cols = [name for name in images_df.columns if name != "file_name"]
    preferred_image = min_by(
        struct(col("file_name").alias("image_file"), *other_cols), extension_priority()
    )
    return (
        images_df.where(parse_patient_id().isNotNull())
        .groupBy(parse_patient_id().alias("patient_id"))
        .agg(
            count("*").cast("int").alias("n_candidates"),
            preferred_image.alias("_chosen"),
        )
        .select("patient_id", "n_candidates", "_chosen.*")
    )


def attach_images(records_df: DataFrame, images_df: DataFrame) -> DataFrame:
    """Left-join each record to its patient's row from ``select_patient_images``."""
    joined_df = lookup_join(
        records_df,
        select_patient_images(images_df),
        ["patient_id"],
        "left",
        may_broadcast=False,
    )
    return joined_df.fillna(0, ["n_candidates"])


def image_status() -> Column:
    """Classify a record's image as "ok", "unreadable" or "missing". Use on the output of ``attach_images``."""
    return (
        when(col("image_file").isNull(), "missing")
        .when(is_readable(), "ok")
        .otherwise(UNREADABLE)
    )


def _preprocess_pixels(
    pixels: np.ndarray, enhance: bool, transform: TransformFn | None
) -> np.ndarray:
    pixels = px.enhance(pixels) if enhance else pixels
    return transform(pixels) if transform else pixels


def _tensor_column_name(name: str, compact: bool) -> str:
    return f"compact_{name}" if compact else name


def _describe_tensor(
    pixels: np.ndarray, plan: Mapping[str, float] | None = None, compact: bool = False
) -> dict:
    """Return the tensor with its mean, standard deviation and per-channel RMS over a 4 x 4 grid of cells."""
    tensor = px.to_model_tensor(pixels, plan)
    cells = tensor.astype(np.float64, copy=False).reshape(
        3, 4, px.CROP_SIZE // 4, 4, px.CROP_SIZE // 4
    )
    mean = cells.mean()
    mean_squares = (
        np.einsum("crywx,crywx->crw", cells, cells).ravel() / (px.CROP_SIZE // 4) ** 2
    )
    return {
        "tensor_mean": mean,
        "tensor_std": max(mean_squares.mean() - mean**2, 0.0) ** 0.5,
        "cell_rms": np.sqrt(mean_squares),
        _tensor_column_name("tensor", compact): (
            compact_tensor(tensor, pixels, plan) if compact else pack(tensor)
        ),
    }


def _denormalize_tensor(tensor: np.ndarray, pixels: np.ndarray | None = None) -> dict:
    """Return the denormalized image and its statistics, in compact form if the source ``pixels`` are given."""
    image = px.denormalise(tensor)
    compact = pixels is not None
    encoded = compact_tensor(image, pixels, restored=True) if compact else pack(image)
    return {
        **channel_means(image),
        "max_value": image.max(),
        _tensor_column_name("restored", compact): encoded,
    }
