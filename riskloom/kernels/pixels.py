"""NumPy kernels that process a single image.

*Pixels* are a (height, width, 3) array with values from 0 to 255. A *crop* is a (3, 224, 224) array with values
from 0 to 1, and a *tensor* is a crop normalised per channel, which is the model's input format.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import numpy as np

CROP_SIZE = 224
CROP_MARGIN = 32
_STRIP_ROWS = 64

# The ImageNet channel means and standard deviations, and the ITU-R BT.601 luma weights.
CHANNEL_MEAN = np.array([0.485, 0.456, 0.406]).reshape(3, 1, 1)
CHANNEL_STD = np.array([0.229, 0.224, 0.225]).reshape(3, 1, 1)
_LUMA_THOUSANDTHS = np.array([299.0, 587.0, 114.0])
_LUMA = (_LUMA_THOUSANDTHS / 1000).astype(np.float32)

# Difference hash settings: the number of grid rows, and the largest grey-level difference between cells to ignore.
_HASH_ROWS = 16
_HASH_MARGIN = 2


@lru_cache(maxsize=16)
def resize_weights(length: int, new_length: int) -> np.ndarray:
    """Return the bilinear resize matrix for one axis, with antialiasing when downsampling."""
    scale = length / new_length
    distance = np.arange(length) + 0.5 - (np.arange(new_length)[:, None] + 0.5) * scale
    weights = np.maximum(0, 1 - abs(distance) / max(1, scale))
    return weights / weights.sum(axis=1, keepdims=True)


def crop_weights(length: int, start: int = CROP_MARGIN // 2) -> np.ndarray:
    """Return the matrix that resizes an axis to 256 pixels and crops 224 of them from offset ``start``."""
    return resize_weights(length, CROP_SIZE + CROP_MARGIN)[start : start + CROP_SIZE]


def apply_resize_weights(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute ``weights @ values`` strip by strip, skipping the all-zero blocks of the sparse resize matrix."""
    if len(values) <= _STRIP_ROWS:
        return weights @ values
    resized = np.zeros((len(weights), values.shape[1]), weights.dtype)
    for start in range(0, len(values), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        nonzero_rows = np.flatnonzero(weights[:, strip].any(axis=1))
        resized[nonzero_rows] += weights[nonzero_rows, strip] @ values[strip]
    return resized


def resample(
    pixels: np.ndarray, row_weights: np.ndarray, col_weights: np.ndarray
) -> np.ndarray:
    """Apply one resize matrix per axis and return channel-first values from 0 to 1."""
    rows = apply_resize_weights(
        row_weights / 255, pixels.reshape(len(pixels), -1)
    ).reshape(len(row_weights), -1, 3)
    return np.ascontiguousarray(rows.transpose(2, 0, 1)) @ col_weights.T


def centre_crop(pixels: np.ndarray) -> np.ndarray:
    """Resize the image to 256x256, ignoring its aspect ratio, and return the central 224x224 crop."""
    return resample(
        pixels, crop_weights(pixels.shape[0]), crop_weights(pixels.shape[1])
    )


def normalise(crop: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    tensor = np.subtract(crop, CHANNEL_MEAN.astype(crop.dtype), out=out)
    tensor *= (1 / CHANNEL_STD).astype(crop.dtype)
    return tensor


def denormalise(tensor: np.ndarray) -> np.ndarray:
    return (tensor * CHANNEL_STD + CHANNEL_MEAN).clip(0, 1)


def compute_quality_metrics(pixels: np.ndarray) -> tuple[float, float, float]:
    """Return the mean, standard deviation and RMS Laplacian of the greyscale centre crop."""
    grey = (
        apply_resize_weights(
            crop_weights(len(pixels)), pixels @ _LUMA_THOUSANDTHS / 1000
        )
        @ crop_weights(pixels.shape[1]).T
    )
    laplacian = (
        grey[:-2, 1:-1]
        + grey[2:, 1:-1]
        + grey[1:-1, :-2]
        + grey[1:-1, 2:]
        - 4 * grey[1:-1, 1:-1]
    )
    # Round off floating-point noise so that a solid-colour image has exactly zero contrast and sharpness.
    return tuple(
        round(float(value), 10)
        for value in (grey.mean(), grey.std(), np.sqrt(np.square(laplacian).mean()))
    )


def difference_hash(pixels: np.ndarray) -> np.ndarray:
    """Return the row-major dHash bits: whether each cell of a 16x17 grid is brighter than its right neighbour by a margin.

    Pixels are weighted by their area within a cell. All terms are integers that float64 represents exactly.
    """
    height, width, _ = pixels.shape
    cell_sums = (
        _area_weights(height, _HASH_ROWS)
        @ (pixels @ _LUMA_THOUSANDTHS)
        @ _area_weights(width, _HASH_ROWS + 1).T
    )
    return (-np.diff(cell_sums) > 1000 * _HASH_MARGIN * height * width).ravel()


def _area_weights(length: int, n_cells: int) -> np.ndarray:
    """Return the overlap of each pixel with each equal-sized cell of an axis, in units of ``1 / n_cells`` pixels."""
    edge_offsets = (
        np.arange(n_cells + 1.0)[:, None] * length - np.arange(length) * n_cells
    )
    return np.diff(edge_offsets.clip(0, n_cells), axis=0)


def retina_mask(height: int, width: int) -> np.ndarray:
    """Return a centred circular mask for the retina, with a radius of 0.45 times the shorter side."""
    rows, columns = np.ogrid[:height, :width]
    return (rows - height // 2) ** 2 + (columns - width // 2) ** 2 <= (
        45 * min(height, width) // 100
    ) ** 2


def enhance(pixels: np.ndarray, sigma: float = 10.0) -> np.ndarray:
    """Subtract a Gaussian blur, amplify the difference by 4, and set everything outside the retina to grey."""
    blurred = _blur_rows(_blur_rows(pixels, sigma).swapaxes(0, 1), sigma).swapaxes(0, 1)
    enhanced = (4 * (pixels - np.rint(blurred)) + 128).clip(0, 255).astype(np.uint8)
    enhanced[~retina_mask(*pixels.shape[:2])] = 128
    return enhanced


@lru_cache(maxsize=4)
def _gaussian_blur_matrix(sigma: float, rows: int = 128) -> np.ndarray:
    """Return the matrix that blurs a strip of rows, with the kernel truncated at three standard deviations."""
    radius = round(3 * sigma)
    distance = np.arange(rows + 2 * radius) - radius - np.arange(rows)[:, None]
    weights = np.exp(-0.5 * (distance / sigma) ** 2) * (abs(distance) <= radius)
    return weights / weights.sum(axis=1, keepdims=True)


def _blur_rows(values: np.ndarray, sigma: float) -> np.ndarray:
    """Blur along the first axis, using reflect padding that does not repeat the edge pixel."""
    weights = _gaussian_blur_matrix(sigma)
    period = max(1, 2 * len(values) - 2)
    strip_rows = len(weights)
    padding = weights.shape[1] - len(weights)
    indices = (np.arange(len(values) + padding) - padding // 2) % period
    padded = values[np.minimum(indices, period - indices)].reshape(len(indices), -1)
    strips = (
        padded[start : start + strip_rows + padding]
        for start in range(0, len(values), strip_rows)
    )
    return np.vstack(
        [weights[: len(strip) - padding, : len(strip)] @ strip for strip in strips]
    ).reshape(values.shape)


def augment(pixels: np.ndarray, plan: Mapping[str, float]) -> np.ndarray:
    """Return the training tensor for one row of sampled parameters (see ``operators.pictures.augmentation_plan``)."""
    row_weights = crop_weights(pixels.shape[0], plan["crop_top"])[
        :: -1 if plan["flip_vertical"] else 1
    ]
    col_weights = crop_weights(pixels.shape[1], plan["crop_left"])[
        :: -1 if plan["flip_horizontal"] else 1
    ]
    crop = _warp(
        resample(
            pixels, row_weights.astype(np.float32), col_weights.astype(np.float32)
        ),
        plan["rotation_deg"],
    )
    crop = _blend(0, crop, plan["brightness"])
    crop = _blend(_LUMA @ crop.mean(axis=(1, 2)), crop, plan["contrast"])
    crop = _blend(np.tensordot(_LUMA, crop, 1), crop, plan["saturation"])
    crop = _shift_hue(crop, plan["hue_shift"])
    tensor = normalise(_warp(crop, 0, plan["zoom"], plan["shift_x"], plan["shift_y"]))

    area = plan["erase_share"] * CROP_SIZE**2
    aspect = plan["erase_aspect"]
    height = round((area * aspect) ** 0.5)
    width = round((area / aspect) ** 0.5)
    top = int(plan["erase_y"] * (CROP_SIZE - height + 1))
    left = int(plan["erase_x"] * (CROP_SIZE - width + 1))
    tensor[:, top : top + height, left : left + width] = 0
    return tensor


def to_model_tensor(
    pixels: np.ndarray, plan: Mapping[str, float] | None = None
) -> np.ndarray:
    """Return the normalised centre crop, or the augmented tensor if a ``plan`` is given."""
    return normalise(centre_crop(pixels)) if plan is None else augment(pixels, plan)


def _warp(
    crop: np.ndarray,
    degrees: float,
    zoom: float = 1,
    shift_x: float = 0,
    shift_y: float = 0,
) -> np.ndarray:
    """Rotate anticlockwise, zoom and translate about the centre, with nearest-neighbour sampling and black fill."""
    coords = np.arange(CROP_SIZE, dtype=np.float32) - (CROP_SIZE - 1) / 2
    x = (coords - shift_x * CROP_SIZE) / zoom
    y = (coords[:, None] - shift_y * CROP_SIZE) / zoom
    cos = float(np.cos(np.radians(degrees)))
    sin = float(np.sin(np.radians(degrees)))
    rows, columns = (
        _clamp(source + (CROP_SIZE / 2 + 1), CROP_SIZE + 1).astype(np.int32)
        for source in (sin * x + cos * y, cos * x - sin * y)
    )
    padded = np.zeros((3, CROP_SIZE + 2, CROP_SIZE + 2), crop.dtype)
    padded[:, 1:-1, 1:-1] = crop
    return padded.reshape(3, -1).take(
        rows * (CROP_SIZE + 2) + columns, axis=1, mode="wrap"
    )


def _blend(base: np.ndarray | float, crop: np.ndarray, factor: float) -> np.ndarray:
    """Scale the difference between ``crop`` and ``base`` by ``factor``, modifying ``crop`` in place."""
    crop *= factor
    crop += (1 - factor) * base
    return _clamp(crop, 1)


def _clamp(values: np.ndarray, max_value: float) -> np.ndarray:
    return values.clip(0, max_value, out=values)


def _shift_hue(crop: np.ndarray, shift: float) -> np.ndarray:
    """Rotate the HSV hue of every pixel by ``shift``, a fraction of the full circle. Overwrites ``crop``."""
    red, green, blue = crop
    max_rgb = np.maximum(np.maximum(red, green), blue)
    chroma = max_rgb - np.minimum(np.minimum(red, green), blue)
    hue_numerator = np.where(
        green == max_rgb, blue - red + 2 * chroma, red - green + 4 * chroma
    )
    hue = (
        np.where(red == max_rgb, green - blue, hue_numerator)
        / np.maximum(6 * chroma, 1e-12)
        + shift
    )
    for channel, channel_hue in zip(crop, np.arange(3, dtype=crop.dtype) / 3):
        distance = np.subtract(hue, channel_hue, out=hue_numerator)
        distance -= np.rint(distance, out=channel)
        np.abs(distance, out=distance)
        distance *= 6
        distance -= 1
        np.subtract(
            max_rgb, np.multiply(chroma, _clamp(distance, 1), out=distance), out=channel
        )
    return crop


def min_max_scale(values: np.ndarray) -> np.ndarray:
    """Scale ``values`` to the range 0 to 1. A constant array becomes all zeros."""
    return (values - values.min()) / (np.ptp(values) or 1)


def heat_map(saliency: np.ndarray) -> np.ndarray:
    """Bilinearly upsample a square, row-major saliency map to the crop size and min-max scale it."""
    weights = resize_weights(math.isqrt(saliency.size), CROP_SIZE)
    return min_max_scale(weights @ saliency.reshape(-1, weights.shape[1]) @ weights.T)


def overlay_heat_map(crop: np.ndarray, heat: np.ndarray) -> np.ndarray:
    """Apply a blue-to-red colour map to a heat map, blend it equally with a crop, and return the pixels."""
    blend = crop + (1.5 - abs(4 * heat - np.array([3, 2, 1]).reshape(3, 1, 1))).clip(
        0, 1
    )
    return (blend / blend.max() * 255).astype(np.uint8).transpose(1, 2, 0)
