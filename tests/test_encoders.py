"""Tests for the memory usage of image preprocessing for external encoders."""

import tracemalloc

import numpy as np

from riskloom.kernels import pixels as px
from riskloom.kernels.encoders import ExternalEncoder


def test_prepare_avoids_second_full_size_float64_copy():
    pixels = np.random.default_rng(0).integers(0, 256, (20, 24, 3), np.uint8)
    expected = (px.centre_crop(pixels) - px.CHANNEL_MEAN) * (1 / px.CHANNEL_STD)
    tracemalloc.start()
    try:
        actual = ExternalEncoder(np.asarray, 3).prepare(pixels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(actual, expected.astype(np.float32))
        and peak_bytes < 1.75 * expected.nbytes
    )
