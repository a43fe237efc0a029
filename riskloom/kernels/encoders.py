"""Image encoders that serve as the network's backbone.

An encoder preprocesses each image individually (``prepare``), then encodes a batch of them (``codes``). A code is
the most compact array from which the feature map can be reconstructed, so joins never have to shuffle raw pixels.
Feature maps have shape (cells, channels).
"""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

from riskloom.kernels import pixels as px

# The built-in encoder uses a 7x7 grid of cells. Each cell holds 4x4 averages of 8x8 pixel blocks in 3 channels.
GRID, CELL, BLOCK = 7, 4, 8
CELL_DIM = 3 * CELL * CELL
CODE_DIM = GRID * GRID * CELL_DIM


@dataclass(frozen=True, eq=False, kw_only=True)
class Encoder(ABC):
    """Base class for image encoders. Subclasses must also expose their number of ``channels``."""

    enhance_contrast: bool = False

    @abstractmethod
    def codes(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Encode preprocessed images in a single backbone call, returning one row per image."""

    @abstractmethod
    def feature_map(self, code: np.ndarray) -> np.ndarray:
        """Reconstruct the feature map from a code, or one per row from a batch of codes."""

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the encoder tensors to store in a checkpoint."""
        return {}

    def fingerprint(self) -> int:
        """Return a checksum that distinguishes this encoder's cached features from those of other encoders."""
        tensor_bytes = b"".join(tensor.tobytes() for tensor in self.tensors().values())
        return zlib.crc32(tensor_bytes, int(self.enhance_contrast))

    def prepare(
        self, pixels: np.ndarray, plan: Mapping[str, float] | None = None
    ) -> np.ndarray:
        """Preprocess an image for inference (resize, centre crop, normalise), or apply an augmentation ``plan``."""
        if self.enhance_contrast:
            pixels = px.enhance(pixels)
        return (
            self._from_pixels(pixels)
            if plan is None
            else self._from_tensor(px.augment(pixels, plan))
        )

    def blank_code(self) -> np.ndarray:
        """Encode an all-zero tensor as the placeholder for a missing or unreadable image."""
        return self.codes(
            [self._from_tensor(np.zeros((3, px.CROP_SIZE, px.CROP_SIZE)))]
        )[0]

    def pooled(self, code: np.ndarray) -> np.ndarray:
        """Apply global average pooling to the feature map, returning one mean per channel."""
        return self.feature_map(code).mean(axis=-2)

    def _from_pixels(self, pixels: np.ndarray) -> np.ndarray:
        crop = px.centre_crop(pixels)
        return self._from_tensor(px.normalise(crop, out=crop))

    def _from_tensor(self, tensor: np.ndarray) -> np.ndarray:
        return tensor.astype(np.float32)


@dataclass(frozen=True, eq=False)
class CellEncoder(Encoder):
    """The built-in encoder stored in checkpoints: a linear layer with ReLU, applied to every cell."""

    weight: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_tensors(
        cls, tensors: Mapping[str, np.ndarray], enhance_contrast: bool = False
    ) -> CellEncoder:
        return cls(
            tensors["backbone.weight"],
            tensors["backbone.bias"],
            enhance_contrast=enhance_contrast,
        )

    @property
    def channels(self) -> int:
        return len(self.bias)

    def tensors(self) -> dict[str, np.ndarray]:
        return {"backbone.weight": self.weight, "backbone.bias": self.bias}

    def codes(self, images: Sequence[np.ndarray]) -> np.ndarray:
        return np.stack(images)

    def feature_map(self, code: np.ndarray) -> np.ndarray:
        activations = code.reshape(*code.shape[:-1], -1, CELL_DIM) @ self.weight.T
        activations += self.bias
        return np.maximum(activations, 0, out=activations)

    def _from_tensor(self, tensor: np.ndarray) -> np.ndarray:
        pooling_matrix = np.repeat(
            np.eye(px.CROP_SIZE // BLOCK, dtype=tensor.dtype) / BLOCK, BLOCK, axis=1
        )
        return _flatten_cells(pooling_matrix @ tensor @ pooling_matrix.T)

    def _from_pixels(self, pixels: np.ndarray) -> np.ndarray:
        """Fuse resizing, cropping and average pooling, which are all linear, to avoid building the full tensor."""
        height, width, _ = pixels.shape
        return _flatten_cells(
            px.normalise(
                px.resample(pixels, _block_weights(height), _block_weights(width))
            )
        )


@dataclass(frozen=True, eq=False)
class ExternalEncoder(Encoder):
    """Wraps a user-supplied backbone that maps float32 tensors (n, 3, 224, 224) to feature maps (n, channels, h, h).

    ``version`` must change whenever the backbone function does.
    """

    backbone: Callable[[np.ndarray], np.ndarray]
    channels: int
    version: str = ""

    def __getstate__(self) -> dict:
        """Use cloudpickle, as broadcasts use plain pickle, which fails on lambdas and driver script functions."""
        return self.__dict__ | {"backbone": cloudpickle.dumps(self.backbone)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, backbone=cloudpickle.loads(state["backbone"]))

    def fingerprint(self) -> int:
        return zlib.crc32(
            f"{self.channels} {self.version}".encode(), super().fingerprint()
        )

    def codes(self, images: Sequence[np.ndarray]) -> np.ndarray:
        return np.asarray(self.backbone(np.stack(images)), np.float32).reshape(
            len(images), -1
        )

    def feature_map(self, code: np.ndarray) -> np.ndarray:
        return code.reshape(*code.shape[:-1], self.channels, -1).swapaxes(-1, -2)


@dataclass(frozen=True)
class OnnxBackbone:
    """A backbone for ``ExternalEncoder`` that runs a serialized ONNX model.

    The model is loaded once per worker. Models exported with a fixed batch size of 1 are run one image at a time.
    """

    graph: bytes

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        session = _get_onnx_session(self.graph)
        model_input = session.get_inputs()[0]
        if model_input.shape[:1] != [1]:
            return session.run(None, {model_input.name: tensors})[0]
        return np.concatenate(
            [
                session.run(None, {model_input.name: batch})[0]
                for batch in tensors[:, None]
            ]
        )

    def encoder(self, channels: int) -> ExternalEncoder:
        """Wrap this backbone in an encoder versioned by the checksum of the model bytes."""
        return ExternalEncoder(self, channels, version=f"{zlib.crc32(self.graph):08x}")


@lru_cache(maxsize=2)
def _get_onnx_session(graph: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        graph, options, providers=["CPUExecutionProvider"]
    )


@lru_cache(maxsize=512)
def _block_weights(length: int) -> np.ndarray:
    return px.crop_weights(length).reshape(-1, BLOCK, length).mean(axis=1)


def _flatten_cells(blocks: np.ndarray) -> np.ndarray:
    return (
        blocks.reshape(3, GRID, CELL, GRID, CELL)
        .transpose(1, 3, 0, 2, 4)
        .astype(np.float32)
        .ravel()
    )
