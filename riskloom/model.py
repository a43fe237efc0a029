"""A trained model bundled with the artifacts needed for inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np

from riskloom.kernels.encoders import CELL_DIM, CellEncoder, Encoder, ExternalEncoder
from riskloom.kernels.network import InferenceNetwork, tensor_shapes
from riskloom.spec import CLINICAL_FEATURE_SPEC, LABEL, FeatureSpec

SCALER_TENSORS = ("scaler.median", "scaler.mean", "scaler.scale")

_FLOAT32_SAFE_MAX = 1e12


def expected_shapes(
    spec: FeatureSpec, n_labels: int, channels: int, has_external_encoder: bool
) -> dict[str, tuple[int | None, ...]]:
    """Return the shape of each required tensor, by name. The background may have any number of rows."""
    backbone_shapes = {
        "backbone.bias": (channels,),
        "backbone.weight": (channels, CELL_DIM),
    }
    return {
        **({} if has_external_encoder else backbone_shapes),
        **tensor_shapes(len(spec.features), channels, n_labels),
        **dict.fromkeys(SCALER_TENSORS, (len(spec.measures),)),
        "background": (None, len(spec.features)),
    }


@dataclass(frozen=True, eq=False)
class RiskModel:
    """Weights, scaler, attribution background, feature order and provenance, totalling a few megabytes.

    Images are encoded with the stored ``backbone.*`` tensors unless an ``external`` encoder is given.
    Contrast enhancement is applied first if it was used in training. Construction raises ``ValueError``
    if a tensor is missing or has the wrong shape.
    """

    tensors: Mapping[str, np.ndarray]
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC
    labels: tuple[str, ...] = (LABEL,)
    enhance_contrast: bool = False
    external: ExternalEncoder | None = None
    checkpoint_id: int = 0
    epoch_no: int = 0
    val_pr_auc: float | None = None
    hparams: Mapping[str, float] = field(default_factory=dict)
    history: Sequence[Mapping] = ()

    def __post_init__(self) -> None:
        channels = (
            self.external.channels
            if self.external
            else len(self.tensors.get("backbone.bias", ()))
        )
        for name, shape in expected_shapes(
            self.spec, len(self.labels), channels, self.external is not None
        ).items():
            if name not in self.tensors:
                raise ValueError(f"The model lacks the tensor {name}.")
            actual_shape = self.tensors[name].shape
            if len(actual_shape) != len(shape) or any(
                expected not in (None, actual)
                for actual, expected in zip(actual_shape, shape)
            ):
                raise ValueError(
                    f"The tensor {name} has the shape {actual_shape}, not {shape}."
                )

    @cached_property
    def encoder(self) -> Encoder:
        if self.external:
            return replace(self.external, enhance_contrast=self.enhance_contrast)
        return CellEncoder.from_tensors(self.tensors, self.enhance_contrast)

    @cached_property
    def network(self) -> InferenceNetwork:
        return InferenceNetwork(self.tensors)

    @cached_property
    def _single_precision(self) -> InferenceNetwork:
        return InferenceNetwork(self.tensors, np.float32)

    def network_for(self, features: np.ndarray) -> InferenceNetwork:
        """Return the network for multi-pass estimates: float32, unless ``features`` could overflow it."""
        return (
            self._single_precision
            if abs(features).max() < _FLOAT32_SAFE_MAX
            else self.network
        )

    @cached_property
    def blank_embedding(self) -> np.ndarray:
        """The embedding used for records with no image. It is not a zero vector."""
        return self.network.image_embedding(
            self.encoder.pooled(self.encoder.blank_code())
        ).astype(np.float32)

    def embeddings(self, preprocessed_images: Sequence[np.ndarray]) -> np.ndarray:
        """Compute embeddings for images already preprocessed by the encoder."""
        return self.network.image_embedding(
            self.encoder.pooled(self.encoder.codes(preprocessed_images))
        )
