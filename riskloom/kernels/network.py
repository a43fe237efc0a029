"""Batched forward pass of the trained network, and gradients with respect to its inputs."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from numpy.random import Generator

# Output width of each layer. The image layer takes the pooled image features, the tabular layers are applied
# sequentially to the feature vector, and the two fusion layers take both embeddings.
LAYER_WIDTHS = {
    "image": 256,
    "tab1": 128,
    "tab2": 256,
    "tab3": 128,
    "tab4": 128,
    "gate": 192,
    "feat": 192,
}
TABULAR_LAYERS = ("tab1", "tab2", "tab3", "tab4")
NORM_EPSILON = 1e-5


def tensor_shapes(
    n_features: int, n_channels: int, n_labels: int
) -> dict[str, tuple[int, ...]]:
    """Return the name and shape of every parameter tensor between the inputs and the logits."""
    joint_dim = LAYER_WIDTHS["image"] + LAYER_WIDTHS["tab4"]
    in_dims = (
        n_channels,
        n_features,
        LAYER_WIDTHS["tab1"],
        LAYER_WIDTHS["tab2"],
        LAYER_WIDTHS["tab3"],
        joint_dim,
        joint_dim,
    )
    shapes = {}
    for (layer, out_dim), in_dim in zip(LAYER_WIDTHS.items(), in_dims):
        shapes[f"{layer}.weight"] = (out_dim, in_dim)
        shapes |= {
            f"{layer}.{param}": (out_dim,)
            for param in ("bias", "bn_weight", "bn_bias", "bn_mean", "bn_var")
        }
    return shapes | {
        "classifier.weight": (n_labels, LAYER_WIDTHS["gate"]),
        "classifier.bias": (n_labels,),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


class InferenceNetwork:
    """The network in inference mode: no dropout, and each batch norm folded into the preceding linear layer."""

    def __init__(self, tensors: Mapping[str, np.ndarray], dtype: type = np.float64):
        self.dtype = dtype
        params = {name: values.astype(np.float64) for name, values in tensors.items()}
        self._weight = {"classifier": params["classifier.weight"].astype(dtype)}
        self._bias = {"classifier": params["classifier.bias"].astype(dtype)}
        for layer in LAYER_WIDTHS:
            scale = params[f"{layer}.bn_weight"] / np.sqrt(
                params[f"{layer}.bn_var"] + NORM_EPSILON
            )
            shift = (
                params[f"{layer}.bias"] - params[f"{layer}.bn_mean"]
            ) * scale + params[f"{layer}.bn_bias"]
            self._weight[layer] = (params[f"{layer}.weight"] * scale[:, None]).astype(
                dtype
            )
            self._bias[layer] = shift.astype(dtype)
        fusion_weight = np.vstack([self._weight["gate"], self._weight["feat"]])
        self._from_image, self._from_tabular = map(
            np.ascontiguousarray, np.hsplit(fusion_weight, [LAYER_WIDTHS["image"]])
        )
        self._fusion_bias = np.concatenate([self._bias["gate"], self._bias["feat"]])

    def image_embedding(self, pooled: np.ndarray) -> np.ndarray:
        return self._rectified("image", pooled)

    def tabular_embedding(self, features: np.ndarray) -> np.ndarray:
        return self._tabular_outputs(features)[-1]

    def fuse(
        self, image: np.ndarray, tabular: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sigmoid gates and the tanh signal. The fused vector is their element-wise product."""
        joint = tabular @ self._from_tabular.T
        joint += image @ self._from_image.T + self._fusion_bias
        return sigmoid(joint[..., : LAYER_WIDTHS["gate"]]), np.tanh(
            joint[..., LAYER_WIDTHS["gate"] :]
        )

    def logits(self, fused: np.ndarray) -> np.ndarray:
        """Return one logit per label. Rows are summed independently so that identical rows tie exactly."""
        return (fused[..., None, :] * self._weight["classifier"]).sum(
            axis=-1
        ) + self._bias["classifier"]

    def dropout_logits(
        self,
        image: np.ndarray,
        features: np.ndarray,
        n_passes: int,
        image_rate: float,
        rate: float,
        rng: Generator,
    ) -> np.ndarray:
        """Return one sample's logits for ``n_passes`` Monte Carlo dropout passes, with dropout applied as in training."""

        def apply_dropout(values: np.ndarray, drop_prob: float) -> np.ndarray:
            return (
                values
                * (rng.random((n_passes, values.shape[-1]), np.float32) >= drop_prob)
                / (1 - drop_prob)
            )

        tabular = features.astype(self.dtype)
        for layer in TABULAR_LAYERS:
            tabular = apply_dropout(self._rectified(layer, tabular), rate)
        gates, signal = self.fuse(apply_dropout(image, image_rate), tabular)
        return self.logits(apply_dropout(gates * signal, rate))

    def feature_slopes(
        self, image: np.ndarray, features: np.ndarray, label: int = 0
    ) -> np.ndarray:
        """Return the gradient of a label's probability with respect to the feature vector."""
        outputs = self._tabular_outputs(features)
        gates, signal = self.fuse(image, outputs[-1])
        grads = self._joint_slopes(gates, signal, label) @ self._from_tabular
        for layer, output in zip(TABULAR_LAYERS[::-1], outputs[::-1]):
            grads *= output > 0
            grads = grads @ self._weight[layer]
        probability = sigmoid(self.logits(gates * signal)[..., label, None])
        return grads * (probability * (1 - probability))

    def pooled_slopes(
        self, image: np.ndarray, features: np.ndarray, label: int = 0
    ) -> np.ndarray:
        """Return the gradient of a label's logit with respect to the pooled features that produced ``image``."""
        gates, signal = self.fuse(image, self.tabular_embedding(features))
        return (
            self._joint_slopes(gates, signal, label) @ self._from_image * (image > 0)
        ) @ self._weight["image"]

    def _rectified(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        values = inputs @ self._weight[layer].T
        values += self._bias[layer]
        return np.maximum(values, 0, out=values)

    def _tabular_outputs(self, features: np.ndarray) -> list[np.ndarray]:
        outputs = [features]
        for layer in TABULAR_LAYERS:
            outputs.append(self._rectified(layer, outputs[-1]))
        return outputs[1:]

    def _joint_slopes(
        self, gates: np.ndarray, signal: np.ndarray, label: int
    ) -> np.ndarray:
        signal_grad = gates * self._weight["classifier"][label]
        return np.concatenate(
            [signal_grad * (1 - gates) * signal, signal_grad * (1 - signal * signal)],
            axis=-1,
        )
