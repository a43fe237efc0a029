"""Reference implementations of the metrics, image processing and network, written for clarity rather than speed."""

import math
from functools import cache

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from riskloom.spec import CLINICAL_FEATURE_SPEC, FORM_CHOICES, FORM_LIMITS, LABEL
from tests.support import stored

IMAGENET_MEAN = np.array([0.485, 0.456, 0.406])[:, None, None]
IMAGENET_STD = np.array([0.229, 0.224, 0.225])[:, None, None]


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def average_precision(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    predicted_positive = scores >= scores[labels == 1][:, None]
    return (predicted_positive @ labels / predicted_positive.sum(axis=1)).mean()


def hba1c_baseline(data_dir, patient_ids):
    """Return the labels and median-imputed HbA1c values of the given patients' records."""
    rows = [
        row
        for row in stored(data_dir, "ehr_records")
        if row["patient_id"] in patient_ids
    ]
    values = np.array([row["hba1c"] for row in rows], float)
    return [row[LABEL] for row in rows], np.nan_to_num(values, nan=np.nanmedian(values))


def is_missing(value):
    return value is None or math.isnan(value)


@cache
def axis_weights(length):
    scale = length / 256
    weights = [
        [
            max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(1, scale))
            for j in range(length)
        ]
        for i in range(256)
    ]
    return np.array(weights) / np.sum(weights, axis=1, keepdims=True)


def centre_crop(pixels):
    row_weights = axis_weights(pixels.shape[0])
    col_weights = axis_weights(pixels.shape[1])
    return (
        np.array(
            [
                row_weights @ pixels[:, :, channel] @ col_weights.T
                for channel in range(3)
            ]
        )[:, 16:240, 16:240]
        / 255
    )


def to_tensor(pixels):
    return (
        np.zeros((3, 224, 224))
        if pixels is None
        else (centre_crop(pixels) - IMAGENET_MEAN) / IMAGENET_STD
    )


def enhance_contrast(pixels):
    kernel = np.exp(-(np.arange(-30, 31) ** 2) / 200)
    blurred = pixels.astype(float)
    for axis, length in enumerate(pixels.shape[:2]):
        reflected_indices = [*range(length), *range(length - 2, 0, -1)]
        shifted_indices = (
            np.take(reflected_indices, np.arange(length) + offset, mode="wrap")
            for offset in range(-30, 31)
        )
        blurred = sum(
            weight * blurred.take(indices, axis)
            for weight, indices in zip(kernel / kernel.sum(), shifted_indices)
        )
    height, width, _ = pixels.shape
    rows, columns = np.indices((height, width))
    mask = np.hypot(rows - height // 2, columns - width // 2) <= int(
        0.45 * min(height, width)
    )
    return (
        np.where(
            mask[..., None],
            np.clip(4.0 * pixels - 4 * np.round(blurred) + 128, 0, 255),
            128,
        ),
        mask.sum(),
    )


@cache
def decode_picture(data):
    """Return the format and pixels of an image using Java ImageIO. Requires an end marker and an active session."""
    file_format = (
        "png"
        if data.endswith(b"IEND\xaeB`\x82")
        else "jpeg" if data.endswith(b"\xff\xd9") else None
    )
    read_image, make_input_stream, allocate_buffer = _get_java_image_reader()
    try:
        image = file_format and read_image(make_input_stream(data))
    except Py4JJavaError:
        image = None
    if not image:
        return "unreadable", None
    height = image.getHeight()
    width = image.getWidth()
    colour_model = image.getColorModel()
    packed_argb = image.getRGB(0, 0, width, height, None, 0, width)
    buffer = allocate_buffer(4 * height * width)
    if colour_model.getNumColorComponents() > 1:
        buffer.asIntBuffer().put(packed_argb)
        return (
            file_format,
            np.frombuffer(buffer.array(), np.uint8).reshape(height, width, 4)[..., 1:],
        )
    buffer.asIntBuffer().put(
        image.getRaster().getSamples(0, 0, width, height, 0, packed_argb)
    )
    greyscale = (
        np.frombuffer(buffer.array(), ">i4") >> colour_model.getComponentSize(0) - 8
    )
    return file_format, greyscale.astype(np.uint8).reshape(height, width, 1).repeat(
        3, axis=2
    )


@cache
def _get_java_image_reader():
    jvm = SparkSession.active()._jvm
    return (
        jvm.javax.imageio.ImageIO.read,
        jvm.java.io.ByteArrayInputStream,
        jvm.java.nio.ByteBuffer.allocate,
    )


@cache
def pixels_by_name(data_dir):
    return {
        row["file_name"]: decode_picture(row["file_bytes"])[1]
        for row in stored(data_dir, "image_files")
    }


def find_image_name(data_dir, patient_id):
    candidates = (f"{patient_id}.{extension}" for extension in ("jpg", "jpeg", "png"))
    return next((name for name in candidates if name in pixels_by_name(data_dir)), None)


def request_status(row):
    if row["upload_bytes"] is None:
        return "no_image"
    has_valid_extension = (
        (row["upload_name"] or "").lower().endswith((".jpg", ".jpeg", ".png"))
    )
    if not has_valid_extension or decode_picture(row["upload_bytes"])[1] is None:
        return "bad_image"
    if any(
        not is_missing(row[name]) and not low <= row[name] <= high
        for name, (low, high) in FORM_LIMITS.items()
    ):
        return "out_of_range"
    return (
        "scored"
        if all(row[name] in (None, *choices) for name, choices in FORM_CHOICES.items())
        else "bad_choice"
    )


def request_to_record(request):
    return request | {
        name: int(request[name] == true_value)
        for name, (_, true_value) in FORM_CHOICES.items()
    }


class ReferenceModel:
    """Double-precision model for one checkpoint, with unfused batch norm and finite-difference gradients."""

    def __init__(self, tensors):
        self.tensors = {
            name: np.asarray(values, float) for name, values in tensors.items()
        }

    @classmethod
    def stored(cls, data_dir, checkpoint_id=None):
        best_checkpoint = max(
            stored(data_dir, "checkpoints"),
            key=lambda row: (row["val_pr_auc"], -row["checkpoint_id"]),
        )
        selected_id = (
            best_checkpoint["checkpoint_id"] if checkpoint_id is None else checkpoint_id
        )
        rows = (
            row
            for row in stored(data_dir, "model_tensors")
            if row["checkpoint_id"] == selected_id
        )
        return cls(
            {
                row["tensor_name"]: np.reshape(row["tensor_values"], row["dims"])
                for row in rows
            }
        )

    def features(self, row):
        median, mean, scale = (
            self.tensors[f"scaler.{stat}"] for stat in ("median", "mean", "scale")
        )
        imputed = [
            median[i] if is_missing(row[name]) else row[name]
            for i, name in enumerate(CLINICAL_FEATURE_SPEC.measures)
        ]
        return np.array(
            [
                *(imputed - mean) / scale,
                *(row[name] or 0 for name in CLINICAL_FEATURE_SPEC.flags),
            ]
        )

    def backbone_map(self, pixels):
        pooled = to_tensor(pixels).reshape(3, 28, 8, 28, 8).mean(axis=(2, 4))
        patches = [
            pooled[:, 4 * y : 4 * y + 4, 4 * x : 4 * x + 4].ravel()
            for y, x in np.ndindex(7, 7)
        ]
        return np.maximum(
            patches @ self.tensors["backbone.weight"].T + self.tensors["backbone.bias"],
            0,
        )

    def layer(self, name, inputs):
        weight, bias, mean, variance, gamma, beta = (
            self.tensors[f"{name}.{param}"]
            for param in ("weight", "bias", "bn_mean", "bn_var", "bn_weight", "bn_bias")
        )
        return (inputs @ weight.T + bias - mean) / np.sqrt(
            variance + 1e-5
        ) * gamma + beta

    def run(self, pooled, features, dropout=lambda values, rate: values):
        image, tabular = (
            dropout(np.maximum(self.layer("image", pooled), 0), 0.4),
            features,
        )
        for name in ("tab1", "tab2", "tab3", "tab4"):
            tabular = dropout(np.maximum(self.layer(name, tabular), 0), 0.3)
        batch_shape = np.broadcast_shapes(image.shape[:-1], tabular.shape[:-1])
        joint = np.concatenate(
            [
                np.broadcast_to(branch, (*batch_shape, branch.shape[-1]))
                for branch in (image, tabular)
            ],
            axis=-1,
        )
        gates = 1 / (1 + np.exp(-self.layer("gate", joint)))
        fused = gates * np.tanh(self.layer("feat", joint))
        logit = (
            dropout(fused, 0.3) @ self.tensors["classifier.weight"][0]
            + self.tensors["classifier.bias"][0]
        )
        outputs = {
            "image": image,
            "tabular": tabular,
            "gates": gates,
            "fused": fused,
            "logit": logit,
        }
        return outputs | {"y_prob": 1 / (1 + np.exp(-logit))}

    def score(self, pixels, row):
        return self.run(self.backbone_map(pixels).mean(axis=0), self.features(row))

    def saliency(self, pixels, row, eps=1e-6):
        feature_maps = self.backbone_map(pixels)
        features = self.features(row)
        logit_plus, logit_minus = (
            self.run(feature_maps.mean(axis=0) + sign * eps * np.eye(1280), features)[
                "logit"
            ]
            for sign in (1, -1)
        )
        grads = (logit_plus - logit_minus) / (2 * eps) / 49
        cam = feature_maps @ np.where(
            grads > 0,
            grads**3 / (2 * grads**2 + feature_maps.sum(axis=0) * grads**3 + 1e-6),
            0,
        )
        return (cam - cam.min()) / (np.ptp(cam) or 1)

    def attributions(self, row, n_steps=8, eps=1e-6):
        blank_pooled = self.backbone_map(None).mean(axis=0)
        background = self.tensors["background"]
        deltas = self.features(row) - background
        path_points = (
            background + (np.arange(n_steps)[:, None, None] + 0.5) / n_steps * deltas
        )[:, :, None]
        grads = (
            self.run(blank_pooled, path_points + eps * np.eye(17))["y_prob"]
            - self.run(blank_pooled, path_points)["y_prob"]
        ) / eps
        return (deltas * grads).mean(axis=(0, 1))


def heat_map(saliency):
    coords = np.clip((np.arange(224) + 0.5) / 32 - 0.5, 0, 6)
    upsampled_rows = np.array(
        [np.interp(coords, range(7), row) for row in saliency.reshape(7, 7)]
    )
    heatmap = np.array(
        [np.interp(coords, range(7), column) for column in upsampled_rows.T]
    ).T
    return (heatmap - heatmap.min()) / (np.ptp(heatmap) or 1)


def overlay(pixels, saliency):
    heatmap = heat_map(saliency)
    blended = (
        np.clip([1.5 - abs(4 * heatmap - peak) for peak in (3, 2, 1)], 0, 1)
        + centre_crop(pixels)
    ) / 2
    return np.floor(blended / blended.max() * 255)
