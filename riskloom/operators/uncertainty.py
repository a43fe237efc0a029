"""Predictive uncertainty estimation with Monte Carlo dropout (Gal and Ghahramani, 2016)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.arrow import Columns, append_columns, to_matrix, unpack_vectors
from riskloom.functions.draws import KeyedRandom
from riskloom.kernels.network import sigmoid
from riskloom.model import RiskModel
from riskloom.spec import DROPOUT, IMAGE_DROPOUT, SEED, THRESHOLD

_UNCERTAINTY_SCHEMA = "y_prob double, prob_mean double, prob_std double, prob_lo double, prob_hi double, high_share double"


def with_uncertainty(
    samples: DataFrame,
    model: RiskModel,
    key: str,
    n_passes: int = 128,
    seed: int = SEED,
) -> DataFrame:
    """Replace ``features`` and the ``picture`` embedding with ``y_prob`` and Monte Carlo dropout statistics.

    The statistics are the mean, standard deviation, central 95% interval and fraction at or above the referral
    threshold, over ``n_passes`` forward passes. The dropout masks depend only on the seed and the sample's ``key``.
    """
    broadcast_model = samples.sparkSession.sparkContext.broadcast(model)

    def sample_logits(
        image_emb: np.ndarray, features: np.ndarray, row_seed: int
    ) -> np.ndarray:
        rng = np.random.default_rng(row_seed)
        network = broadcast_model.value.network_for(features)
        return network.dropout_logits(
            image_emb, features, n_passes, IMAGE_DROPOUT, DROPOUT, rng
        )[:, 0]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        network = broadcast_model.value.network
        image_embs = unpack_vectors(
            batch["picture"], broadcast_model.value.blank_embedding
        )
        features = to_matrix(batch["features"])
        probs = sigmoid(
            np.array(
                list(
                    map(
                        sample_logits,
                        image_embs,
                        features,
                        batch["_draw"].to_numpy().view(np.uint64),
                    )
                ),
                float,
            )
        )
        gates, signal = network.fuse(image_embs, network.tabular_embedding(features))
        lower, upper = np.percentile(probs, [2.5, 97.5], axis=1)
        return {
            "y_prob": sigmoid(network.logits(gates * signal)[:, 0]),
            "prob_mean": probs.mean(axis=1),
            "prob_std": probs.std(axis=1),
            "prob_lo": lower,
            "prob_hi": upper,
            "high_share": (probs >= THRESHOLD).mean(axis=1),
        }

    seeded = samples.withColumn("_draw", KeyedRandom(seed, key).bits("dropout"))
    return append_columns(
        seeded, score_batch, _UNCERTAINTY_SCHEMA, ["features", "picture", "_draw"]
    )
