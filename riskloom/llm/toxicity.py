"""A toxicity classifier: logistic regression over character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted linear model of Wang and Manning (2012). Character n-grams need no tokenizer, so one model
handles every language in the labelled data and is robust to inflection. Each n-gram yields two features: presence,
and density, which distinguishes abuse from incidental matches. Long texts are split into overlapping passages
and take the maximum passage score, so that length neither accumulates incidental matches nor dilutes abuse.
Malformed UTF-8 is decoded as the replacement character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, try_divide, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.arrow import map_batches, map_column
from riskloom.llm.corpus import (
    decode_texts,
    select_id_and_text,
    drop_null_ids,
    split_batches,
    batch_by_size,
    text_or_empty,
    iter_text_slices,
)
from riskloom.llm.hashing import lengths_to_offsets
from riskloom.runtime import cached, repartition_if_small
from riskloom.sources.scratch import ScratchDir

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An n-gram that occurs once per this many characters has a density of 0.5.
_HALF_DENSITY = 2000
_PASSAGE_CHARACTERS, _PASSAGE_OVERLAP = 3000, 750
_VECTORS_PER_TASK = 10_000
_EXAMPLE_SCHEMA = StructType().add("toxic", "integer").add("features", VectorUDT())


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length ``shortest`` to ``longest`` into ``2 ** bits`` buckets.

    N-grams stay within one word, but may include its leading and trailing space.
    """

    shortest: int = 3
    longest: int = 8
    bits: int = 22

    def present(
        self, texts: list[str], bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, bucket, density) arrays of each text's sorted distinct buckets, optionally masked."""
        padded = [f" {text.lower()} " for text in texts]
        lengths = np.array([len(text) for text in padded])
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), 32
        ).astype(np.uint64)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        space_counts = lengths_to_offsets(code_points == 32)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        packed_keys = []
        for length in range(1, self.longest + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length >= self.shortest:
                buckets = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
                starts = (
                    np.arange(len(buckets))
                    if bucket_mask is None
                    else np.flatnonzero(bucket_mask[buckets])
                )
                ends = starts + length - 1
                starts = starts[
                    (text_indices[starts] == text_indices[ends])
                    & (space_counts[ends] <= space_counts[starts + 1])
                ]
                packed_keys.append(text_indices[starts] << self.bits | buckets[starts])
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_indices = packed_keys >> self.bits
        return (
            text_indices,
            packed_keys & ((1 << self.bits) - 1),
            counts / (counts + lengths[text_indices] / _HALF_DENSITY),
        )

    def mask(self, buckets: np.ndarray) -> np.ndarray:
        bucket_mask = np.zeros(1 << self.bits, bool)
        bucket_mask[buckets] = True
        return bucket_mask


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected ``buckets`` (sorted), with presence and density ``weights`` for each."""

    grams: CharNgramHasher
    intercept: float
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the probability that ``text`` is toxic. The text must not be null."""

        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_mask = self.grams.mask(self.buckets)
            for texts in batches:
                logits = np.full(len(texts), -np.inf)
                decoded_texts = (
                    text
                    for row_slice in iter_text_slices(texts)
                    for text in decode_texts(texts[row_slice])
                )
                indexed_passages = (
                    (row_idx, passage)
                    for row_idx, text in enumerate(decoded_texts)
                    for passage in split_passages(text)
                )
                for chunk in batch_by_size(
                    indexed_passages, lambda item: len(item[1]) + 1, 1 << 18
                ):
                    row_indices, passages = zip(*chunk)
                    np.maximum.at(
                        logits, list(row_indices), self._logits(passages, bucket_mask)
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -logits)))

        return map_column(spark, text, predict_toxicity, "double")

    def _logits(self, texts: Sequence[str], bucket_mask: np.ndarray) -> np.ndarray:
        text_indices, buckets, densities = self.grams.present(texts, bucket_mask)
        presence_weights, density_weights = self.weights[
            np.searchsorted(self.buckets, buckets)
        ].T
        return self.intercept + np.bincount(
            text_indices, presence_weights + density_weights * densities, len(texts)
        )


def split_passages(text: str) -> list[str]:
    """Split a text into evenly spaced, overlapping passages, breaking at word boundaries where possible."""
    excess_chars = len(text) - _PASSAGE_CHARACTERS
    if excess_chars <= 0:
        return [text]

    def find_word_boundary(position: int) -> int:
        return (
            max(position, text.find(" ", position, position + _PASSAGE_OVERLAP // 4))
            if position
            else 0
        )

    n_steps = math.ceil(excess_chars / (_PASSAGE_CHARACTERS - _PASSAGE_OVERLAP))
    starts = (excess_chars * step // n_steps for step in range(n_steps + 1))
    return [
        text[
            find_word_boundary(start) : find_word_boundary(start + _PASSAGE_CHARACTERS)
        ]
        for start in starts
    ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_ngrams: int = 2048,
    regularization: float = 2.0,
    l1_ratio: float = 0.7,
    hasher: CharNgramHasher = CharNgramHasher(),
) -> ToxicityModel:
    """Fit a model on the full text of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by id hash. Null and other labels are ignored. Texts are
    deduplicated, and an id or text with conflicting labels is treated as toxic. The model selects the top
    ``max_ngrams`` n-grams by chi-squared statistic and scales their features by their log-count ratios.
    ``regularization`` is the elastic-net penalty strength relative to the summed loss. If either class is
    missing, the model predicts the smoothed toxic rate for every text, or 1/3 if there are no examples at all.
    """
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.store(_sample_labelled_examples(docs, labels, max_examples))
        class_counts = dict(examples.groupBy("toxic").count().collect())
        n_clean = class_counts.get(0, 0)
        n_toxic = class_counts.get(1, 0)
        prior_model = ToxicityModel(
            hasher, float(np.log((n_toxic + 0.5) / (n_clean + 1)))
        )
        if not (n_clean and n_toxic):
            return prior_model
        buckets, ratios = _log_count_ratios(
            examples, hasher, n_clean, n_toxic, max_ngrams
        )
        if not len(buckets):
            return prior_model
        estimator = LogisticRegression(
            labelCol="toxic",
            regParam=regularization / (n_clean + n_toxic),
            elasticNetParam=l1_ratio,
            standardization=False,
            maxIter=60,
        )
        # Use few partitions: the vectors are far smaller than the texts, and each iteration runs a task per partition.
        n_partitions = 1 + (n_clean + n_toxic) // _VECTORS_PER_TASK
        with cached(
            _vectorize_examples(examples, hasher, buckets, ratios).repartition(
                n_partitions
            )
        ) as vectors:
            lr_model = estimator.fit(vectors)
        weights = lr_model.coefficients.toArray().reshape(-1, 2) * ratios[:, None]
        return ToxicityModel(hasher, lr_model.intercept, buckets, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row. Empty texts are scored on the intercept alone."""
    score = model.probability(docs.sparkSession, col("text"))
    return repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", score.alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Each row is scored independently."""
    return drop_null_ids(docs).where(
        model.probability(docs.sparkSession, text_or_empty()) < threshold
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = drop_null_ids(labels).where(col("toxic").cast("double").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _log_count_ratios(
    examples: DataFrame,
    hasher: CharNgramHasher,
    n_clean: int,
    n_toxic: int,
    max_ngrams: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by chi-squared statistic, in bucket order, and their smoothed log-count ratios."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << hasher.bits, np.int32)
        for batch in split_batches(batches):
            text_indices, buckets, _ = hasher.present(decode_texts(batch["text"]))
            np.add.at(
                counts,
                2 * buckets + batch["toxic"].to_numpy()[text_indices],
                np.int32(1),
            )
        clean, toxic = counts[::2], counts[1::2]
        seen = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )

    partial_counts = map_batches(
        examples, count_buckets, "bucket long, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = col("clean"), col("toxic")
    doc_freq = (clean + toxic) / (n_clean + n_toxic)
    chi2_score = try_divide(
        (toxic / n_toxic - clean / n_clean) ** 2, doc_freq * (1 - doc_freq)
    )
    # Smooth each class in proportion to its size, so that an unseen n-gram has a log ratio of zero.
    smoothing = 1 / min(n_clean, n_toxic)
    log_ratio = log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    top_buckets = (
        counts.where(chi2_score > 0)
        .orderBy(chi2_score.desc(), "bucket")
        .limit(max_ngrams)
        .select("bucket", log_ratio)
    )
    rows = sorted(top_buckets.collect())
    return np.array([row[0] for row in rows], np.int64), np.array(
        [row[1] for row in rows]
    )


def _vectorize_examples(
    examples: DataFrame,
    hasher: CharNgramHasher,
    buckets: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    arrow_schema = to_arrow_schema(_EXAMPLE_SCHEMA)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_mask = hasher.mask(buckets)
        for batch in split_batches(batches):
            text_indices, matched_buckets, densities = hasher.present(
                decode_texts(batch["text"]), bucket_mask
            )
            bucket_indices = np.searchsorted(buckets, matched_buckets)[:, None]
            indices = (2 * bucket_indices + [0, 1]).astype(np.int32).ravel()
            values = (
                ratios[bucket_indices]
                * np.column_stack([np.ones_like(densities), densities])
            ).ravel()
            row_ends = (
                2
                * lengths_to_offsets(
                    np.bincount(text_indices, minlength=batch.num_rows)
                )[1:-1]
            )
            sparse_vectors = [
                {
                    "type": 0,
                    "size": 2 * len(buckets),
                    "indices": row_indices,
                    "values": row_values,
                }
                for row_indices, row_values in zip(
                    np.split(indices, row_ends), np.split(values, row_ends)
                )
            ]
            yield pa.record_batch(
                {"toxic": batch["toxic"], "features": sparse_vectors}, arrow_schema
            )

    return map_batches(examples, vectorize, _EXAMPLE_SCHEMA)
