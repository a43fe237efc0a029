"""Build a training mix from a raw corpus: drop toxic, duplicate and contaminated documents, mask secrets, mix sources.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns, whatever their names. The filters drop
rows without a ``doc_id``; null text is treated as empty and stays null; empty input produces empty output.
Rows with the same id are deduplicated by the near-duplicate and mixing stages and stay separate in the others.
Every stage processes the full text, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.mixing import materialize_mix, mix_sources
from riskloom.llm.queries import read_table, rotating_weights
from riskloom.llm.secret_scan import redact_secrets
from riskloom.llm.toxicity import drop_toxic, fit_toxicity_model
from riskloom.runtime import new_temp_path
from riskloom.sources.output import OutputWriter
from riskloom.sources.scratch import freeing_shuffles


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or lightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents, updating ``n_chars`` where the text changes."""
    return redact_secrets(docs, new_temp_path(spark, "ledger"), length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to its original word count, assigning source weights 1, 2, 3 in rotation.

    Returns one row per sample, in shuffled shards. The sample that reaches a source's word budget is truncated
    to fit. Adds the columns ``shard``, ``block``, ``offset``, ``epoch``, ``words`` and ``is_cut``, overwriting
    any existing columns with those names.
    """
    return materialize_mix(
        docs, mix_sources(docs, rotating_weights).draws, length_column="n_chars"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    writer = OutputWriter(new_temp_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with freeing_shuffles(spark):
            docs = writer.table(name, result)
    return docs
