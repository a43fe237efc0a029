"""Predefined queries that run each corpus operator with production settings on a directory of standard tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from riskloom.llm.backoff import compute_backoff_scores
from riskloom.llm.collocations import mine_collocations
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.jaccard import find_jaccard_components
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.license_templates import BASE_PHRASES, create_template_table
from riskloom.llm.mixing import mix_sources
from riskloom.llm.neighbours import find_nearest_neighbours
from riskloom.llm.secret_rules import BASE_RULES
from riskloom.llm.secret_scan import scan_secrets
from riskloom.llm.token_counts import Vocabulary, compute_length_histogram
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.llm.warc import read_warc, write_warc
from riskloom.runtime import new_temp_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from a Parquet file or directory in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(col("vec_id") % 100 == 0), embeddings, k=10
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to the shared directory, then read them back and return each record's metadata."""
    archive_dir = new_temp_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + i % 3 for i in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix that uses no document more than three times."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"),
        rotating_weights,
        budget_share=1.0,
        max_repeats=3,
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_jaccard_components(
        docs, shingle_words=3, threshold=0.9, count_links=False
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate components with each document's link count, which requires pairwise comparison."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of a 20% holdout set of ids."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").where(~is_held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets with a new ledger, returning base-rule counts and a digest, plus all spans."""
    findings = scan_secrets(
        read_table(spark, data_dir, "documents"), new_temp_path(spark, "ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Stupid Backoff score from the trigram counts of all other documents."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"), order=3)


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Compute the exact histogram of document token counts, defaulting to the BPE vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = Vocabulary.load(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and best score, and the positions of the three base license names."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), create_template_table(spark)
    )
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin([phrase.name for phrase in BASE_PHRASES]),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with the matching passage's position and similarity."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
