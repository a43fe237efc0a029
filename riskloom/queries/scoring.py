"""Queries that apply the stored checkpoints to the cohort, images and form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get_json_object, lit, size, transform

from riskloom.functions.clinical import count_missing
from riskloom.functions.columns import array_sum
from riskloom.operators import scoring
from riskloom.operators.encoding import embed_images, select_image_source_columns
from riskloom.operators.features import encode_answers
from riskloom.operators.pictures import is_readable
from riskloom.operators.requests import list_violations
from riskloom.plans.evaluation import compare_checkpoints, evaluate_model
from riskloom.plans.pictures import store_images
from riskloom.plans.scoring import score_cohort, score_with_intervals
from riskloom.runtime import new_temp_path
from riskloom.sources.models import (
    read_bundle_tensors,
    publish_checkpoint,
    load_served_model,
)
from riskloom.sources.output import write_table
from riskloom.sources.tables import read_table, read_tables


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the served checkpoint as a bundle, read it back and return a checksum for each tensor."""
    path = new_temp_path(spark, "bundle")
    publish_checkpoint(
        *read_tables(spark, data_dir, "checkpoints", "model_tensors"), path
    )
    checksum_terms = transform(
        "tensor_values", lambda value, index: F.abs(value.cast("double")) * (index + 1)
    )
    return read_bundle_tensors(spark, path).select(
        "tensor_name",
        "checkpoint_id",
        "epoch_no",
        get_json_object("hparams", "$.lr").cast("double").alias("lr"),
        "dims",
        size("tensor_values").cast("bigint").alias("n_values"),
        array_sum(checksum_terms).alias("checksum"),
    )


def cohort_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record with the served checkpoint."""
    inputs = read_tables(spark, data_dir, "ehr_records", "image_files")
    return score_cohort(
        *inputs, load_served_model(spark, data_dir), new_temp_path(spark, "scores")
    )["scores"]


def risk_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record with the served checkpoint and add an uncertainty interval."""
    inputs = read_tables(spark, data_dir, "ehr_records", "image_files")
    return score_with_intervals(
        *inputs, load_served_model(spark, data_dir), new_temp_path(spark, "intervals")
    )["risks"]


def checkpoint_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served checkpoint on the cohort: overall at its tuned threshold, and by subgroup."""
    inputs = read_tables(spark, data_dir, "ehr_records", "image_files")
    tables = evaluate_model(
        *inputs, load_served_model(spark, data_dir), new_temp_path(spark, "evaluation")
    )
    overall_cols = {
        "group_col": lit("all"),
        "group_val": lit("all"),
        "n_samples": expr("n_positive + n_negative"),
    }
    return (
        tables["report"]
        .withColumns(overall_cols)
        .select(*tables["subgroups"].columns)
        .union(tables["subgroups"])
    )


def checkpoint_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every checkpoint on the cohort and compare it with the served checkpoint."""
    inputs = read_tables(
        spark, data_dir, "ehr_records", "image_files", "checkpoints", "model_tensors"
    )
    return compare_checkpoints(*inputs)


def image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each readable image and write the embeddings to a table."""
    image_files = select_image_source_columns(
        read_table(spark, data_dir, "image_files")
    )
    tables = store_images(
        embed_images(image_files, load_served_model(spark, data_dir)),
        new_temp_path(spark, "embeddings"),
    )
    return (
        tables["pictures"]
        .where(is_readable())
        .select("file_name", "embedding", "embedding_norm")
    )


def tabular_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a tabular embedding for each record and write the embeddings to a table."""
    model = load_served_model(spark, data_dir)
    samples = scoring.build_clinical_samples(
        read_table(spark, data_dir, "ehr_records"), model
    )
    return write_table(
        scoring.embed_tabular(samples, model), new_temp_path(spark, "embeddings")
    )


def gated_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's gate activations and fused embedding."""
    model = load_served_model(spark, data_dir)
    samples = scoring.build_cohort_samples(
        *read_tables(spark, data_dir, "ehr_records", "image_files"), model
    )
    samples = samples.select(
        "record_no",
        col("picture").isNotNull().alias("has_image"),
        "features",
        "picture",
    )
    return scoring.score_samples(samples, model, ["gates", "fused", "fused_norm"])


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all input validation errors for each form submission."""
    return list_violations(read_table(spark, data_dir, "risk_requests"))


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each form submission's feature vector using the scaler saved with the served checkpoint."""
    model = load_served_model(spark, data_dir)
    encoded_requests = encode_answers(
        read_table(spark, data_dir, "risk_requests")
    ).select("request_id", *model.spec.features)
    return encoded_requests.dropDuplicates(["request_id"]).select(
        "request_id",
        scoring.feature_vector(model).alias("features"),
        count_missing(model.spec.measures).alias("n_imputed"),
    )
