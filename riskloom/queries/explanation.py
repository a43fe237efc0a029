"""Queries that explain the served checkpoint's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import explain, scoring
from riskloom.operators.profiling import raw_features
from riskloom.plans.scoring import (
    explain_requests,
    write_request_heat_maps,
    render_overlays,
)
from riskloom.runtime import new_temp_path
from riskloom.sources.models import load_served_model
from riskloom.sources.output import write_table
from riskloom.sources.tables import read_table, read_tables
from riskloom.spec import CLINICAL_FEATURE_SPEC

_RECORD_KEY = ["record_no"]


def _compute_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_served_model(spark, data_dir)
    passthrough_cols = [*_RECORD_KEY, raw_features().alias("raw")]
    samples = scoring.build_clinical_samples(
        read_table(spark, data_dir, "ehr_records"), model, passthrough_cols
    )
    return explain.attribute_features(samples, model, *_RECORD_KEY)


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clinical feature's contribution to each record's risk and write the result to a table."""
    attributions = explain.attribution_rows(
        _compute_attributions(spark, data_dir), _RECORD_KEY, CLINICAL_FEATURE_SPEC
    )
    return write_table(attributions, new_temp_path(spark, "attributions"))


def top_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top 15 feature attributions for a waterfall chart."""
    return explain.top_attributions(
        _compute_attributions(spark, data_dir), _RECORD_KEY, CLINICAL_FEATURE_SPEC
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clinical features by mean importance across the cohort."""
    return explain.global_importance(
        explain.attribution_rows(
            _compute_attributions(spark, data_dir), _RECORD_KEY, CLINICAL_FEATURE_SPEC
        )
    )


def modality_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's gate activation balance, shown to users as reliance on image versus clinical data."""
    model = load_served_model(spark, data_dir)
    samples = scoring.build_cohort_samples(
        *read_tables(spark, data_dir, "ehr_records", "image_files"), model
    )
    samples = samples.select(
        *_RECORD_KEY,
        col("picture").isNotNull().alias("has_image"),
        "features",
        "picture",
    )
    return explain.with_gate_balance(scoring.score_samples(samples, model, ["gates"]))


def picture_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of image ablation on predicted risk for each disease grade."""
    model = load_served_model(spark, data_dir)
    samples = scoring.build_cohort_samples(
        *read_tables(spark, data_dir, "ehr_records", "image_files"), model, ["dr_grade"]
    )
    image_samples = samples.where(col("picture").isNotNull()).select(
        "dr_grade", "features", "picture"
    )
    return explain.picture_effect(
        scoring.score_with_image_ablation(image_samples, model), ["dr_grade"]
    )


def saliency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saliency map for each record's image and write the maps to a table."""
    records, image_files = read_tables(spark, data_dir, "ehr_records", "image_files")
    saliency_df = explain.cohort_saliency(
        records, image_files, load_served_model(spark, data_dir)
    )
    return write_table(saliency_df, new_temp_path(spark, "saliency"))


def saliency_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a heat map overlay for each accepted request and return its intensity levels, without the image."""
    requests = read_table(spark, data_dir, "risk_requests")
    model = load_served_model(spark, data_dir)
    return render_overlays(requests, model, new_temp_path(spark, "overlays"))[
        "overlays"
    ].drop("overlay")


def heat_map_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all request heat maps and return the aggregate saliency by eye region for high- and low-risk requests."""
    requests = read_table(spark, data_dir, "risk_requests")
    model = load_served_model(spark, data_dir)
    return write_request_heat_maps(requests, model, new_temp_path(spark, "heat"))[
        "atlas"
    ]


def request_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's risk, heat map, feature attributions and gate balance."""
    requests = read_table(spark, data_dir, "risk_requests")
    model = load_served_model(spark, data_dir)
    return explain_requests(requests, model, new_temp_path(spark, "explanations"))[
        "explanations"
    ]
