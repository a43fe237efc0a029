"""Jobs that score cohorts and form submissions and explain the model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, size

from riskloom.kernels.pixels import CROP_SIZE
from riskloom.model import RiskModel
from riskloom.operators import explain
from riskloom.operators.encoding import encode_saliency_codes
from riskloom.operators.pictures import is_readable
from riskloom.operators.profiling import raw_features
from riskloom.operators.quality import QualityLimits
from riskloom.operators.requests import ACCEPTED, refusals, request_inputs, with_status
from riskloom.operators.scoring import (
    build_clinical_samples,
    build_cohort_samples,
    score_samples,
)
from riskloom.operators.skew import deduplicate_wide_rows
from riskloom.operators.uncertainty import with_uncertainty
from riskloom.runtime import (
    run_concurrently,
    materialize,
    get_parallelism,
    repartition_if_small,
)
from riskloom.sources.output import OutputWriter, Tables
from riskloom.spec import SEED


def score_cohort(
    records: DataFrame,
    files: DataFrame,
    model: RiskModel,
    out_dir: str,
    screen: QualityLimits | None = None,
) -> Tables:
    """Write per-record ``scores`` and a ``report`` of record and patient counts by image status.

    A record whose image fails the quality limits in ``screen`` is scored on its clinical features only.
    """
    writer = OutputWriter(out_dir)
    scores = writer.table(
        "scores",
        score_samples(
            build_cohort_samples(records, files, model, screen=screen), model
        ),
    )
    counts = count("*").alias("n_records"), count_distinct("patient_id").alias(
        "n_patients"
    )
    writer.table("report", scores.groupBy("image_status").agg(*counts))
    return writer.tables


def explain_cohort(
    records: DataFrame,
    files: DataFrame,
    model: RiskModel,
    out_dir: str,
    seed: int = SEED,
    full_size: bool = False,
) -> Tables:
    """Write each record's ``attributions``, ``top_features`` and ``saliency``, and a feature importance ``report``.

    If ``full_size`` is set, each saliency row also includes its 224x224 ``heat_map``.
    """
    key_cols = ["record_no"]
    writer = OutputWriter(out_dir)
    samples = build_clinical_samples(
        records, model, [*key_cols, raw_features(model.spec).alias("raw")]
    )
    attributed = materialize(
        explain.attribute_features(samples, model, *key_cols, seed=seed)
    )
    attributions = explain.attribution_rows(attributed, key_cols, model.spec)
    saliency = explain.cohort_saliency(records, files, model)
    run_concurrently(
        records.sparkSession,
        lambda: writer.table("attributions", attributions),
        lambda: writer.table(
            "top_features", explain.top_attributions(attributed, key_cols, model.spec)
        ),
        lambda: writer.table("report", explain.global_importance(attributions)),
        lambda: writer.table(
            "saliency", explain.with_heat_maps(saliency) if full_size else saliency
        ),
    )
    return writer.tables


def explain_requests(
    requests: DataFrame, model: RiskModel, out_dir: str, seed: int = SEED
) -> Tables:
    """Write ``explanations`` and ``top_features`` for accepted requests, and rejected ones to ``quarantine``."""
    validated = materialize(
        with_status(
            encode_saliency_codes(
                _deduplicated_inputs(requests, model), model, "upload_bytes"
            )
        )
    )
    accepted = repartition_if_small(
        validated.where(col("status") == ACCEPTED).drop("status")
    )
    saliency = explain.with_saliency(accepted, model)
    attributed = materialize(
        explain.attribute_features(saliency, model, "request_id", seed=seed)
    )

    scored = explain.with_gate_balance(
        score_samples(attributed.drop("raw"), model, ["y_prob", "gates"])
    )
    explanations = scored.select(
        "request_id", "y_prob", "image_pct", "clinical_pct", "saliency", "attributions"
    )
    top_feature = explain.by_strength(model.spec)[0]["feature"]
    writer = OutputWriter(out_dir)
    run_concurrently(
        requests.sparkSession,
        lambda: writer.table(
            "explanations", explanations.withColumn("top_feature", top_feature)
        ),
        lambda: writer.table(
            "top_features",
            explain.top_attributions(attributed, ["request_id"], model.spec),
        ),
        lambda: writer.table("quarantine", refusals(validated)),
    )
    return writer.tables


def render_overlays(requests: DataFrame, model: RiskModel, out_dir: str) -> Tables:
    """Overlay each accepted request's heat map on its image and write the PNG to ``overlays``, keyed by request ID."""
    valid_inputs = _deduplicated_inputs(requests, model).where(size("faults") == 0)
    overlays = (
        explain.saliency_overlays(
            valid_inputs.select("request_id", "features", "upload_bytes"),
            model,
            "upload_bytes",
        )
        .where(is_readable())
        .drop("features", "file_format")
        .withColumns({"height": lit(CROP_SIZE), "width": lit(CROP_SIZE)})
    )
    writer = OutputWriter(out_dir)
    writer.table("overlays", overlays)
    return writer.tables


def write_request_heat_maps(
    requests: DataFrame, model: RiskModel, out_dir: str
) -> Tables:
    """Write full-size ``heat_maps`` and a per-verdict ``atlas`` for accepted requests, and ``quarantine`` the rest.

    The heat maps are losslessly compressed; use ``explain.expand_heat_maps`` to decompress them.
    """
    inputs = _deduplicated_inputs(requests, model).drop("raw")
    writer = OutputWriter(out_dir)
    validated = materialize(
        with_status(explain.scored_saliency(inputs, model, "upload_bytes")).drop(
            "features"
        )
    )
    accepted = validated.where(col("status") == ACCEPTED).drop("status")
    run_concurrently(
        requests.sparkSession,
        lambda: writer.table(
            "heat_maps", explain.with_heat_maps(accepted, compact=True)
        ),
        lambda: writer.table(
            "atlas",
            explain.heat_atlas(accepted, "verdict").withColumnRenamed(
                "n_maps", "n_requests"
            ),
        ),
        lambda: writer.table("quarantine", refusals(validated)),
    )
    return writer.tables


def score_with_intervals(
    records: DataFrame,
    files: DataFrame,
    model: RiskModel,
    out_dir: str,
    seed: int = SEED,
    screen: QualityLimits | None = None,
) -> Tables:
    """Write each record's risk score and Monte Carlo dropout uncertainty to ``risks``."""
    samples = build_cohort_samples(records, files, model, screen=screen).select(
        "record_no", "features", "picture"
    )
    # Each record needs over 100 forward passes, so even a small join result is worth repartitioning across all cores.
    repartitioned = samples.repartition(
        get_parallelism(records.sparkSession), "record_no"
    )
    return {
        "risks": OutputWriter(out_dir).table(
            "risks", with_uncertainty(repartitioned, model, "record_no", seed=seed)
        )
    }


def _deduplicated_inputs(requests: DataFrame, model: RiskModel) -> DataFrame:
    return request_inputs(deduplicate_wide_rows(requests, "request_id"), model)
