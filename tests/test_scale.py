"""Tests that query plans scale to large and skewed data."""

import re
import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskloom import runtime
from riskloom.kernels.encoders import ExternalEncoder
from riskloom.kernels.png import encode_png
from riskloom.operators import ranking, skew
from riskloom.operators.scoring import build_cohort_samples
from riskloom.queries import cohort, evaluation, preparation, runs
from riskloom.sources.deliveries import parse_lines, get_rejected_lines
from riskloom.sources.scratch import ScratchDir
from riskloom.sources.tables import read_table, read_tables
from tests.support import executed_plan, make_df, record, settings, table

LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    return (
        df.withColumn("partition", spark_partition_id())
        .toPandas()["partition"]
        .value_counts(normalize=True)
        .max()
    )


@pytest.mark.parametrize(
    "query",
    [
        cohort.cohort_range_audit,
        cohort.grade_distribution,
        preparation.batch_assign,
        preparation.balanced_resample,
        preparation.split_summary,
        evaluation.roc_curve_points,
        evaluation.average_precision_ranking,
        evaluation.subgroup_fairness_gaps,
        runs.epoch_selection,
    ],
)
def test_tabular_queries_avoid_python_udfs_global_windows_and_cross_joins(
    spark, tiny, sliced, query
):
    plan = executed_plan(query(spark, tiny))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) )", plan
    )


def test_ranking_large_models_uses_one_scan_with_predicate_pushdown_and_column_pruning(
    spark, tiny, sliced, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda counts: materialized_dfs.append(counts) or runtime.materialize(counts),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = "".join(
            map(
                executed_plan,
                [evaluation.roc_auc_by_model(spark, tiny), *materialized_dfs],
            )
        )
    assert plan.count("FileScan") == 1 and "_slice" in plan
    assert "LessThanOrEqual(y_prob,1.0)" in plan
    assert "ReadSchema: struct<model_id:bigint,y_true:int,y_prob:double>" in plan


def test_filter_does_not_reparse_lines(spark, tiny):
    rejected = get_rejected_lines(parse_lines(read_table(spark, tiny, "ehr_csv_lines")))
    assert executed_plan(rejected).count("regexp_extract_all") == 1


def test_large_scan_does_not_shuffle_image_bytes(spark, tiny, model):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 128}):
        plan = executed_plan(
            build_cohort_samples(
                *read_tables(spark, tiny, "ehr_records", "image_files"), model
            )
        )
    decode_subplan = plan[plan.index("MapInArrow") : plan.rindex("file_bytes")]
    assert "FileScan" in decode_subplan and "Exchange" not in decode_subplan


@pytest.mark.parametrize("broadcast_limit", [10**5, 3])
def test_encodes_only_selected_images_in_batches(
    spark, model, monkeypatch, tmp_path, broadcast_limit
):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_limit)

    def fake_backbone(tensors):
        (tmp_path / uuid.uuid4().hex).write_text(str(len(tensors)))
        return np.zeros((len(tensors), 1280, 1, 1))

    png_bytes = encode_png(np.zeros((2, 2, 3), np.uint8))
    names = [
        f"{patient}.{extension}"
        for patient in range(600)
        for extension in ("jpg", "png")
    ]
    files = make_df(
        spark,
        "file_name string, file_bytes binary",
        *((name, png_bytes) for name in names),
    )
    records = table(spark, "ehr_records", [record(n, n % 300) for n in range(400)])
    samples = build_cohort_samples(
        records, files, replace(model, external=ExternalEncoder(fake_backbone, 1280))
    )
    assert {row["image_file"] for row in samples.collect()} == set(names[:600:2])
    batch_sizes = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert 300 <= sum(batch_sizes) <= 320 and len(batch_sizes) < 30


@pytest.mark.parametrize("broadcast_limit", [10**5, 3])
def test_deduplication_shuffles_only_rows_with_duplicate_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_limit)
    deduplicated = skew.deduplicate_wide_rows(
        spark.range(1100).selectExpr("id % 1000 AS key", "'wide' AS content"), "key"
    )
    assert sorted(row["key"] for row in deduplicated.collect()) == list(range(1000))
    assert "Exchange" not in executed_plan(deduplicated).partition("LeftAnti")[0]


def test_ranking_spreads_skewed_model_across_partitions(spark):
    scores = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, id % 900, -1) AS model_id",
        "int(id % 2) AS y_true",
        "0.25 + id * 1e-13 AS y_prob",
    )
    with settings(spark, LARGE_TABLE_CONF | {runtime.ROWS_PER_TASK_SETTING: 2000}):
        assert (
            max_partition_fraction(ranking.rank_scores(scores, ["model_id"]).rows)
            < 0.25
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, how):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("int(id) AS key", "-id AS value")
    with settings(spark, LARGE_TABLE_CONF):
        joined = skew.lookup_join(skewed_df, lookup_df, ["key"], how)
        baseline = skewed_df.join(lookup_df, "key", how)
        assert max_partition_fraction(joined) < 0.25 < max_partition_fraction(baseline)
        assert (
            joined.count() == baseline.count() and joined.exceptAll(baseline).isEmpty()
        )


def test_filter_by_keys_uses_bloom_filter_above_broadcast_limit(spark):
    df = spark.range(-10_000, 1000)
    assert skew.filter_by_keys(df, col("id"), spark.range(995, 2000)).count() == 5
    matched_ids = skew.filter_by_keys(
        df, col("id"), spark.range(600_000).selectExpr("int(id)")
    ).toPandas()["id"]
    assert (matched_ids >= 0).sum() == 1000 and (matched_ids < 0).sum() < 200


def test_scratch_dir_is_deleted_on_context_exit(spark):
    with ScratchDir(spark, "test") as scratch:
        file = Path(scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_python_udfs_are_created_only_in_module_that_ships_package():
    modules = Path(runtime.__file__).parent.rglob("*.py")
    udf_modules = [
        path.name
        for path in modules
        if re.search(r"InArrow\(|InPandas\(|udf\([^)]", path.read_text("utf-8"))
    ]
    assert udf_modules == ["arrow.py"]


def test_temp_paths_use_session_checkpoint_dir(spark, tmp_path):
    assert runtime.new_temp_path(spark, "job") != runtime.new_temp_path(spark, "job")

    def make_cluster_session(checkpoint_dir):
        """Return a stub of a SparkSession running on a cluster."""
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert runtime.new_temp_path(make_cluster_session(str(tmp_path)), "job").startswith(
        f"{tmp_path}/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_cluster_session(None))
