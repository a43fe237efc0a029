"""Tests for gradients, stopping criteria and end-to-end training."""

import math
import os
import subprocess
import sys
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from riskloom.cli import main
from riskloom.operators.scoring import build_cohort_samples, score_samples
from riskloom.operators.synthetic import generate_cohort
from riskloom.queries import cohort
from riskloom.runtime import ROWS_PER_TASK_SETTING, saving_behind
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.support import collect_dicts, collect_by_key, stored

TEST_SPLIT_FILTER = "split_name = 'test'"


def held_out_auc(predictions):
    rows = collect_dicts(predictions.where(TEST_SPLIT_FILTER))
    return brute_force.auc(
        [row["y_true"] for row in rows], [row["y_prob"] for row in rows]
    )


def make_synthetic_records(spark, size):
    return generate_cohort(spark, size).withColumn("record_no", col("patient_id"))


def assert_reproduces_training_predictions(tables, records, files, model):
    """Assert that scoring raw records and files with the saved model reproduces the training job's predictions."""
    scored = collect_by_key(
        score_samples(build_cohort_samples(records, files, model), model, ["y_probs"]),
        "record_no",
    )
    for row in collect_dicts(tables["predictions"]):
        assert row["y_prob"] == approx(
            scored[row["record_no"]]["y_probs"][model.labels.index(row["label"])],
            abs=1e-4,
        )


def test_training_is_deterministic_across_cluster_configs_and_arrow_batch_sizes(
    spark, tiny, tmp_path
):
    input_args = [
        "--cohort",
        f"{tiny}/ehr_records.parquet",
        "--pictures",
        f"{tiny}/image_files.parquet",
    ]
    train_args = [
        "train",
        *input_args,
        "--registry",
        tiny,
        "--max-epochs",
        "2",
        "--cell-rows",
        "8",
        "--out",
    ]
    main([*train_args, f"{tmp_path}/here"])
    spark_conf = {
        "master": "local[2]",
        "ui.enabled": False,
        "sql.shuffle.partitions": 3,
    }
    spark_conf |= {
        "sql.execution.arrow.maxRecordsPerBatch": 7,
        "riskloom.rowsPerTask": 60,
    }
    submit_args = " ".join(
        f"--conf spark.{name}={value}" for name, value in spark_conf.items()
    )
    environment = os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"}
    command = [sys.executable, "-m", "riskloom", *train_args, f"{tmp_path}/there"]
    subprocess.run(
        command, env=environment, cwd=Path(__file__).parents[1], check=True, timeout=900
    )
    expected, actual = (
        collect_by_key(spark.read.parquet(f"{tmp_path}/{run}/predictions"), "record_no")
        for run in ("here", "there")
    )
    assert expected == actual


def test_async_save_skips_stale_values_writes_latest_and_propagates_errors(spark):
    saved = []
    with saving_behind(
        spark, lambda value: time.sleep(1) or saved.append(value)
    ) as submit:
        for value in range(10):
            submit(value)
    assert saved[-1] == 9 and saved == sorted(saved) and len(saved) < 10
    with pytest.raises(ZeroDivisionError), saving_behind(
        spark, lambda value: 1 / value
    ) as submit:
        submit(0)


def make_onnx_average_pool():
    """Build a serialized ONNX model for 32x32 average pooling from hand-encoded protobuf fields."""

    def encode_field(field_number, *parts):
        if isinstance(parts[0], int):
            return b"".join(bytes([field_number << 3, value]) for value in parts)
        return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    ints_attribute_type = bytes([0xA0, 0x01, 7])
    attributes = (
        encode_field(
            5, encode_field(1, name), encode_field(8, 32, 32), ints_attribute_type
        )
        for name in (b"kernel_shape", b"strides")
    )
    node = encode_field(
        1,
        encode_field(1, b"x"),
        encode_field(2, b"y"),
        encode_field(4, b"AveragePool"),
        *attributes,
    )
    float_tensor_type = encode_field(2, encode_field(1, encode_field(1, 1)))
    graph = encode_field(
        7,
        node,
        encode_field(2, b"g"),
        encode_field(11, encode_field(1, b"x"), float_tensor_type),
        encode_field(12, encode_field(1, b"y"), float_tensor_type),
    )
    return encode_field(1, 8) + graph + encode_field(8, encode_field(2, 13))
