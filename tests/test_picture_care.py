"""Tests for near-duplicate image detection, quality screening, the bucketed store and distributed file listing."""

import math
import os
import random
import re
import statistics
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, substring_index
from pytest import approx

from riskloom.arrow import create_small_dataframe
from riskloom.cli import main
from riskloom.kernels.png import encode_png
from riskloom.operators.groups import find_connected_components
from riskloom.operators.lookalikes import with_near_duplicate_groups
from riskloom.operators.picture_store import ImageStore
from riskloom.operators.pictures import decode_pictures, filter_patient_files
from riskloom.plans.pictures import load_quality_limits, screen_images
from riskloom.plans.scoring import score_cohort
from riskloom.queries import preparation
from riskloom.sources.files import read_picture_folder
from tests import brute_force
from tests.support import (
    collect_dicts,
    executed_plan,
    make_df,
    collect_by_key,
    record,
    settings,
    stored,
    table,
)
from tests.test_scale import max_partition_fraction

FILES_SCHEMA = "file_name string, file_bytes binary"


def make_synthetic_image(seed, side=256):
    """Generate a smooth random RGB image."""
    coarse = np.random.default_rng(seed).uniform(30, 225, (3, 20, 20))
    weights = brute_force.axis_weights(20)[
        np.linspace(0, 255, side).round().astype(int)
    ]
    return (weights @ coarse @ weights.T).transpose(1, 2, 0).round().astype(np.uint8)


def encode_jpeg(spark, pixels):
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode_png(pixels))
    )
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpeg", out)
    return bytes(out.toByteArray())


def reference_perceptual_hash(pixels):
    """Compute the difference hash of an image as a bit string.

    Upsampling 16x vertically and 17x horizontally aligns every grid cell to whole pixels.
    """
    height, width, _ = pixels.shape
    rows = (
        (pixels.astype(int) @ [299, 587, 114])
        .repeat(16, axis=0)
        .reshape(16, height, width)
        .sum(axis=1)
    )
    cells = rows.repeat(17, axis=1).reshape(16, 17, width).sum(axis=2).tolist()
    diffs = (
        Fraction(row[i] - row[i + 1], 1000 * height * width)
        for row in cells
        for i in range(16)
    )
    return "".join(str(int(diff > 2)) for diff in diffs)


def reference_duplicate_groups(hashes):
    """Map each ID to the minimum ID in its connected component by comparing all pairs of integer hashes."""
    groups = {}
    for min_id in sorted(hashes):
        stack = [] if min_id in groups else [min_id]
        while stack:
            groups[node := stack.pop()] = min_id
            neighbors = [
                key
                for key, bits in hashes.items()
                if key not in groups and (bits ^ hashes[node]).bit_count() <= 4
            ]
            groups |= dict.fromkeys(neighbors, min_id)
            stack += neighbors
    return groups


def test_cohort_is_split_by_near_duplicate_group(spark, odd):
    actual = collect_by_key(preparation.picture_grouped_split(spark, odd), "patient_id")
    records = sorted(stored(odd, "ehr_records"), key=lambda row: -row["record_no"])
    labels = {row["patient_id"]: row["complication_label"] for row in records}
    pixels = {
        key: brute_force.pixels_by_name(odd).get(brute_force.find_image_name(odd, key))
        for key in labels
    }
    hashes = {
        patient: reference_perceptual_hash(image)
        for patient, image in pixels.items()
        if image is not None
    }
    groups = {key: key for key in labels} | reference_duplicate_groups(
        {key: int(bits, 2) for key, bits in hashes.items()}
    )
    sizes = Counter(groups.values())
    splits = {group: actual[group]["split_name"] for group in sizes}
    expected = {
        key: [key, hashes.get(key), group, sizes[group], splits[group]]
        for key, group in groups.items()
    }
    assert {key: list(row.values()) for key, row in actual.items()} == expected

    counts = Counter(splits.values())
    n_test = math.ceil(15 * len(sizes) / 100)
    assert (counts["test"], counts["val"]) == (
        n_test,
        math.ceil(15 * (len(sizes) - n_test) / 85),
    )
    n_test_positives = sum(
        labels[group] for group, split in splits.items() if split == "test"
    )
    assert (
        abs(
            n_test_positives
            - n_test * sum(labels[group] for group in sizes) / len(sizes)
        )
        < 1
    )


def test_near_duplicate_grouping_handles_dense_clusters_chains_and_exact_duplicates(
    spark,
):
    rng, hashes = random.Random(0), []

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(256), count))

    hashes += [flip_random_bits(0, rng.randrange(2, 5)) for _ in range(150)] + [
        rng.getrandbits(256)
    ] * 200
    for step in range(150):
        hashes.append(flip_random_bits(hashes[-1], 5 if step % 40 == 0 else 4))
    hashes = dict(zip(rng.sample(range(-(2**40), 2**40), len(hashes)), hashes))
    rows = [
        {"key": key, "bits": np.frombuffer(bits.to_bytes(32, "big"), np.int64)}
        for key, bits in hashes.items()
    ]
    with settings(spark, {"spark.riskloom.rowsPerTask": 20}):
        hashes_df = create_small_dataframe(
            spark, [*rows, {"key": 2**50}], "key bigint, bits array<bigint>"
        )
        actual = dict(
            with_near_duplicate_groups(hashes_df, "key")
            .select("key", "group_id")
            .collect()
        )
    assert actual == reference_duplicate_groups(hashes) | {2**50: 2**50}


def test_connected_components_merges_long_chains_across_tasks(spark):
    ids = random.Random(0).sample(range(1000), 60)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:]) if pair[0] != ids[44]]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 12}):
        actual = dict(
            find_connected_components(
                make_df(spark, "node long, lowest long", *edges)
            ).collect()
        )
    assert actual == {
        node: min(component)
        for component in (ids[:45], ids[45:])
        for node in component
        if node != min(component)
    }


def test_image_failing_saved_quality_limits_is_scored_as_missing(
    spark, model, tmp_path
):
    images = [make_synthetic_image(seed) for seed in range(5)] + [
        make_synthetic_image(5) // 8,
        np.full((9, 9, 3), 140, np.uint8),
    ]
    files = make_df(
        spark,
        FILES_SCHEMA,
        *((f"{n}.png", encode_png(image)) for n, image in enumerate(images)),
        ("7.png", b""),
    )
    faults_by_file = dict(
        screen_images(files, str(tmp_path / "screen"))["review"]
        .select("file_name", "faults")
        .collect()
    )
    assert faults_by_file == {
        "5.png": ["dark", "flat", "blurred"],
        "6.png": ["flat", "blurred"],
        "7.png": ["unreadable"],
    }

    records = table(spark, "ehr_records", map(record, range(9)))
    limits = load_quality_limits(spark, str(tmp_path / "screen"))
    unscreened, screened = (
        collect_by_key(
            score_cohort(records, files, model, str(tmp_path / "scores"), run_limits)[
                "scores"
            ],
            "record_no",
        )
        for run_limits in (None, limits)
    )
    assert [screened[n]["image_status"] for n in range(4, 9)] == [
        "ok",
        "faulty",
        "faulty",
        "unreadable",
        "missing",
    ]
    assert [screened[n]["y_prob"] for n in range(9)] == approx(
        [unscreened[8 if n > 4 else n]["y_prob"] for n in range(9)]
    )
    assert unscreened[5]["y_prob"] != approx(unscreened[8]["y_prob"])


def test_embedded_icc_profile_does_not_change_pixel_values(spark):
    awt_color = spark._jvm.java.awt.color
    profile = b"ICC_PROFILE\0\1\1" + bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    untagged = encode_jpeg(spark, make_synthetic_image(0))
    tagged = (
        untagged[:20]
        + b"\xff\xff\xe2"
        + (len(profile) + 2).to_bytes(2, "big")
        + profile
        + untagged[20:]
    )
    first, second = collect_dicts(
        decode_pictures(
            make_df(spark, FILES_SCHEMA, ("eye", untagged), ("eye", tagged))
        )
    )
    assert first == second and first["file_format"] == "jpeg"


def get_exchange_columns(plan):
    """Return the names of all columns that are shuffled or broadcast in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return get_exchange_columns(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    columns = set(plan.schema().fieldNames()) if "Exchange" in node_type else set()
    return columns.union(
        *(
            get_exchange_columns(plan.children().apply(n))
            for n in range(plan.children().size())
        )
    )


def test_image_store_joins_600_000_skewed_records_without_shuffling_images(
    spark, tmp_path
):
    records = spark.range(600_000).selectExpr(
        "id AS record_no", "if(id % 3 = 0, 7, id % 3001) AS patient_id"
    )
    files = spark.range(3000).selectExpr(
        "id || '.png' AS file_name", "binary(repeat(id || ' ', 50)) AS picture"
    )
    ImageStore.build(files, records, str(tmp_path))
    assert len(list(tmp_path.glob("shelves/part-*"))) <= 8 + 32

    with ImageStore(str(tmp_path)).attached(records) as samples:
        image_patient_id = substring_index(col("picture").cast("string"), " ", 1)
        match_counts = samples.groupBy(image_patient_id == col("patient_id")).count()
        assert dict(match_counts.collect()) == {True: 600_000 - 132, None: 132}
        assert "picture" not in get_exchange_columns(
            match_counts._jdf.queryExecution().executedPlan()
        )
        assert (
            max_partition_fraction(
                samples.where("length(picture) > 0").select("record_no")
            )
            < 0.25
        )


def test_directory_is_listed_on_executors_and_only_selected_files_are_read(
    spark, tmp_path
):
    contents = {
        "1.jpg": b"first",
        "1.png": b"second",
        "2.png": b"",
        "100% ü+.gz": b"odd",
        ".hidden": b"",
        "_mark": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "inner").mkdir()
    files = read_picture_folder(spark, str(tmp_path))
    assert {
        row["file_name"]: row["file_bytes"] for row in collect_dicts(files)
    } == dict(list(contents.items())[:4])
    assert not files.inputFiles() and all(
        row["modified_at"] for row in collect_dicts(files)
    )
    assert not re.search("Python|Arrow", executed_plan(files.select("file_name")))

    png_files = read_picture_folder(spark, f"{tmp_path}/*.png")
    assert {
        row["file_name"]: row["file_bytes"] for row in collect_dicts(png_files)
    } == {"1.png": b"second", "2.png": b""}
    (tmp_path / "1.png").unlink()
    selected_files = filter_patient_files(
        files, table(spark, "ehr_records", [record(1)])
    )
    assert [row["file_bytes"] for row in collect_dicts(selected_files)] == [b"first"]


def test_directory_stream_emits_each_new_or_modified_file_once(spark, tiny, tmp_path):
    def ingest_files(batch_id, **files):
        for name, content in files.items():
            (tmp_path / "eyes" / name).write_bytes(content)
            os.utime(tmp_path / "eyes" / name, (0, 0))
        time.sleep(0.3)
        options = {
            "job": "backbone-cache",
            "pictures": tmp_path / "eyes",
            "registry": tiny,
            "settle": 0.1,
        }
        main(
            [
                "stream",
                "--out",
                str(tmp_path),
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        batch = spark.read.parquet(str(tmp_path / "cache")).where(
            f"_from_batch = {batch_id} AND batch_id = {batch_id}"
        )
        return sorted(map(tuple, batch.select("file_name", "readable").collect()))

    (tmp_path / "eyes").mkdir()
    png_bytes = encode_png(make_synthetic_image(0))
    assert ingest_files(0, a=png_bytes, b=b"") == [("a", True), ("b", False)]
    assert ingest_files(1, b=png_bytes, c=b"") == [("b", True), ("c", False)]
