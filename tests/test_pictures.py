"""Tests for the image table jobs, checked against reference implementations."""

import colorsys
import math
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from riskloom.functions.pictures import file_extension, parse_patient_id, file_stem
from riskloom.kernels import pixels as px
from riskloom.kernels.png import encode_png
from riskloom.operators import pictures
from riskloom.plans.pictures import store_images
from riskloom.sources.files import read_picture_folder
from tests import brute_force
from tests.support import (
    collect_dicts,
    make_df,
    collect_by_key,
    record,
    collect_stage_metrics,
    stored,
    table,
    read_backing_table,
)

FILES_SCHEMA = "file_name string, file_bytes binary"
NOISE_IMAGE = np.random.default_rng(0).integers(0, 256, (300, 41, 3), np.uint8)
IDENTITY_AUGMENTATION = {
    "crop_top": 16,
    "crop_left": 16,
    "flip_horizontal": False,
    "flip_vertical": False,
}
IDENTITY_AUGMENTATION |= dict.fromkeys(
    ("rotation_deg", "hue_shift", "shift_x", "shift_y"), 0.0
)
IDENTITY_AUGMENTATION |= dict.fromkeys(("erase_share", "erase_x", "erase_y"), 0.0)
IDENTITY_AUGMENTATION |= dict.fromkeys(
    ("brightness", "contrast", "saturation", "zoom", "erase_aspect"), 1.0
)


def pair_rows_with_pixels(data_dir, df):
    """Pair each result row with its file's pixels, asserting that the result covers exactly the readable files."""
    actual = collect_by_key(df, "file_name")
    expected = {
        name: pixels
        for name, pixels in brute_force.pixels_by_name(data_dir).items()
        if pixels is not None
    }
    assert set(actual) == set(expected)
    return [(actual[name], pixels) for name, pixels in expected.items()]


def means(row):
    return [row["red_mean"], row["green_mean"], row["blue_mean"]]


def unpack_tensor(data):
    return np.frombuffer(data, "<f4").reshape(3, 224, 224)


def test_parses_file_names(spark):
    expected = {
        "12.jpg": ("12", "jpg", 12),
        "-3.png": ("-3", "png", -3),
        "012.jpg": ("012", "jpg", None),
        "12.JPG": ("12", "JPG", None),
        "12.jpg\n": ("12", "jpg\n", None),
        "12.jpg.bak": ("12.jpg", "bak", None),
        f"{2**64}.png": (str(2**64), "png", None),
        "notes": ("notes", "", None),
        ".png": ("", "png", None),
    }
    names = make_df(spark, "file_name string", *((name,) for name in expected))
    assert {
        row[0]: row[1:]
        for row in names.select(
            "file_name", file_stem(), file_extension(), parse_patient_id()
        ).collect()
    } == expected


def test_first_candidate_file_is_selected_even_if_unreadable(spark):
    valid = encode_png(NOISE_IMAGE)
    corrupt = b"made up: not a picture"
    contents = {
        "1.png": valid,
        "1.jpeg": corrupt,
        "2.png": corrupt,
        "2.jpg": valid,
        "3.JPG": valid,
    }
    files = make_df(spark, FILES_SCHEMA, *contents.items())
    records = table(
        spark, "ehr_records", [record(1), record(2), record(3), record(4, patient_id=2)]
    )
    joined = pictures.attach_images(records, pictures.map_images(files))
    actual = joined.select(
        "record_no", "n_candidates", "image_file", pictures.image_status(), "height"
    )
    assert sorted(actual.collect()) == [
        (1, 2, "1.jpeg", "unreadable", None),
        (2, 2, "2.jpg", "ok", 300),
        (3, 0, None, "missing", None),
        (4, 2, "2.jpg", "ok", 300),
    ]


def test_decodes_directory_to_table_and_quarantines_unreadable_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "œil 1+2 %.jpg").write_bytes(encode_png(NOISE_IMAGE))
    (tmp_path / "in" / "cut.png").write_bytes(encode_png(NOISE_IMAGE)[:-1])
    (tmp_path / "in" / "empty é.png").write_bytes(b"")
    files = read_picture_folder(spark, str(tmp_path / "in"))
    tables = store_images(pictures.decode_pictures(files), str(tmp_path / "out"))
    (row,) = collect_dicts(tables["pictures"].where(pictures.is_readable()))
    assert (row["file_name"], row["file_format"], row["pixels"]) == (
        "œil 1+2 %.jpg",
        "png",
        NOISE_IMAGE.tobytes(),
    )
    assert sorted(tables["quarantine"].collect()) == [
        ("cut.png", "unreadable"),
        ("empty é.png", "unreadable"),
    ]


def assert_writes_without_buffering(spark, operator, output_dir):
    """Assert that no task allocates execution memory to buffer or sort the images it writes."""
    files = make_df(
        spark,
        FILES_SCHEMA,
        ("1.png", encode_png(NOISE_IMAGE)),
        ("2.png", b"made up"),
        ("3.png", encode_png(NOISE_IMAGE)),
    )
    stages = collect_stage_metrics(
        spark, lambda: store_images(operator(files.coalesce(1)), str(output_dir))
    )
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert {path.name for path in output_dir.glob("pictures/*=*")} == {
        "file_format=png",
        "file_format=unreadable",
    }


def test_enhanced_images_are_written_without_buffering(spark, tmp_path):
    assert_writes_without_buffering(spark, pictures.enhance_pictures, tmp_path)


def test_decoded_images_are_written_without_buffering_or_pixel_column_statistics(
    spark, tmp_path
):
    assert_writes_without_buffering(spark, pictures.decode_pictures, tmp_path / "mixed")
    files = make_df(spark, FILES_SCHEMA, ("1.png", encode_png(NOISE_IMAGE[:2, :2])))
    store_images(pictures.decode_pictures(files), str(tmp_path / "one"))
    (parquet_file,) = tmp_path.glob("one/pictures/*/*.parquet")
    columns = pq.read_metadata(parquet_file).row_group(0).to_dict()["columns"]
    assert [
        column["path_in_schema"] for column in columns if not column["is_stats_set"]
    ] == ["pixels"]


@pytest.mark.parametrize(("height", "width"), [(1, 1), (2, 7), (20, 20), (300, 41)])
def test_enhance_matches_reference_at_any_size(height, width):
    pixels = NOISE_IMAGE[:height, :width]
    assert np.array_equal(px.enhance(pixels), brute_force.enhance_contrast(pixels)[0])
    assert (px.enhance(np.full_like(pixels, 201)) == 128).all()


def read_stored_values(result, data_dir, column):
    """Return the expanded tensor a query stored for each file, asserting that unreadable files were quarantined."""
    stored_df, output_dir = read_backing_table(result)
    unreadable = {
        name
        for name, pixels in brute_force.pixels_by_name(data_dir).items()
        if pixels is None
    }
    assert (
        set(
            collect_by_key(
                result.sparkSession.read.parquet(f"{output_dir}/quarantine"),
                "file_name",
            )
        )
        == unreadable
    )
    expanded_df = pictures.expand_tensors(stored_df, column)
    return {
        row["file_name"]: unpack_tensor(row[column])
        for row in collect_dicts(expanded_df.where(pictures.is_readable()))
    }


def assert_compact_form_is_lossless(spark, operator, column, **options):
    """Assert that the compact form round-trips and stays within its size limit.

    Allowing for a small overhead, the limit is the raw pixel size for a small image and the tensor size for a large one.
    """
    large_image = np.random.default_rng(1).integers(0, 256, (500, 450, 3), np.uint8)
    contents = {
        "small.png": encode_png(NOISE_IMAGE),
        "large.png": encode_png(large_image),
        "broken.png": b"made up",
    }
    files = make_df(spark, FILES_SCHEMA, *contents.items())
    max_bytes = {"small.png": NOISE_IMAGE.size, "large.png": 4 * 3 * 224 * 224}
    compact_df = operator(files, compact=True, **options)
    full_df = operator(files, **options)
    assert collect_by_key(
        pictures.expand_tensors(compact_df, column), "file_name"
    ) == collect_by_key(full_df, "file_name")
    rows = collect_by_key(compact_df, "file_name")
    assert all(
        len(rows[name][f"compact_{column}"]) < size + 1000
        for name, size in max_bytes.items()
    )


def test_compact_augmented_tensors(spark):
    assert_compact_form_is_lossless(
        spark, pictures.augment_pictures, "tensor", enhance=True
    )


def test_compact_restored_images(spark):
    assert_compact_form_is_lossless(spark, pictures.model_views, "restored")


def test_compact_tensors_with_enhancement_and_custom_transform(spark):
    preprocess_options = {"enhance": True, "transform": lambda pixels: pixels[::-1, 1:]}
    assert_compact_form_is_lossless(
        spark, pictures.preprocess_pictures, "tensor", **preprocess_options
    )


def test_full_tensors_round_trip_with_enhancement_and_custom_transform(spark):
    files = make_df(spark, FILES_SCHEMA, ("noise.png", encode_png(NOISE_IMAGE)))
    tensors = pictures.preprocess_pictures(
        files, enhance=True, transform=lambda pixels: 255 - pixels
    )
    transformed = 255 - brute_force.enhance_contrast(NOISE_IMAGE)[0]
    assert np.allclose(
        unpack_tensor(tensors.first()["tensor"]),
        brute_force.to_tensor(transformed),
        atol=1e-5,
    )
    restored = unpack_tensor(pictures.denormalize_tensors(tensors).first()["restored"])
    assert np.allclose(restored, brute_force.centre_crop(transformed), atol=1e-5)


def test_augmentation_parameters_follow_expected_distributions(spark):
    names = spark.range(20_000).selectExpr("concat(id, '.png') AS file_name")
    plans = (
        names.select(pictures.augmentation_plan().alias("plan"))
        .select("plan.*")
        .toPandas()
        .astype(float)
    )
    ranges = {
        "crop_top": (0, 32),
        "crop_left": (0, 32),
        "rotation_deg": (-15, 15),
        "zoom": (0.95, 1.05),
    }
    ranges |= {
        "brightness": (0.7, 1.3),
        "contrast": (0.7, 1.3),
        "saturation": (0.8, 1.2),
    }
    ranges |= dict.fromkeys(("hue_shift", "shift_x", "shift_y"), (-0.05, 0.05))
    for name, (low, high) in ranges.items():
        assert low <= plans[name].min() and plans[name].max() <= high
        quartiles = plans[name].quantile([0, 0.25, 0.5, 0.75, 1]).to_numpy()
        assert quartiles == approx(np.linspace(low, high, 5), abs=(high - low) / 50)
    erase_fractions = plans["erase_share"][plans["erase_share"] > 0]
    rates = [
        plans["flip_horizontal"].mean(),
        plans["flip_vertical"].mean(),
        len(erase_fractions) / len(plans),
    ]
    assert (
        rates == approx([0.5, 0.2, 0.1], abs=0.015)
        and erase_fractions.between(0.02, 0.08).all()
    )
    assert abs(plans.corr().to_numpy() - np.eye(plans.shape[1])).max() < 0.035


def test_each_augmentation_step_matches_reference():
    pixels = NOISE_IMAGE[:30, :30]
    crop = brute_force.centre_crop(pixels)
    grey = np.tensordot([0.299, 0.587, 0.114], crop, 1)
    shifted = np.pad(crop, ((0, 0), (0, 0), (7, 0)))[:, :, :224]
    cases = [
        ({}, crop),
        ({"flip_horizontal": True, "flip_vertical": True}, crop[:, ::-1, ::-1]),
        ({"rotation_deg": 90.0}, np.rot90(crop, axes=(1, 2))),
        ({"brightness": 1.3}, (1.3 * crop).clip(0, 1)),
        ({"contrast": 0.7}, 0.7 * crop + 0.3 * grey.mean()),
        ({"saturation": 0.8}, 0.8 * crop + 0.2 * grey),
        ({"shift_x": 7 / 224}, shifted),
        ({"zoom": 2.0}, crop[:, 56:168, 56:168].repeat(2, axis=1).repeat(2, axis=2)),
    ]
    for overrides, expected in cases:
        assert np.allclose(
            px.denormalise(px.augment(pixels, IDENTITY_AUGMENTATION | overrides)),
            expected,
            atol=1e-5,
        ), overrides

    assert np.allclose(
        px.denormalise(px.augment(pixels, IDENTITY_AUGMENTATION | {"crop_top": 20}))[
            :, :-4
        ],
        crop[:, 4:],
        atol=1e-5,
    )
    hue_shifted = px.denormalise(
        px.augment(pixels, IDENTITY_AUGMENTATION | {"hue_shift": -0.05})
    )
    for i in range(224):
        hue, *rest = colorsys.rgb_to_hsv(*crop[:, i, i])
        assert hue_shifted[:, i, i] == approx(
            colorsys.hsv_to_rgb((hue - 0.05) % 1, *rest), abs=1e-4
        )
    corner_erase = {
        "erase_share": 0.08,
        "erase_aspect": 3.3,
        "erase_x": 0.999,
        "erase_y": 0.999,
    }
    erased = px.augment(pixels, IDENTITY_AUGMENTATION | corner_erase)
    assert (erased == 0).mean() == approx(0.08, abs=0.002) and erased[0, -1, -1] == 0


def test_augment_peak_memory_is_bounded():
    tracemalloc.start()
    tensor = px.augment(NOISE_IMAGE[:30, :30], IDENTITY_AUGMENTATION)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 5 * tensor.nbytes
