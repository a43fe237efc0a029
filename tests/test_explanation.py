"""Tests for feature attributions and saliency maps against numerical gradients of the reference model."""

import numpy as np
import pytest
from pytest import approx
from riskloom.operators import skew
from riskloom.plans.scoring import explain_requests, render_overlays
from riskloom.queries import explanation
from riskloom.sources.tables import read_table
from riskloom.spec import CLINICAL_FEATURE_SPEC
from tests import brute_force
from tests.brute_force import decode_picture
from tests.support import collect_by_key, settings, stored


@pytest.fixture(scope="module")
def plain(tiny):
    return brute_force.ReferenceModel.stored(tiny)


@pytest.fixture(scope="module")
def attributions(spark, tiny):
    """Return each record's 17 attributions in feature order, keyed by record number."""
    rows = collect_by_key(
        explanation.feature_attributions(spark, tiny), "record_no", "feature"
    )
    assert len(rows) == 17 * len(stored(tiny, "ehr_records"))
    return {
        record_no: np.array(
            [
                rows[record_no, name]["attribution"]
                for name in CLINICAL_FEATURE_SPEC.features
            ]
        )
        for record_no, _ in rows
    }


@pytest.fixture(scope="module")
def accepted(spark, tiny):
    """Return the pixels and encoded form fields of each accepted request, keyed by request ID."""
    rows = (
        row
        for row in stored(tiny, "risk_requests")
        if brute_force.request_status(row) == "scored"
    )
    return {
        row["request_id"]: (
            decode_picture(row["upload_bytes"])[1],
            brute_force.request_to_record(row),
        )
        for row in rows
    }


def test_attributions_estimate_expected_gradients(tiny, plain, attributions):
    records = stored(tiny, "ehr_records")
    errors = [
        attributions[row["record_no"]] - plain.attributions(row)
        for row in records[::10]
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 0.01
    baseline_prob = plain.run(
        plain.backbone_map(None).mean(axis=0), plain.tensors["background"]
    )["y_prob"].mean()
    residuals = [
        attributions[row["record_no"]].sum()
        - plain.score(None, row)["y_prob"]
        + baseline_prob
        for row in records
    ]
    assert np.mean(np.abs(residuals)) < 0.03


def test_top_attributions_rank_features_by_magnitude(spark, tiny, plain, attributions):
    actual = collect_by_key(
        explanation.top_attributions(spark, tiny), "record_no", "rank_no"
    )
    assert len(actual) == 15 * len(attributions)
    for record in stored(tiny, "ehr_records"):
        entries = zip(
            CLINICAL_FEATURE_SPEC.features,
            plain.features(record),
            attributions[record["record_no"]],
        )
        for rank, (name, scaled, value) in enumerate(
            sorted(entries, key=lambda e: (-abs(e[2]), e[0]))[:15], 1
        ):
            raw = None if brute_force.is_missing(record[name]) else record[name]
            expected = [
                record["record_no"],
                rank,
                name,
                raw,
                scaled,
                value,
                "raises" if value > 0 else "lowers",
            ]
            assert list(actual[record["record_no"], rank].values()) == approx(expected)


def test_global_importance(spark, tiny, attributions):
    by_feature = dict(
        zip(CLINICAL_FEATURE_SPEC.features, np.array(list(attributions.values())).T)
    )
    actual = collect_by_key(explanation.global_importance(spark, tiny), "rank_no")
    for rank, name in enumerate(
        sorted(by_feature, key=lambda name: -abs(by_feature[name]).mean()), 1
    ):
        expected = [
            name,
            len(attributions),
            abs(by_feature[name]).mean(),
            by_feature[name].mean(),
            rank,
        ]
        assert list(actual[rank].values()) == approx(expected)


@pytest.mark.parametrize("broadcast_limit", [10**5, 3])
def test_saliency_maps(spark, tiny, plain, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_limit)
    actual = collect_by_key(explanation.saliency_maps(spark, tiny), "record_no")
    pixels = brute_force.pixels_by_name(tiny)
    record_image_pairs = [
        (row, brute_force.find_image_name(tiny, row["patient_id"]))
        for row in stored(tiny, "ehr_records")
    ]
    readable_pairs = [
        (row, name) for row, name in record_image_pairs if pixels.get(name) is not None
    ]
    assert {record_no: row["image_file"] for record_no, row in actual.items()} == {
        row["record_no"]: name for row, name in readable_pairs
    }
    for row, name in readable_pairs[::6]:
        assert actual[row["record_no"]]["saliency"] == approx(
            plain.saliency(pixels[name], row), abs=1e-3
        )


def test_explain_requests(spark, tiny, model, plain, accepted, tmp_path):
    tables = explain_requests(
        read_table(spark, tiny, "risk_requests"), model, str(tmp_path)
    )
    actual = collect_by_key(tables["explanations"], "request_id")
    errors = []
    assert actual == collect_by_key(
        explanation.request_explain(spark, tiny), "request_id"
    ) and set(actual) == set(accepted)
    for request_id, (pixels, record) in accepted.items():
        row, expected = actual[request_id], plain.score(pixels, record)
        image_pct = 100 / (
            1 + expected["gates"][128:].mean() / expected["gates"][:128].mean()
        )
        assert row["y_prob"] == approx(expected["y_prob"], rel=1e-5)
        assert (row["image_pct"], row["clinical_pct"]) == approx(
            (image_pct, 100 - image_pct), rel=1e-5
        )
        assert row["saliency"] == approx(plain.saliency(pixels, record), abs=1e-3)
        assert (
            row["top_feature"]
            == CLINICAL_FEATURE_SPEC.features[np.argmax(np.abs(row["attributions"]))]
        )
        errors.append(row["attributions"] - plain.attributions(record))
    assert np.sqrt(np.mean(np.square(errors))) < 0.01
    assert tables["top_features"].count() == 15 * len(accepted)
    statuses = {
        row["request_id"]: brute_force.request_status(row)
        for row in stored(tiny, "risk_requests")
    }
    assert sorted(tables["quarantine"].collect()) == sorted(
        pair for pair in statuses.items() if pair[1] != "scored"
    )


def test_saliency_overlays(spark, tiny, model, plain, accepted, tmp_path):
    tables = render_overlays(
        read_table(spark, tiny, "risk_requests"), model, str(tmp_path)
    )
    written = collect_by_key(tables["overlays"], "request_id")
    actual = collect_by_key(explanation.saliency_overlays(spark, tiny), "request_id")
    assert set(actual) == set(written) == set(accepted)
    for request_id, (pixels, record) in accepted.items():
        row, expected = actual[request_id], brute_force.overlay(
            pixels, plain.saliency(pixels, record)
        )
        assert (
            abs(
                decode_picture(written[request_id]["overlay"])[1].transpose(2, 0, 1)
                - expected
            ).max()
            <= 1
        )
        quadrant_means = [
            expected[0, y : y + 112, x : x + 112].mean()
            for y in (0, 112)
            for x in (0, 112)
        ]
        assert list(row.values())[1:6] == approx(
            [224, 224, *expected.mean(axis=(1, 2))], abs=0.1
        )
        assert row["quadrant_red"] == approx(quadrant_means, abs=0.1)
