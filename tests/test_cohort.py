"""Tests for cohort generation, ingestion and merging."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pytest import approx

from riskloom.functions.clinical import age_group
from riskloom.operators import profiling, synthetic
from riskloom.plans import cohort as jobs
from riskloom.queries import cohort
from riskloom.sources.deliveries import parse_lines
from riskloom.sources.files import read_csv, read_lines
from riskloom.sources.output import write_csv
from riskloom.sources.tables import COHORT_SCHEMA, GRADED_SCHEMA, read_table
from riskloom.spec import CLINICAL_FEATURE_SPEC, COHORT_COLUMNS, LABEL
from tests.brute_force import is_missing
from tests.support import (
    NAN,
    collect_dicts,
    make_df,
    collect_by_key,
    record,
    settings,
    stored,
    table,
)

NUMBERED_GRADED_SCHEMA = f"row_no bigint, {GRADED_SCHEMA}"


def make_csv_line(**fields):
    return ",".join(str((record(7) | fields)[name]) for name in COHORT_COLUMNS)


INVALID_NUMBERS = (
    "inf",
    "Infinity",
    "1.2d",
    "５２",
    "1e999",
    "0x1p3",
    "NAN",
    "null",
    "1 2",
    "\t3",
    ".",
    "1e",
    "1_0",
    '2"',
)

# Synthetic CSV lines, many deliberately malformed, mapped to the expected (outcome, reason, column_name).
EXPECTED_OUTCOMES = {
    "": ("skipped", None, None),
    "\r": ("skipped", None, None),
    ",".join(COHORT_COLUMNS) + "\r": ("skipped", None, None),
    make_csv_line(age=118) + "\r": ("accepted", None, None),
    " ": ("rejected", "field_count", None),
    make_csv_line() + ",": ("rejected", "field_count", None),
    make_csv_line() + ",1" * 50_000: ("rejected", "field_count", None),
    make_csv_line(hba1c="7,4"): ("rejected", "field_count", None),
    make_csv_line(hba1c='"7,4"'): ("rejected", "bad_value", "hba1c"),
    make_csv_line(hba1c='"' + '7""' * 50_000 + '"'): ("rejected", "bad_value", "hba1c"),
    make_csv_line(age="47.5", bmi="inf"): ("rejected", "bad_value", "age"),
    **{
        make_csv_line(age=text): ("rejected", "bad_value", "age")
        for text in ("52.00000000000000001", "1e-400", "525e-1")
    },
    **{
        make_csv_line(age=text): ("accepted", None, None)
        for text in ("5200e-2", ".52E2", "0e-400", "52." + "0" * 50)
    },
    make_csv_line(age=2**31): ("rejected", "bad_value", "age"),
    make_csv_line(patient_id=2**63): ("rejected", "bad_value", "patient_id"),
    make_csv_line(patient_id=f"{2**60}.5"): ("rejected", "bad_value", "patient_id"),
    make_csv_line(patient_id="", smoker="No"): ("rejected", "bad_value", "smoker"),
    make_csv_line(dr_grade="NA", complication_label=5): (
        "rejected",
        "missing_required",
        "dr_grade",
    ),
    make_csv_line(complication_label='""'): ("rejected", "missing_required", LABEL),
    make_csv_line(complication_label=2): ("rejected", "bad_label", LABEL),
    make_csv_line() + "\r\r": ("rejected", "bad_value", "rural_urban"),
    **{
        make_csv_line(bmi=text): ("rejected", "bad_value", "bmi")
        for text in INVALID_NUMBERS
    },
}


def test_parse_lines_assigns_expected_outcomes(spark):
    parsed = collect_by_key(
        parse_lines(
            make_df(spark, "line_text string", *((text,) for text in EXPECTED_OUTCOMES))
        ),
        "line_text",
    )
    assert {
        text: (row["outcome"], row["reason"], row["column_name"])
        for text, row in parsed.items()
    } == EXPECTED_OUTCOMES


def test_parse_lines_preserves_numeric_precision(spark):
    raw_values = {
        "patient_id": f"{2**63 - 1}.0",
        "age": " 5.2e1 ",
        "hba1c": ' "7.25" ',
        "bmi": "+.5E+2",
        "smoker": "nan",
    }
    (row,) = collect_dicts(
        parse_lines(
            make_df(
                spark, "line_text string", (make_csv_line(**raw_values, gender="-0."),)
            )
        )
    )
    assert [row[name] for name in ("outcome", *raw_values, "gender")] == [
        "accepted",
        2**63 - 1,
        52,
        7.25,
        50,
        None,
        0,
    ]


def test_ingest_deliveries_from_files_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        ",".join(COHORT_COLUMNS),
        *(make_csv_line(patient_id=line_no) for line_no in range(2, 300)),
        "broken on purpose",
    ]
    for name in ("a b+c.csv", "d.csv"):
        (tmp_path / "in" / name).write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_lines(spark, str(tmp_path / "in"))
    for _ in range(2):
        tables = jobs.ingest_deliveries(lines_df, str(tmp_path / "out"))
    assert Counter(
        row["line_no"] == row["patient_id"] for row in collect_dicts(tables["cohort"])
    ) == {True: 2 * 298}
    assert sorted(row[:3] for row in tables["quarantine"].collect()) == [
        (300, "a b+c.csv", "field_count"),
        (300, "d.csv", "field_count"),
    ]


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash",
        "carriage\r\nreturn",
        "#",
        "œil",
    ]
    rows = [(i, text, 0.1 * i) for i, text in enumerate(texts)]
    df = make_df(spark, "id bigint, text string, value double", *rows)
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(write_csv(df, str(tmp_path / "csv")).collect()) == df.collect()


def test_generated_cohort_matches_configured_distributions(spark):
    patients = synthetic.generate_cohort(spark, 60_000).toPandas()
    assert list(patients.columns) == list(COHORT_COLUMNS) and not patients.isna().any(
        axis=None
    )
    assert (patients[LABEL] == (patients["dr_grade"] >= 2)).all()
    rng = np.random.default_rng(0)
    for grade, rows in patients.groupby("dr_grade"):
        assert len(rows) / len(patients) == approx(
            synthetic.GRADE_PROBABILITIES[grade], abs=0.01
        )
        flag_probs = {
            name: base + slope * grade / 4
            for name, (base, slope) in synthetic.FLAG_DISTRIBUTIONS.items()
        }
        expected = {name: rng.random(10**6) < prob for name, prob in flag_probs.items()}
        for name, (
            base_mean,
            slope,
            std,
            *limits,
        ) in synthetic.MEASURE_DISTRIBUTIONS.items():
            mean = (
                0.62 * expected["systolic_bp"]
                if name == "diastolic_bp"
                else base_mean + slope * grade / 4
            )
            expected[name] = (
                rng.normal(mean, std, 10**6).clip(*limits).astype(rows[name].dtype)
            )
        for name, values in expected.items():
            assert rows[name].mean() == approx(
                values.mean(), abs=5 * values.std() / math.sqrt(len(rows))
            )
            assert rows[name].std() == approx(values.std(), rel=0.05)
        correlations = rows[list(CLINICAL_FEATURE_SPEC.features)].drop(
            columns="diastolic_bp"
        ).corr().to_numpy() - np.eye(16)
        assert abs(correlations).max() < 5 / math.sqrt(len(rows))


def test_generated_patient_depends_only_on_seed_and_id(spark, tiny):
    generated = sorted(cohort.cohort_generate(spark, tiny).collect())
    assert len(generated) == len(stored(tiny, "ehr_records"))
    assert (
        generated
        == sorted(synthetic.generate_cohort(spark, 1000).collect())[: len(generated)]
    )
    assert generated != sorted(
        synthetic.generate_cohort(spark, len(generated), seed=7).collect()
    )


def test_merge_copies_features_from_one_donor_of_same_grade(spark, odd):
    graded = sorted(stored(odd, "graded_images"), key=lambda row: row["row_no"])
    donors = {row["record_no"]: row for row in stored(odd, "ehr_records")}
    merged = collect_by_key(cohort.graded_cohort_merge(spark, odd), "patient_id")
    assert set(merged) == {
        index for index, row in enumerate(graded) if row["diagnosis"] is not None
    }
    for index, row in merged.items():
        grade, donor = graded[index]["diagnosis"], donors[row["donor_record_no"]]
        assert (row["id_code"], row["dr_grade"], row[LABEL]) == (
            graded[index]["id_code"],
            grade,
            grade >= 2,
        )
        assert donor["dr_grade"] == grade or grade not in range(5)
        assert all(
            row[name] == (None if is_missing(donor[name]) else donor[name])
            for name in CLINICAL_FEATURE_SPEC.features
        )


def test_merge_graded_from_csv_files(spark, tiny, tmp_path):
    (tmp_path / "graded.csv").write_text(
        "id_code,diagnosis\nfirst,2.0\nsecond,\nthird,0\n"
    )
    donors = [
        make_csv_line(patient_id=1, age="52.0", bmi="nan", dr_grade=2),
        make_csv_line(patient_id=2, age=61),
    ]
    (tmp_path / "donors.csv").write_text("\n".join([",".join(COHORT_COLUMNS), *donors]))
    tables = jobs.merge_graded(
        read_csv(
            spark, str(tmp_path / "graded.csv"), GRADED_SCHEMA, number_as="row_no"
        ),
        read_csv(
            spark, str(tmp_path / "donors.csv"), COHORT_SCHEMA, number_as="record_no"
        ),
        read_table(spark, tiny, "image_files"),
        str(tmp_path / "out"),
    )
    merged_df = tables["cohort"].select(
        "patient_id", "id_code", "donor_record_no", "age", "bmi"
    )
    assert sorted(merged_df.collect()) == [
        (0, "first", 1, 52, None),
        (2, "third", 2, 61, 16),
    ]
    assert tables["quarantine"].select("patient_id", "reason").collect() == [
        (1, "no_diagnosis")
    ]
    assert sorted(tables["report"].collect()) == [
        ("0", 1, 0, 0),
        ("2", 1, 1, 1),
        ("all", 2, 0.5, 1),
    ]


def test_read_csv_raises_on_malformed_value(spark, tmp_path):
    (tmp_path / "graded.csv").write_text("id_code,diagnosis\nfirst,2.5\n")
    with pytest.raises(PySparkException, match="diagnosis cannot be: 2.5"):
        read_csv(spark, str(tmp_path / "graded.csv"), GRADED_SCHEMA).collect()


def test_age_groups_include_upper_bound(spark):
    expected = {
        0: None,
        1: "<45",
        45: "<45",
        46: "45-60",
        60: "45-60",
        61: ">60",
        100: ">60",
        101: None,
        None: None,
    }
    assert (
        dict(
            make_df(spark, "age int", *((age,) for age in expected))
            .select("age", age_group())
            .collect()
        )
        == expected
    )


def test_profiling_handles_empty_cohort_and_all_missing_column(spark):
    assert profiling.cohort_summary(table(spark, "ehr_records", [])).collect() == [
        (0, 0, 0, None, 0, 0)
    ]
    empty_audit_df = profiling.audit_ranges(table(spark, "ehr_records", [])).drop(
        "feature"
    )
    assert empty_audit_df.collect() == 17 * [(0, 0, 0, 0, None, None)]
    missing_bmi_df = table(
        spark, "ehr_records", [record(1, bmi=NAN), record(2, bmi=None)]
    )
    audit = collect_by_key(profiling.audit_ranges(missing_bmi_df), "feature")
    assert list(audit["bmi"].values()) == ["bmi", 2, 0, 0, 0, None, None]
