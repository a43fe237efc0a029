"""Helpers for building test inputs and comparing results."""

import math
import uuid

import duckdb
import pyarrow.parquet as pq
import pytest

from riskloom.arrow import create_small_dataframe
from riskloom.runtime import session_settings
from riskloom.sources.tables import SCHEMAS
from riskloom.spec import CLINICAL_FEATURE_SPEC, FORM_CHOICES, FORM_LIMITS, LABEL

NAN = math.nan
settings = session_settings


def fail_after_calls(monkeypatch, target, method_name, max_calls):
    """Patch a method to raise after ``max_calls`` calls, simulating an application crash."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) > max_calls:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
    return calls


def make_df(spark, schema, *rows):
    """Create a DataFrame from tuples matching a flat ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def table(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema; omitted columns are null."""
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def record(record_no, patient_id=None, label=0, **values):
    """Build a synthetic cohort row, with each measurement defaulting to its lower form limit."""
    defaults = {
        name: lower for name, (lower, _) in FORM_LIMITS.items()
    } | dict.fromkeys(CLINICAL_FEATURE_SPEC.flags, 0)
    keys = {
        "record_no": record_no,
        "patient_id": record_no if patient_id is None else patient_id,
    }
    return keys | {"dr_grade": 2 * label, LABEL: label} | defaults | values


def make_request(request_id, upload_bytes, **values):
    """Build a synthetic form submission with valid defaults."""
    defaults = {
        name: upper for name, (_, upper) in (FORM_LIMITS | FORM_CHOICES).items()
    }
    return (
        {
            "request_id": request_id,
            "upload_name": "eye.png",
            "upload_bytes": upload_bytes,
        }
        | defaults
        | values
    )


def stored(data_dir, name):
    """Read the named Parquet table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *key_cols):
    """Collect rows into a dict indexed by ``key_cols``, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_backing_table(df):
    """Return the full Parquet table backing a query result, and the job's output directory."""
    table_dir = df.inputFiles()[0].rpartition("/")[0].partition("/file_format=")[0]
    return df.sparkSession.read.parquet(table_dir), table_dir.rpartition("/")[0]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match, ignoring row order and comparing numbers within ``tolerance``."""

    def sort_key(row):
        exact_values = [
            str(value) for value in row.values() if not isinstance(value, (float, list))
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(left) == list(right)
        for name, value in left.items():
            if value != right[name]:
                assert value == pytest.approx(
                    right[name], rel=tolerance, abs=tolerance
                ), (name, left, right)


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of every stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
