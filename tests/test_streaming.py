"""Tests that streaming jobs produce the same tables however the input is batched and recover from mid-batch failures."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from riskloom.queries import streams, streams_sql
from riskloom.sources.tables import BYTES_PER_BATCH_SETTING, read_table, stream_table
from riskloom.streaming import monitoring
from riskloom.streaming.job import KEY_RETENTION_SETTING, build_deduplication_job
from tests import brute_force
from tests.brute_force import decode_picture
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_by_key,
    run_sql,
    settings,
    stored,
)


@pytest.fixture
def rough_ride(spark, tiny, tmp_path):
    """Yield a runner that streams a table out of order in three files and injects one failure after a batch write.

    With ``repeat``, the first file's rows are redelivered at the end, after their keys have expired from the state store.
    """

    def run(table_name, job_factory, repeat=False):
        rows = pq.read_table(f"{tiny}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        parts = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
        input_dir.mkdir()

        def build_job():
            return job_factory(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1),
                str(tmp_path / "out"),
            )

        def write_and_crash(batch, batch_id):
            failing_job.write(batch, batch_id)
            raise InterruptedError

        pq.write_table(rows.take(parts[0]), input_dir / "0.parquet")
        build_job().catch_up()
        for file_no, part in enumerate(parts[1:] + repeat * parts[:1], 1):
            pq.write_table(rows.take(part), input_dir / f"{file_no}.parquet")
        failing_job = build_job()
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            replace(failing_job, write=write_and_crash).catch_up()
        return build_job().catch_up()

    with settings(spark, {KEY_RETENTION_SETTING: "1 millisecond"}):
        yield run


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        collect_dicts(df.select(*expected.column_names)), expected.to_pylist()
    )


def assert_verdicts(df, data_dir):
    actual = collect_by_key(df, "request_id")
    reference_model = brute_force.ReferenceModel.stored(data_dir)
    assert set(actual) == {
        row["request_id"] for row in stored(data_dir, "risk_requests")
    }
    for request in stored(data_dir, "risk_requests"):
        status = brute_force.request_status(request)
        expected = [None, None, None]
        if status == "scored":
            risk = reference_model.score(
                decode_picture(request["upload_bytes"])[1],
                brute_force.request_to_record(request),
            )["y_prob"]
            band = "low" if risk < 0.4 else "medium" if risk < 0.6 else "high"
            expected = [risk, "HIGH" if risk >= 0.5 else "LOW", band]
        row = actual[request["request_id"]]
        assert row["status"] == status
        assert [row["y_prob"], row["verdict"], row["risk_band"]] == approx(
            expected, abs=1e-5
        )


@pytest.mark.parametrize(
    ("source", "job", "name", "sql", "repeat"),
    [
        (
            "predictions",
            monitoring.track_metrics,
            "metrics",
            streams_sql.RUNNING_METRICS,
            False,
        ),
        (
            "predictions",
            monitoring.track_daily_scores,
            "daily",
            streams_sql.DAILY_SCORES,
            False,
        ),
        (
            "step_outputs",
            monitoring.track_epoch_loss,
            "losses",
            streams_sql.EPOCH_LOSSES,
            True,
        ),
        (
            "trial_scalars",
            monitoring.watch_trials,
            "status",
            streams_sql.STALLED_TRIALS,
            True,
        ),
    ],
    ids=["metrics", "daily", "losses", "status"],
)
def test_monitoring_jobs_match_reference_sql(
    tiny, rough_ride, source, job, name, sql, repeat
):
    assert_matches_sql(rough_ride(source, job, repeat)[name], tiny, sql)


def test_late_score_does_not_overwrite_newer_score(spark, tiny, rough_ride):
    records = read_table(spark, tiny, "ehr_records")
    tables = rough_ride(
        "predictions",
        lambda df, output_dir: monitoring.track_latest_risk(df, records, output_dir),
        repeat=True,
    )
    assert_matches_sql(tables["register"], tiny, streams_sql.LATEST_RISKS)


def test_verdicts_for_edge_case_requests(spark, odd):
    assert_verdicts(streams.request_score_stream(spark, odd), odd)


def test_backlog_is_processed_in_bounded_batches_with_single_state_store(
    spark, tiny, tmp_path
):
    rows = pq.read_table(f"{tiny}/step_outputs.parquet")
    input_dir = tmp_path / "step_outputs.parquet"
    input_dir.mkdir()
    for file_no, part in enumerate([rows[:60], rows[40:], rows[:10]]):
        pq.write_table(part, input_dir / f"{file_no}.parquet")
    with settings(spark, {BYTES_PER_BATCH_SETTING: 100}):
        losses = streams.epoch_loss_stream(spark, str(tmp_path))
    assert_matches_sql(losses, tiny, streams_sql.EPOCH_LOSSES)
    checkpoint_dir = (
        Path(losses.inputFiles()[0].removeprefix("file:")).parents[2] / "progress"
    )
    assert (
        len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3
        and len(list(checkpoint_dir.glob("state/[0-9]*"))) == 1
    )


def test_state_stays_bounded_over_100_batches_and_late_duplicates_are_dropped(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for file_no in range(100):
        keys = [*range(50 * file_no, 50 * file_no + 50), 0, 7 * file_no, 50 * file_no]
        pq.write_table(pa.table({"key": keys}), tmp_path / "in" / f"{file_no}.parquet")
    stream_df = (
        spark.readStream.schema("key long")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "in"))
    )
    output_rows = []
    with settings(
        spark,
        {KEY_RETENTION_SETTING: "1 millisecond", "spark.sql.shuffle.partitions": 1},
    ):
        job = build_deduplication_job(
            stream_df,
            ["key"],
            lambda batch, _: output_rows.extend(batch.collect()),
            {},
            str(tmp_path / "out"),
        )
        query = job.start()
        query.awaitTermination()

    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        query.lastProgress.batchId == 99
        and max(state.numRowsTotal for state in states) <= 3 * 52
    )
    assert "rocksdbSstFileSize" in states[-1].customMetrics
    assert sorted(row["key"] for row in output_rows) == list(range(5000))
    assert len(list((tmp_path / "out/keys").iterdir())) <= 8
