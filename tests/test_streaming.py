"""Streaming tests for restarts, failures, late data and duplicate deliveries. All requests and lines are synthetic."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pulseframe.schema import RECORD_COLUMNS
from pulseframe.screening.models import load_model
from pulseframe.sources.files import ARCHIVE_FOLDER
from pulseframe.sources.tables import table_path
from pulseframe.streaming import ingest, monitors, runtime, serving
from pulseframe.streaming.replay import replay
from tests.made_up_tables import csv_line
from tests.support import (
    FIXED_TIMESTAMP,
    make_request_body,
    line_rows,
    make_record,
    request_rows,
    write_parquet,
)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the inbox directory and reads that directory as a stream."""
    inbox_dir = tmp_path / "inbox"

    def add_file(table_name, rows):
        write_parquet(
            inbox_dir, table_name, rows, f"delivery-{len(list(inbox_dir.glob('*')))}"
        )
        return runtime.read_inbox(spark, str(inbox_dir), table_name)

    return add_file


def test_serving_deduplicates_requests_across_restarts(spark, odd_dir, deliver, output):
    model = load_model(spark, table_path(odd_dir, "saved_models"))
    requests = request_rows([make_request_body(), "{", make_request_body(weight=90)])
    for batch_rows in (requests[:2] * 2, requests):
        query = serving.serve(deliver("api_requests", batch_rows), model, output)
        query.awaitTermination()
    responses = serving.read_responses(spark, output).orderBy("request_id").collect()
    assert [(row.request_id, row.error_code) for row in responses] == [
        (0, None),
        (1, "body"),
        (2, None),
    ]
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in runtime.STATE_SETTINGS)


def test_batch_is_written_exactly_once_after_failure_between_table_writes(
    spark, deliver, output
):
    requests_df = (
        deliver("api_requests", request_rows(["a", "b", "c"]))
        .select("request_id")
        .dropDuplicates()
    )

    def start_query(extra_column):
        def build_outputs(batch_df):
            return {"first": batch_df, "second": batch_df.withColumn("x", extra_column)}

        return runtime.start_append_stream(requests_df, output, build_outputs, None)

    with pytest.raises(StreamingQueryException):
        start_query(F.raise_error("made-up outage").cast("int")).awaitTermination()
    assert runtime.read_appended(spark, f"{output}/first").count() == 3
    start_query(F.lit(1)).awaitTermination()
    for table_name in ("first", "second"):
        written_rows = runtime.read_appended(spark, f"{output}/{table_name}").collect()
        assert sorted(row.request_id for row in written_rows) == [0, 1, 2]


def test_resent_file_adds_no_records_but_quarantines_invalid_lines_again(
    spark, deliver, output
):
    lines = [
        *map(
            csv_line,
            [
                make_record(),
                make_record(id=None),
                make_record(gluc=2),
                make_record(height=17),
            ],
        ),
        "1,2,NA",
        "id,age",
    ]
    for first_id, file_name in ((0, "a.csv"), (100, "a_again.csv")):
        ingest.ingest_clean(
            deliver("patient_lines", line_rows(lines, file_name, first_id)), output
        ).awaitTermination()
    records = ingest.read_clean_records(spark, output).orderBy("id", "gluc").collect()
    assert [(row.id, row.gluc) for row in records] == [(None, 1), (1, 1), (1, 2)]
    quarantined_rows = (
        runtime.read_appended(spark, f"{output}/quarantine")
        .orderBy("line_id")
        .collect()
    )
    expected_per_file = [(lines[3], "implausible"), (lines[4], "malformed")]
    assert [
        (row.line_text, row.reason) for row in quarantined_rows
    ] == expected_per_file * 2


def test_late_request_updates_its_event_time_window(spark, deliver, output):
    def make_request(request_id, sent_offset, delay, body):
        return {
            "request_id": request_id,
            "sent_at": FIXED_TIMESTAMP + sent_offset,
            "received_at": FIXED_TIMESTAMP + sent_offset + delay,
            "body": body,
        }

    on_time_rows = [
        make_request(0, timedelta(), timedelta(hours=1), make_request_body()),
        make_request(1, timedelta(days=30), timedelta(), make_request_body()),
    ]
    for batch_rows in (
        on_time_rows,
        [
            make_request(2, timedelta(minutes=59), timedelta(days=31), "{"),
            on_time_rows[0],
        ],
    ):
        monitors.monitor_requests(
            deliver("api_requests", batch_rows), output
        ).awaitTermination()
    first_window, _ = (
        monitors.read_request_counts(spark, output)
        .orderBy("hour_start")
        .toArrow()
        .to_pylist()
    )
    assert [
        first_window[name]
        for name in ("hour_start", "requests", "accepted", "bad_body", "late")
    ] == [FIXED_TIMESTAMP, 2, 1, 1, 1]


def test_repeated_requests_are_deduplicated_before_shuffle(spark, deliver, output):
    query = monitors.monitor_requests(
        deliver(
            "api_requests", request_rows([make_request_body(weight="?"), None]) * 15_000
        ),
        output,
    )
    query.awaitTermination()
    (dedup_operator,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert monitors.read_request_counts(spark, output).first().requests == 2


def test_duplicate_malformed_lines_are_all_quarantined_and_bypass_state_store(
    spark, tmp_path, output
):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [",".join(RECORD_COLUMNS), *["1,2,NA"] * 3, *[csv_line(make_record())] * 2]
        )
    )
    query = ingest.ingest_clean(
        runtime.read_csv_inbox(spark, f"{tmp_path}/*.csv"), output
    )
    query.awaitTermination()
    assert (
        runtime.read_appended(spark, f"{output}/quarantine").collect()
        == [("a.csv", "1,2,NA", "malformed")] * 3
    )
    assert (
        ingest.read_clean_records(spark, output).count()
        == query.lastProgress.stateOperators[0].numRowsTotal
        == 1
    )


def test_reordered_columns_fail_stream_before_write(spark, tmp_path, output):
    header = ",".join(RECORD_COLUMNS).replace("smoke,alco", "alco,smoke")
    (tmp_path / "swapped.csv").write_text(f"{header}\n{csv_line(make_record())}")
    with pytest.raises(
        StreamingQueryException, match="swapped.csv must have the columns"
    ):
        ingest.ingest_clean(
            runtime.read_csv_inbox(spark, f"{tmp_path}/*.csv"), output
        ).awaitTermination()
    assert ingest.read_clean_records(spark, output).isEmpty()


def test_replay_reads_multi_file_table_in_place_regardless_of_file_age(
    spark, tmp_path, output
):
    paths = [
        write_parquet(
            tmp_path / "patients.parquet", "patients", [make_record(id=n)], f"part-{n}"
        )
        for n in range(5)
    ]
    os.utime(paths[0], (1e9, 1e9))

    def start_query(stream_df):
        return runtime.start_append_stream(
            stream_df.select("_metadata.file_path"),
            output,
            lambda batch_df: {"read": batch_df},
            None,
        )

    replay(spark, str(tmp_path), "patients", start_query)
    rows = runtime.read_appended(spark, f"{output}/read").collect()
    assert sorted(Path(row.file_path.removeprefix("file:")) for row in rows) == list(
        map(Path, paths)
    )
    assert len(list(Path(output, "read").glob("batch=*"))) == 3


def test_monitor_table_stays_bounded_across_batches_and_restarts(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runtime, "BATCHES_PER_SNAPSHOT", 2)
    for run_index, clinic_ids in enumerate([[1, 2], [2, 3, None, 3, 2]]):
        for file_index, clinic_id in enumerate(clinic_ids):
            write_parquet(
                tmp_path / "inbox",
                "patients",
                [make_record(clinic_id=clinic_id, height=1)],
                f"{run_index}-{file_index}",
            )
        stream_df = runtime.read_inbox(
            spark, f"{tmp_path}/inbox", "patients", files_per_batch=1
        )
        monitors.monitor_violations(stream_df, output).awaitTermination()
    counts = (
        monitors.read_violation_counts(spark, output)
        .select("clinic_id", "violations")
        .collect()
    )
    assert dict(counts) == {1: 1, 2: 3, 3: 2, None: 1}
    assert len(list(Path(output, runtime.UPDATED_TABLE).glob("*/slot=*"))) == 4
    first_run_paths = Path(output, runtime.UPDATED_TABLE).glob(
        f"*/{ARCHIVE_FOLDER}/*/slot=*"
    )
    assert sorted(
        spark.read.parquet(*map(str, first_run_paths))
        .select("batch")
        .distinct()
        .collect()
    ) == [(0,), (1,)]
