"""Test streaming jobs across micro-batch boundaries, out-of-order data, duplicates and restarts."""

import random
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from careloom.operators.service.customers import latest_per_customer
from careloom.plans.directory import get_all_jobs
from careloom.plans.streams import jobs
from careloom.sources.sinks import UpsertTable
from careloom.sources.tables import SCHEMAS, load_table, stream_table
from careloom.streaming import runner
from careloom.streaming.monitors import TraceLatenessFilter
from careloom.streaming.upserts import (
    CurrentTickets,
    InvoiceRegister,
    LatestInteractions,
)
from tests.helpers import (
    assert_matches_sql,
    parse_timestamp,
    collect_by_key,
    collect_sorted_rows,
    settings,
    write_files,
    write_rows,
)
from tests.odd_tables import EdgeCaseTables


@contextmanager
def stopping_after_a_batch():
    """Fail the stream started in this context after it processes a batch but before the checkpoint commit."""
    original_start = runner.start

    def start_with_failure(stream, checkpoint, handle_batch, interval):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise InterruptedError

        return original_start(stream, checkpoint, handle_batch_then_fail, interval)

    with patch.object(runner, "start", start_with_failure), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        yield


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_latest_interaction", "cust_service_data"),
        ("stream_quality_monitor", "traces"),
        ("stream_trace_metrics", "traces"),
    ],
)
def test_stream_matches_batch_result_after_duplicates_and_crash(
    spark, data, workspace, tmp_path, name, table
):
    tables = EdgeCaseTables(seed=6).tables()
    rows = tables[table]
    landing_dir = tmp_path / "landing"
    data.put(**tables)

    def ingest(input_rows, file_number):
        write_rows(landing_dir / f"{file_number}.parquet", table, input_rows)
        return get_all_jobs()[name](spark, data.dir, workspace.root, str(landing_dir))

    ingest(random.Random(1).sample(rows, 50), 1)
    with stopping_after_a_batch():
        ingest(rows[60:], 2)
    assert_matches_sql(ingest(rows[:80], 3), name, data.dir)


def test_traces_written_before_crash_are_counted_exactly_once(spark, data, workspace):
    data.put(traces=EdgeCaseTables(seed=8).tables()["traces"])
    with patch.object(
        UpsertTable, "upsert", side_effect=InterruptedError
    ), pytest.raises(StreamingQueryException):
        jobs.stream_trace_metrics(spark, data.dir, workspace.root)
    assert_matches_sql(
        jobs.stream_trace_metrics(spark, data.dir, workspace.root),
        "stream_trace_metrics",
        data.dir,
    )


def test_running_stream_processes_new_files(spark, workspace, tmp_path):
    def write_landing_file(interaction_id):
        row = {"interaction_id": interaction_id, "name": "Kim"}
        write_rows(
            tmp_path / f"outgoing/{interaction_id}.parquet", "cust_service_data", [row]
        )
        (tmp_path / f"landing/{interaction_id}.parquet").hardlink_to(
            tmp_path / f"outgoing/{interaction_id}.parquet"
        )

    (tmp_path / "landing").mkdir()
    latest = LatestInteractions(workspace)
    query = latest.follow(
        stream_table(spark, f"{tmp_path}/landing", SCHEMAS["cust_service_data"]),
        "1 second",
    )
    try:
        for interaction_id in (1, 2):
            write_landing_file(interaction_id)
            # The first call may return based on a directory listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(latest.table.read(), "interaction_id") == [
                (interaction_id,)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name.startswith("stream_")]
)
def test_first_run_with_no_input_files_returns_empty_table(spark, data, tmp_path, name):
    (tmp_path / "landing").mkdir()
    assert (
        get_all_jobs()[name](
            spark, data.dir, landing_dir=f"{tmp_path}/landing"
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["stream_ticket_upsert", "stream_invoice_register"])
def test_backfill_resumes_after_crash_and_matches_batch_result(
    spark, data, workspace, name
):
    job = get_all_jobs()[name]
    data.put(**EdgeCaseTables(seed=7).tables())
    with stopping_after_a_batch():
        job(spark, data.dir, workspace.root)
    for _ in range(2):
        assert_matches_sql(job(spark, data.dir, workspace.root), name, data.dir)


@pytest.mark.parametrize("in_many_files", [False, True])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, workspace, tmp_path, in_many_files
):
    n_files = 3 * spark.sparkContext.defaultParallelism if in_many_files else 1
    spark.range(0, 1000, 1, n_files).write.parquet(f"{tmp_path}/table")
    batches = []
    stream_df = runner.replay_as_stream(
        workspace, "numbers", f"{tmp_path}/table", "id bigint", where=col("id") >= 100
    )
    query = runner.start(
        stream_df,
        workspace.path("checkpoint"),
        lambda df, _: batches.append(collect_sorted_rows(df)),
    )
    query.awaitTermination()

    assert sorted(row for batch in batches for row in batch) == [
        (row_id,) for row_id in range(100, 1000)
    ]
    assert len(batches) == 3
    assert (workspace.folder("numbers_backfill").latest() is None) == in_many_files


def test_ticket_upsert_updates_all_columns_and_ignores_stale_files(
    spark, data, workspace, tmp_path
):
    def make_ticket(status, resolved):
        return f"Ticket ID: T\nAgent ID: A-{status}\nStatus: {status}\nResolved: {resolved}\n---\nDESCRIPTION:\n---\nx"

    landing_dir = tmp_path / "landing"
    data.put(support_tickets=[{"ticket_id": "T", "status": "New"}])
    for files in (
        {"2025/1.txt": make_ticket("Closed", "2025-01-01 00:00:00")},
        {"2.txt": make_ticket("Open", ""), "3.txt": "junk"},
    ):
        current_df = jobs.stream_ticket_upsert(
            spark, data.dir, workspace.root, write_files(landing_dir, files)
        )
        assert collect_sorted_rows(current_df, "status", "source_path") == [
            ("Closed", "support_tickets/2025/1.txt")
        ]

    table = CurrentTickets(
        workspace, load_table(spark, data.dir, "support_tickets")
    ).table
    assert collect_sorted_rows(table.read(), "agent_id") == [("A-Closed",)]
    assert collect_sorted_rows(table.quarantine.read(), "path", "reason") == [
        ("support_tickets/3.txt", "no_description")
    ]


def test_invoice_files_are_counted_exactly_once(spark, data, workspace, tmp_path):
    landing_dir = tmp_path / "landing"
    for files, n_files in (
        ({"a.md": "Invoice number: 1"}, 1),
        ({"b.md": "Invoice number: 1", "c.md": "?"}, 2),
        ({}, 2),
    ):
        register_df = jobs.stream_invoice_register(
            spark, data.dir, workspace.root, write_files(landing_dir, files)
        )
        assert collect_by_key(register_df, "invoice_number", "n_files") == {
            "1": n_files
        }
    assert collect_sorted_rows(InvoiceRegister(workspace).quarantine.read()) == [
        ("invoice/c.md", "no_invoice_number")
    ]


def test_duplicate_trace_keeps_original_scores(spark, data, workspace, tmp_path):
    for run in (1, 2):
        write_rows(
            tmp_path / f"landing/{run}.parquet",
            "traces",
            [{"trace_id": 1}, {"trace_id": run}],
        )
        scores_df = jobs.stream_quality_monitor(
            spark, data.dir, workspace.root, f"{tmp_path}/landing", {"run": lit(run)}
        )
    assert collect_by_key(scores_df, "trace_id", "run") == {1: 1, 2: 2}


def test_windows_accept_late_traces_until_watermark_passes(
    spark, data, workspace, tmp_path
):
    def ingest(file_number, *traces):
        rows = [
            {
                "trace_id": trace_id,
                "ts": ts and parse_timestamp(ts if len(ts) == 10 else f"2025-05-{ts}"),
            }
            for trace_id, ts in traces
        ]
        write_rows(tmp_path / f"landing/{file_number}.parquet", "traces", rows)
        closed_df = jobs.stream_closed_windows(
            spark, data.dir, workspace.root, f"{tmp_path}/landing", lateness="1 day"
        )
        return collect_by_key(closed_df, "window_start", "n_requests")

    assert (
        ingest(1, (1, "01 10:10"), (2, "02 08:00"), (8, "2252-05-01"), (9, None)) == {}
    )
    window_counts = ingest(2, (1, "01 10:10"), (3, "01 10:20"), (4, "02 12:00"))
    assert window_counts == {
        parse_timestamp("2025-05-01 09:30"): 2,
        parse_timestamp("2025-05-01 10:00"): 2,
    }
    assert ingest(3, (1, "01 10:10"), (5, "01 10:15")) == window_counts
    quarantined_df = TraceLatenessFilter(workspace, "1 day").quarantine.read()
    assert collect_by_key(quarantined_df, "trace_id", "reason") == {
        5: "too_late",
        8: "in_future",
        9: "no_time",
    }


def test_latest_per_customer_supports_stateful_streaming(spark, workspace, tmp_path):
    updates = []
    for interaction_id, day in enumerate(["2025-05-02", "2025-05-01", "2025-05-03"]):
        row = {
            "interaction_id": interaction_id,
            "name": "Kim",
            "date_time": parse_timestamp(day),
        }
        write_rows(
            tmp_path / f"landing/{interaction_id}.parquet", "cust_service_data", [row]
        )
        latest_df = latest_per_customer(
            stream_table(spark, f"{tmp_path}/landing", SCHEMAS["cust_service_data"])
        )
        writer = latest_df.writeStream.foreachBatch(
            lambda df, _: updates.extend(collect_sorted_rows(df, "interaction_id"))
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = writer.trigger(availableNow=True).start(
                outputMode="update", checkpointLocation=workspace.root
            )
            query.awaitTermination()
    assert updates == [(0,), (0,), (2,)]
