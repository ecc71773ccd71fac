"""Tests for datasets, scorers, judges and the trace archive. Questions, answers and verdicts are synthetic."""

import json
import math
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from careloom.operators.evaluation.datasets import EvalDatasets
from careloom.operators.monitoring.archive import TraceArchive
from careloom.plans.evaluation import jobs
from careloom.plans.monitoring import jobs as monitoring
from careloom.sources.sinks import UpsertTable
from careloom.sources.tables import load_table
from tests.helpers import (
    parse_timestamp,
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
    settings,
)


def record(record_id, version, question, day, **overrides):
    inputs = json.dumps({"question": question})
    updated_at = parse_timestamp(f"2025-05-{day:02d}")
    return (
        dict(
            record_id=record_id,
            dataset="d",
            version=version,
            inputs=inputs,
            updated_at=updated_at,
        )
        | overrides
    )


def test_dataset_versions_are_cumulative_and_immutable(data, workspace):
    datasets = EvalDatasets(workspace)
    v1_records = [
        record(1, 1, "a", 5, tags=["x"]),
        record(2, 1, "b", 5),
        record(3, 1, 7, 5),
        record(4, 1, "c", 5, inputs="{"),
    ]
    datasets.save(data.table("eval_records", v1_records))
    datasets.save(
        data.table(
            "eval_records",
            [
                *v1_records,
                record(5, 3, " A", 6),
                record(6, 3, "b", 4),
                record(7, 3, "c", 1),
            ],
        )
    )

    assert collect_by_key(
        datasets.load("d", 1), "question_key", "record_id", "tags"
    ) == {"a": (1, ["x"]), "b": (2, None)}
    assert collect_by_key(datasets.load("d", 3), "question_key", "record_id") == {
        "a": 5,
        "b": 2,
        "c": 7,
    }
    assert collect_sorted_rows(datasets.load_all(), "version", "record_id") == [
        (1, 1),
        (1, 2),
        (3, 2),
        (3, 5),
        (3, 7),
    ]
    assert collect_by_key(datasets.quarantine.read(), "record_id", "reason") == {
        3: "no_question",
        4: "malformed_inputs",
    }


def test_traces_to_eval_saves_good_traces_as_new_version_with_lineage(
    spark, data, workspace
):
    traces = [
        {
            "trace_id": 8,
            "question": "New?",
            "answer": "Yes. Really.",
            "retrieved": [{"doc_id": "KB-1"}],
        },
        {"trace_id": 9, "question": "Covered", "answer": "Yes."},
    ]
    feedback = [
        {"feedback_id": i, "trace_id": i, "reviewer_role": "user", "label": "good"}
        for i in (8, 9)
    ]
    data.put(
        traces=traces,
        trace_feedback=feedback,
        eval_records=[record(1, 4, "covered", 1)],
    )
    jobs.traces_to_eval(spark, data.dir, workspace.root, dataset="d")

    (saved,) = EvalDatasets(workspace).saves.read().collect()
    assert (saved.version, saved.source_trace_id, json.loads(saved.inputs)) == (
        5,
        8,
        {"question": "New?"},
    )
    expected = {
        "expected_answer": "Yes. Really.",
        "expected_facts": ["Yes.", "Really."],
        "expected_docs": ["KB-1"],
    }
    assert json.loads(saved.expectations) == expected


def test_eval_run_writes_pair_scores_and_version_summary(spark, data, workspace):
    traces = [
        {"trace_id": 1, "app_version": "v1", "question": "a b", "answer": "a"}
    ] * 2
    jobs.eval_run(
        spark,
        data.put(
            traces=traces, eval_records=[record(1, 1, "a b", 1), record(2, 6, "c", 1)]
        ),
        workspace.root,
    )
    assert collect_sorted_rows(
        workspace.read("eval_pair_scores"), "trace_id", "record_id", "relevance"
    ) == [(1, 1, 0.5)]
    assert set(
        collect_sorted_rows(
            workspace.read("eval_summary"), "dataset_version", "app_version", "n_pairs"
        )
    ) == {(6, "v1", 1)}


def test_custom_scorers_are_added_by_name(spark, data):
    data.put(traces=[{"trace_id": 1, "answer": "four", "latency_ms": 3000}])
    scores_df = jobs.eval_custom_scorers(spark, data.dir, {"length": length("answer")})
    assert collect_by_key(scores_df, "metric", "score") == {
        "fast": 1,
        "cites_source": 0,
        "guidelines": None,
        "length": 4,
    }


def test_labeling_queue_is_saved_with_retrieved_passages(spark, data, workspace):
    traces = [
        {"trace_id": 1, "answer": "a", "retrieved": [{"doc_id": "KB-1", "text": "a"}]}
    ] * 2
    jobs.labeling_queue(spark, data.put(traces=traces), workspace.root)
    assert collect_sorted_rows(
        workspace.read("labeling_queue"), "trace_id", "retrieved.doc_id"
    ) == [(1, ["KB-1"])]


def test_judge_prompt_includes_guidelines_and_verdicts_are_validated(
    spark, data, calls
):
    verdicts = {
        "fine": {"score": 5, "rationale": "Calm."},
        "wild": {"score": 9},
        "prose": "Looks good.",
    }
    traces = [
        {"trace_id": i, "question": "q", "answer": answer}
        for i, answer in enumerate([*verdicts, None])
    ]
    data.put(
        traces=traces * 2,
        eval_records=[
            record(1, 1, "q", 1, guidelines=[{"kind": "tone", "phrase": "calm"}])
        ],
    )
    judge = calls.backend("judge", lambda prompt: verdicts[prompt.split()[-1]])
    assert collect_sorted_rows(
        jobs.model_judge_scores(spark, data.dir, backend=judge)
    ) == [
        (0, 5, "Calm.", None),
        (1, None, None, "invalid_reply"),
        (2, None, None, "invalid_reply"),
        (3, None, None, "no_input"),
    ]
    assert ["- tone: calm" in prompt for prompt in calls.new_requests()] == [True] * 3


def test_learned_judge_meets_auc_threshold_and_is_deterministic(
    spark, sample_root, workspace
):
    rows = collect_sorted_rows(
        jobs.learned_answer_judge(spark, f"{sample_root}/sf0.1", workspace.root)
    )
    good_scores, bad_scores = (
        np.array([row[3] for row in rows if row[1:3] == ("test", label)])
        for label in ("good", "bad")
    )
    auc = np.mean(np.sign(good_scores[:, None] - bad_scores) + 1) / 2
    assert auc >= 0.7
    assert workspace.read("judge_quality").first().auc == pytest.approx(auc, abs=1e-3)
    assert all(0 <= p_good <= 1 for *_, p_good in rows)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            collect_sorted_rows(
                jobs.learned_answer_judge(spark, f"{sample_root}/sf0.1")
            )
            == rows
        )


def test_late_arriving_and_duplicate_traces_are_archived_once(spark, data, workspace):
    def make_trace(trace_id, day):
        return {
            "trace_id": trace_id,
            "ts": day and parse_timestamp(day),
            "spans": [{"step": "respond", "duration_ms": trace_id}],
        }

    archive = TraceArchive(workspace)
    archive.add(
        data.table("traces", [make_trace(1, "2025-05-01"), make_trace(2, None)]),
        "first",
    )
    archive.publish_in("observability")
    late_traces = [
        make_trace(1, "2025-05-01"),
        make_trace(2, None),
        make_trace(3, "2025-05-01"),
        make_trace(4, "2025-05-02"),
    ] * 2
    for run_id in ("second", "repeated"):
        archive.add(data.table("traces", late_traces), run_id)
    archive.publish_in("observability")

    archive_df = spark.table("observability.trace_archive")
    assert collect_by_key(archive_df, "trace_id", "run_id", "spans.duration_ms") == {
        1: ("first", [1]),
        2: ("first", [2]),
        3: ("second", [3]),
        4: ("second", [4]),
    }
    single_day_df = archive_df.filter(col("trace_date") == date(2025, 5, 1))
    assert collect_sorted_rows(single_day_df, "trace_id") == [(1,), (3,)]
    assert "PartitionFilters: [isnotnull(trace_date" in get_query_plan(
        single_day_df, "formatted"
    )
    with pytest.raises(ValueError, match="another trace archive"):
        monitoring.trace_archive(spark, data.dir, namespace="observability")


def test_approximate_weekly_metrics_are_within_tolerance(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    requests_by_week = {}
    for _, ts, user, latency in set(
        collect_sorted_rows(
            load_table(spark, data_dir, "traces"),
            "trace_id",
            "ts",
            "user_id",
            "latency_ms",
        )
    ):
        if ts is not None:
            requests_by_week.setdefault(ts.date() - timedelta(ts.weekday()), []).append(
                (user, latency)
            )

    estimates = collect_sorted_rows(monitoring.trace_metrics_approx(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (week, len(requests)) for week, requests in requests_by_week.items()
    )
    for week, _, n_users, *percentiles in estimates:
        assert n_users == pytest.approx(
            len({user for user, _ in requests_by_week[week]} - {None}), rel=0.05, abs=2
        )
        latencies = sorted(
            latency for _, latency in requests_by_week[week] if latency is not None
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            low = math.floor((quantile - 0.02) * len(latencies))
            high = math.ceil((quantile + 0.02) * len(latencies))
            assert (
                latencies[low] <= estimate <= latencies[min(high, len(latencies) - 1)]
            )


def test_daily_summaries_are_retained_after_source_traces_are_removed(
    spark, data, workspace
):
    monday, sunday = (
        {"trace_id": day, "ts": parse_timestamp(f"2025-05-{day}"), "user_id": 1}
        for day in (12, 18)
    )
    first_df = monitoring.trace_metrics_approx(
        spark, data.put(traces=[monday] * 2), workspace.root
    )
    assert collect_sorted_rows(first_df) == [
        (date(2025, 5, 12), 1, 1, None, None, None)
    ]
    second_df = monitoring.trace_metrics_approx(
        spark, data.put(traces=[sunday | {"latency_ms": 7}]), workspace.root
    )
    assert collect_sorted_rows(second_df) == [(date(2025, 5, 12), 2, 1, 7.0, 7.0, 7.0)]


def test_incremental_runs_for_same_day_count_each_trace_once(spark, data, workspace):
    def run_metrics(*trace_ids):
        traces = [
            {"trace_id": i, "ts": parse_timestamp("2025-05-12"), "user_id": i}
            for i in trace_ids
        ]
        return collect_sorted_rows(
            monitoring.trace_metrics_approx(
                spark, data.put(traces=traces), workspace.root
            ),
            "n_requests",
            "n_users",
        )

    assert run_metrics(1, 2, 3) == [(3, 3)]
    with patch.object(
        UpsertTable, "upsert", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_metrics(4)
    assert run_metrics(3, 5) == [(5, 5)]


def test_traces_to_eval_is_idempotent(spark, sample_dir, workspace):
    n_saved = jobs.traces_to_eval(spark, sample_dir, workspace.root).count()
    assert jobs.traces_to_eval(spark, sample_dir, workspace.root).isEmpty()
    assert EvalDatasets(workspace).saves.read().count() == n_saved > 0


def test_generated_answers_are_archived_scored_and_compared(spark, data, workspace):
    def make_record(record_id, dataset, question, **expectations):
        base_fields = {"record_id": record_id, "dataset": dataset, "version": record_id}
        return base_fields | {
            "inputs": json.dumps({"question": question}),
            "expectations": json.dumps(expectations),
        }

    filler_articles = [
        {"article_id": f"KB-9{i}", "body": "the filler"} for i in range(20)
    ]
    data.put(
        knowledge_base=[
            {"article_id": "KB-1", "body": "Intro. Restart the router twice."},
            *filler_articles,
        ],
        eval_records=[
            make_record(
                1,
                "a",
                "Router down?",
                expected_facts=["restart twice"],
                expected_docs=["KB-1"],
            ),
            make_record(2, "a", "zzz"),
            make_record(3, "b", " ROUTER down?", expected_docs=["KB-2"]),
        ],
    )
    for app_version in ("old", "new"):
        scores_df = jobs.answer_and_evaluate(
            spark, data.dir, workspace.root, app_version
        )
        assert collect_sorted_rows(scores_df.drop("trace_id")) == [
            (
                "a",
                "router down?",
                2,
                1,
                app_version,
                "Restart the router twice.",
                "KB-1#0",
                0.5,
                1.0,
                0.5,
                1.0,
            ),
            ("a", "zzz", 2, 2, app_version, None, "", None, None, None, None),
            (
                "b",
                "router down?",
                3,
                3,
                app_version,
                "Restart the router twice.",
                "KB-1#0",
                None,
                1.0,
                0.5,
                0.0,
            ),
        ]
    archive_df = (
        TraceArchive(workspace, "answer_traces")
        .table.read()
        .drop("run_id", "trace_date")
    )
    assert archive_df.dtypes == load_table(spark, data.dir, "traces").dtypes
    assert archive_df.dropna(subset="ts").select("trace_id").distinct().count() == 6

    archive_kwargs = {"output_dir": workspace.root, "archive": "answer_traces"}
    pair_counts = set(
        collect_sorted_rows(
            jobs.eval_run(spark, data.dir, **archive_kwargs),
            "dataset",
            "app_version",
            "n_pairs",
        )
    )
    assert pair_counts == {
        ("a", "old", 3),
        ("a", "new", 3),
        ("b", "old", 2),
        ("b", "new", 2),
    }
    assert collect_sorted_rows(
        jobs.version_compare(spark, data.dir, "old", "new", **archive_kwargs), "n_ties"
    ) == [(1,), (1,)]


def test_passage_ranker_beats_retrieval_order_on_held_out_questions(
    spark, sample_root, workspace
):
    ranked_df = jobs.learned_passage_ranker(
        spark, f"{sample_root}/sf0.1", workspace.root
    )
    assert collect_sorted_rows(
        ranked_df, "trace_id", "new_rank"
    ) == collect_sorted_rows(ranked_df, "trace_id", "position")
    n_records, baseline_score, reranked_score = workspace.read("ranker_quality").first()
    assert n_records >= 80 and reranked_score > baseline_score + 0.02


def test_passage_ranker_preserves_order_without_training_data(spark, data):
    eval_record = {
        "record_id": 5,
        "dataset": "a",
        "version": 1,
        "inputs": '{"question": "q"}',
    }
    retrieved = [{"doc_id": "A"}, None, {"doc_id": "B", "text": "q"}]
    traces = [{"trace_id": 1, "question": "q", "retrieved": retrieved}] * 2
    traces += [{"trace_id": 2, "retrieved": retrieved[:1]}]
    data.put(
        traces=traces,
        eval_records=[eval_record | {"expectations": '{"expected_docs": ["B"]}'}],
    )
    assert collect_sorted_rows(jobs.learned_passage_ranker(spark, data.dir)) == [
        (1, 1, "A", "test", False, 1),
        (1, 2, None, "test", False, 2),
        (1, 3, "B", "test", True, 3),
        (2, 1, "A", "unlabelled", None, 1),
    ]
