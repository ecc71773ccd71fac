"""Tests for model inference: backend requests, call counts and error handling. All responses are synthetic."""

import json
import os
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error

from careloom.operators.models.backends import Backend, call_backends
from careloom.operators.models.inference import Model
from careloom.operators.service.sql_functions import register_model_function
from careloom.plans.models import jobs
from careloom.sources.catalog import write_table
from tests.fake_models import make_failing_reply
from tests.helpers import (
    JOBS,
    file_row,
    collect_by_key,
    call_log_row,
    reply_template,
    collect_sorted_rows,
    write_files,
)


def messages(*texts):
    return [
        {"interaction_id": i, "issue_description": text} for i, text in enumerate(texts)
    ]


def make_transcription_response(text):
    return {"predictions": [text]}


def test_call_backends_returns_first_success_or_all_errors(spark, calls):
    backends = [
        calls.backend("one", make_failing_reply("b", "first")),
        calls.backend("two", make_failing_reply("c", {"n": 2})),
    ]
    input_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "bc"), (4, None)], "id int, text string"
    )
    assert collect_sorted_rows(call_backends(input_df, "text", backends)) == [
        (1, 1, "first", None),
        (2, 2, '{"n": 2}', None),
        (3, None, None, "one=refused; two=refused"),
        (4, None, None, "no_input"),
    ]
    assert calls.new_calls() == [
        ("one", "a"),
        ("one", "b"),
        ("one", "bc"),
        ("two", "b"),
        ("two", "bc"),
    ]


def test_fallback_report_supports_live_backends(spark, data, calls):
    questions = ["a", "a", "b", "bc", None]
    data.put(
        support_requests=[
            {"request_id": i, "question": text} for i, text in enumerate(questions)
        ]
    )
    backends = [
        calls.backend("one", make_failing_reply("b", "first")),
        calls.backend("two", make_failing_reply("c", "second")),
    ]
    report_df = jobs.model_fallback(spark, data.dir, backend=backends)
    assert report_df.dtypes == jobs.model_fallback(spark, data.dir).dtypes
    assert collect_sorted_rows(report_df, "attempt", "shape", "response", "errors") == [
        (None, None, None, "one=refused; two=refused"),
        (1, "one", "first", None),
        (2, "two", "second", None),
    ]


def test_connection_failures_and_invalid_responses_become_row_level_errors(spark):
    backends = [
        Backend("down", lambda: 1 / 0),
        Backend.of("mute", lambda _: None),
        Backend.of("odd", lambda _: "\ud800"),
    ]
    ((error,),) = collect_sorted_rows(
        call_backends(spark.createDataFrame([("a",)], "text string"), "text", backends),
        "error",
    )
    assert error.startswith("down=division by zero; mute=empty_reply; odd=")


def test_each_task_connects_once_and_matches_responses_to_rows(spark):
    def connect():
        connection_id = os.urandom(8).hex()
        return lambda request: f"{request} {connection_id}"

    input_df = spark.range(0, 25_000, 1, 2).withColumn("text", col("id").cast("string"))
    responses = collect_sorted_rows(
        call_backends(input_df, "text", [Backend("pooled", connect, concurrency=4)]),
        "id",
        "response",
    )
    assert all(response.split()[0] == str(row_id) for row_id, response in responses)
    assert len({response.split()[1] for _, response in responses}) == 2


def test_successful_responses_are_cached_by_prompt_model_and_parameters(
    spark, data, workspace, calls
):
    data.put(cust_service_data=messages("a", "a", "bad", None) * 2)

    def run(**parameters):
        backend = calls.backend("model", make_failing_reply("bad", "ok"), **parameters)
        result_df = jobs.batch_inference(
            spark, data.dir, workspace.root, backend, instruction="> ", runs=1
        )
        expected = {
            0: ("ok", None),
            1: ("ok", None),
            2: (None, "refused"),
            3: (None, "no_input"),
        }
        assert (
            collect_by_key(result_df, "interaction_id", "response", "error") == expected
        )
        return calls.new_requests()

    assert run() == ["> a", "> bad"]
    assert run() == ["> bad"]
    assert run(temperature=1) == ["> a", "> bad"]


def test_interrupted_run_preserves_responses_from_completed_batches(
    spark, workspace, calls, monkeypatch
):
    model = Model(
        replace(calls.backend("model", str.upper), calls_per_task=5), workspace, tasks=2
    )
    input_df = spark.range(30)
    prompt_col = concat(lit("p"), col("id"))
    batch_handlers = iter([call_backends])
    with monkeypatch.context() as patcher, pytest.raises(StopIteration):
        patcher.setattr(
            "careloom.operators.models.inference.call_backends",
            lambda *args: next(batch_handlers)(*args),
        )
        model.infer(input_df, prompt_col)
    first_run_requests = calls.new_requests()

    assert collect_by_key(model.infer(input_df, prompt_col), "id", "response") == {
        i: f"P{i}" for i in range(30)
    }
    assert 0 < len(first_run_requests) < 30
    assert sorted(first_run_requests + calls.new_requests()) == sorted(
        f"p{i}" for i in range(30)
    )


def test_recomputing_a_result_never_calls_the_model_again(spark, workspace, calls):
    result_df = Model(
        calls.backend("model", make_failing_reply("3", "ok")), workspace
    ).infer(spark.range(5), F.hex("id"))
    assert len(calls.new_calls()) == 5
    for _ in range(2):
        assert collect_by_key(result_df, "id", "response") == {
            0: "ok",
            1: "ok",
            2: "ok",
            3: None,
            4: "ok",
        }
    assert calls.new_calls() == []


def test_sql_function_calls_model_only_for_preview_rows(spark, sample_dir, calls):
    register_model_function(
        spark, "ask_model", [calls.backend("model", lambda _: "high")]
    )
    preview_df = jobs.priority_prompt_preview(spark, sample_dir)
    responses_df = spark.sql(
        "SELECT ask_model(prompt) AS reply FROM {preview}", preview=preview_df
    )
    assert (
        len(responses_df.filter("reply.response = 'high'").collect())
        == len(calls.new_calls())
        == preview_df.dropna().count()
    )


def test_ticket_priority_uses_logged_responses_before_calling_backend(
    spark, data, workspace, calls
):
    descriptions = {
        "logged": "a",
        "fresh": "b",
        "wordy": "c",
        "failing": "d",
        "empty": None,
    }
    tickets = [
        {"ticket_id": ticket_id, "description": text}
        for ticket_id, text in descriptions.items()
    ]
    write_table(data.table("support_tickets", tickets), "triage", "cases")
    data.put(
        endpoint_logs=[
            call_log_row(
                1,
                "priority",
                "a",
                "messages",
                {"choices": [{"message": {"content": "Low"}}]},
            )
        ]
    )
    backend = calls.backend(
        "model", lambda prompt: {"b": " HIGH\n", "c": "rather high"}[prompt[-1]]
    )

    result_df = jobs.ticket_priority(
        spark, data.dir, workspace.root, "spark_catalog.triage", "cases", backend
    )
    assert collect_by_key(result_df, "ticket_id", "ai_priority", "origin", "error") == {
        "logged": ("low", "stored", None),
        "fresh": ("high", "model", None),
        "wordy": (None, "model", "invalid_reply"),
        "failing": (None, "model", "'d'"),
        "empty": (None, None, "no_input"),
    }
    assert [prompt[-9:] for prompt in calls.new_requests()] == [
        "Ticket: b",
        "Ticket: c",
        "Ticket: d",
    ]
    assert collect_sorted_rows(
        workspace.read("ticket_priorities")
    ) == collect_sorted_rows(result_df)


def test_template_version_can_be_pinned(spark, data):
    templates = [
        reply_template(1, 10, "v10 {{name}}"),
        reply_template(2, 9, "v9 {{name}}"),
    ]
    data.put(
        prompt_templates=templates,
        cust_service_data=[{"interaction_id": 1, "name": "Kim"}],
    )
    for version, expected in ((None, "v10 Kim"), (9, "v9 Kim"), (3, None)):
        assert collect_sorted_rows(
            jobs.template_generate(spark, data.dir, version=version), "prompt"
        ) == [(expected,)]


def test_each_rewrite_task_sends_its_own_prompt(spark, data):
    template = reply_template(1, 1, "Reply to {{issue_description}}")
    tickets = [{"ticket_id": "T1", "resolution": "fixed"}, {"ticket_id": "T2"}]
    data.put(
        cust_service_data=messages("hola") * 2,
        support_tickets=tickets,
        prompt_templates=[template],
    )
    backend = Backend.of(
        "outline", lambda prompt: f"{prompt.split()[0]} {prompt.split()[-1]}"
    )
    assert collect_sorted_rows(
        jobs.model_text_rewrite(spark, data.dir, backend=backend)
    ) == [
        ("0", "draft_reply", "Reply hola", None),
        ("0", "fix_grammar", "Correct hola", None),
        ("0", "translate", "Translate hola", None),
        ("T1", "summarize", "Sum fixed", None),
        ("T2", "summarize", None, "no_input"),
    ]
    masked_df = jobs.model_text_rewrite(
        spark, data.dir, backend=backend, tasks=["mask"]
    )
    assert collect_sorted_rows(masked_df, "text") == [("Replace hola",)]


def test_speech_to_answer_tries_request_formats_in_order_and_caches_responses(
    spark, data, workspace, calls, tmp_path
):
    audio_dir = write_files(
        tmp_path / "calls_in",
        {"old.mp3": "old", "new.WAV": "new", "bad.m4a": "bad", "notes.txt": "x"},
    )
    data.put(
        endpoint_logs=[
            call_log_row(
                1,
                "speech",
                "old",
                "inputs",
                make_transcription_response("logged words"),
            ),
            call_log_row(
                2,
                "assistant",
                "logged words",
                "messages",
                {"output_text": "logged answer"},
            ),
        ]
    )

    def transcribe(request):
        return {
            "predictions": [{"bmV3": "new words"}[json.loads(request)["inputs"][0]]]
        }

    speech_backends = calls.backend("speech", transcribe).in_audio_shapes()
    assistant_backends = calls.backend(
        "assistant", make_failing_reply('"input"', {"output_text": "new answer"})
    ).in_chat_shapes()

    def run():
        result_df = jobs.speech_to_answer(
            spark,
            data.dir,
            workspace.root,
            audio_dir,
            speech_backends,
            assistant_backends,
        )
        answers = collect_by_key(
            result_df, "audio_path", "transcript", "answer", "error"
        )
        assert answers.pop("audio/bad.m4a")[2].startswith(
            "no_reply: speech/split_int='inputs'; speech/split_str="
        )
        assert answers == {
            "audio/old.mp3": ("logged words", "logged answer", None),
            "audio/new.WAV": ("new words", "new answer", None),
        }
        return [name for name, _ in calls.new_calls()]

    assert run() == ["assistant"] * 2 + ["speech"] * 6
    assert run() == ["speech"] * 3


def test_recognize_speech_deduplicates_requests_and_returns_null_on_failure(
    spark, data, workspace, calls
):
    clips = {"a.mp3": "hello", "b.mp3": "hello", "c.mp3": "bad", "d.mp3": "?"}
    data.put(
        data_files=[
            file_row(f"audio/{name}", content) for name, content in clips.items()
        ]
    )
    backend = calls.backend(
        "speech", lambda clip: {b"hello": {"predictions": ["hi"]}, b"?": {}}[clip]
    )
    assert collect_sorted_rows(
        jobs.recognize_speech(spark, data.dir, workspace.root, backend=backend)
    ) == [
        ("audio/a.mp3", "hi", None),
        ("audio/b.mp3", "hi", None),
        ("audio/c.mp3", None, "b'bad'"),
        ("audio/d.mp3", None, "no_predictions"),
    ]
    assert calls.new_requests() == ["?", "bad", "hello"]


@pytest.mark.parametrize(
    ("name", "output"),
    [
        ("recognize_speech", "transcript"),
        ("model_text_rewrite", "text"),
        ("model_judge_scores", "score"),
    ],
)
def test_output_is_null_without_a_backend(spark, sample_dir, name, output):
    assert set(collect_sorted_rows(JOBS[name](spark, sample_dir), output, "error")) - {
        (None, "no_input")
    } == {(None, "no_backend")}


def test_timeout_fails_only_the_affected_row(spark):
    backend = replace(
        Backend.of("slow", lambda seconds: time.sleep(int(seconds)) or "done"),
        timeout_seconds=1,
    )
    input_df = spark.createDataFrame(
        [(1, "600"), (2, "0")], "id int, text string"
    ).coalesce(1)
    assert collect_sorted_rows(call_backends(input_df, "text", [backend])) == [
        (1, None, None, "timeout"),
        (2, 1, "done", None),
    ]


def test_fallback_requests_are_built_lazily(spark):
    failing_backend = replace(
        Backend.of("second", str),
        request=lambda value: raise_error(value).cast("string"),
    )
    input_df = spark.createDataFrame([("a",)], "text string")
    assert collect_sorted_rows(
        call_backends(input_df, "text", [Backend.of("first", str), failing_backend])
    ) == [(1, "a", None)]


def test_ticket_enrichment_validates_annotations_independently_and_caches_responses(
    spark, data, workspace, calls
):
    def respond(prompt):
        responses_by_task = {
            "category": {"a": " wi-FI\n", "b": "Other"},
            "sentiment": {"a": "MIXED"},
            "JSON": {"a": {"serial_no": 7}, "b": [1]},
        }
        return next(
            responses for task, responses in responses_by_task.items() if task in prompt
        )[prompt[-1]]

    data.put(
        support_tickets=[
            {"ticket_id": str(i), "resolution": text}
            for i, text in enumerate(["a", "a", "b", None])
        ]
    )
    options = {"text": "resolution", "labels": ["Wi-Fi", "TV"], "fields": ["Serial no"]}
    for expected_call_count in (6, 1):
        result_df = jobs.model_ticket_enrichment(
            spark,
            data.dir,
            workspace.root,
            backend=calls.backend("m", respond),
            **options,
        )
        assert collect_sorted_rows(result_df) == [
            *(
                (ticket_id, "Wi-Fi", "mixed", "7", None, None, None)
                for ticket_id in "01"
            ),
            ("2", None, None, None, "invalid_reply", "'b'", "invalid_reply"),
            ("3", None, None, None, "no_input", "no_input", "no_input"),
        ]
        assert len(calls.new_calls()) == expected_call_count
    assert set(
        collect_sorted_rows(
            jobs.model_ticket_enrichment(spark, data.dir, **options), "fields_error"
        )
    ) == {("no_backend",), ("no_input",)}


def test_ticket_drafts_are_masked_and_deduplicated_by_recording(spark, data, workspace):
    logs = [
        call_log_row(
            1,
            "speech",
            "one",
            "inputs",
            make_transcription_response(" Mail kim@example.com "),
        ),
        call_log_row(
            2, "speech", "silent", "inputs", make_transcription_response("  ")
        ),
    ]
    clips = [
        file_row("audio/b.mp3", "one"),
        file_row("audio/c.mp3", "silent"),
        file_row("audio/d.mp3", "unsent"),
    ]
    for files in (clips, [*clips, file_row("audio/a.mp3", "one")]):
        drafts_df = jobs.call_ticket_drafts(
            spark, data.put(data_files=files, endpoint_logs=logs), workspace.root
        )
        assert collect_sorted_rows(drafts_df, "path", "description", "summary") == [
            ("audio/b.mp3", "Mail [MASKED]", "Mail [MASKED]")
        ]
    assert collect_sorted_rows(workspace.read("clips_to_review")) == [
        ("audio/c.mp3", "empty_transcript"),
        ("audio/d.mp3", "no_reply"),
    ]
