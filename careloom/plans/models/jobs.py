"""Jobs that build requests for hosted language and speech models and process their responses.

``backend`` is a single ``Backend`` or an ordered list of fallbacks, such as the request formats returned by
``in_audio_shapes`` and ``in_chat_shapes``. Responses are cached under ``output_dir``, so rerunning with the same
directory skips successful calls. Rows that require a model get the error ``no_backend`` if none is configured.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from careloom.functions.prompts import (
    AUDIO_REQUEST_FORMATS,
    CHAT_REQUEST_FORMATS,
    audio_request,
    chat_request,
    prompt,
)
from careloom.functions.replies import answer_of, transcript_of
from careloom.functions.text import has_text
from careloom.operators.core.relational import compute_once, preview, select_distinct
from careloom.operators.enrichment.priority import (
    assign_priorities,
    build_priority_prompt,
)
from careloom.operators.models import language, speech, stand_ins
from careloom.operators.models.annotation import annotate
from careloom.operators.models.call_log import (
    ASSISTANT,
    PRIORITY,
    SPEECH,
    fallback_outcomes,
    live_fallback_outcomes,
    get_successful_calls,
)
from careloom.operators.models.inference import Backends, Model, build_model_inputs
from careloom.plans.inputs import load_replies
from careloom.sources.catalog import attach_data_dir, scan_table
from careloom.sources.files import AUDIO, load_collection
from careloom.sources.sinks import AppendOnlyTable, Workspace
from careloom.sources.storage import materialize
from careloom.sources.tables import (
    load_table,
    load_tables,
    repartition_for_parallelism,
    table_path,
)

REPLY_TEMPLATE = "reply_draft"
TEMPLATE_COLUMNS = ("name", "issue_category", "issue_description")


def _explode_payloads(
    build_request: Callable[[str, str], Column], column: str, formats: Sequence[str]
) -> Column:
    payloads = (
        struct(lit(fmt).alias("shape"), build_request(column, fmt).alias("payload"))
        for fmt in formats
    )
    return inline(array(*payloads))


def _load_transcripts(
    spark: SparkSession, data_dir: str, folder: str | None, model: Model | None
) -> DataFrame:
    files = load_collection(spark, data_dir, AUDIO, folder, spread=False)
    return speech.transcribe(files, load_replies(spark, data_dir, SPEECH), model)


def _load_from_catalog_or_folder(
    spark: SparkSession, data_dir: str, namespace: str | None, table: str
) -> DataFrame:
    df = scan_table(
        spark, namespace or attach_data_dir(spark, data_dir, [table]), table
    )
    return (
        df
        if namespace
        else repartition_for_parallelism(df, table_path(data_dir, table))
    )


def priority_prompt_preview(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the priority prompts for ``n`` tickets, to test a model cheaply before a full run."""
    tickets = preview(
        load_table(spark, data_dir, "support_tickets"), n, order_by=["ticket_id"]
    )
    return tickets.select(
        "ticket_id", build_priority_prompt("description").alias("prompt")
    )


def ticket_priority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    table: str = "support_tickets",
    backend: Backends | None = None,
) -> DataFrame:
    """Write a validated priority per ticket from its logged response, falling back to a backend or keyword rules.

    Tickets are read from ``namespace.table``, or from ``data_dir`` if no namespace is given.
    """
    workspace = Workspace(spark, output_dir)
    tickets = _load_from_catalog_or_folder(spark, data_dir, namespace, table)
    logged_replies = load_replies(spark, data_dir, PRIORITY)
    term_rules = load_table(spark, data_dir, "term_rules")
    priorities = assign_priorities(
        tickets, logged_replies, term_rules, Model.if_given(backend, workspace)
    )
    return workspace.publish("ticket_priorities", priorities)


def model_ticket_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    table: str = "support_tickets",
    key: str = "ticket_id",
    text: str = "description",
    labels: Sequence[str] = ("Network", "Device", "Billing"),
    fields: Sequence[str] = ("Device", "Location", "Callback"),
    backend: Backends | None = None,
) -> DataFrame:
    """Write each ticket's category, sentiment and extracted fields from validated model responses.

    Tickets are read from ``namespace.table``, or from ``data_dir`` if no namespace is given.
    """
    workspace = Workspace(spark, output_dir)
    tickets = _load_from_catalog_or_folder(spark, data_dir, namespace, table)
    annotated = annotate(tickets, key, text, labels, fields, Model(backend, workspace))
    return workspace.publish("enriched_tickets", annotated)


def template_generate(
    spark: SparkSession,
    data_dir: str,
    prompt_name: str = REPLY_TEMPLATE,
    version: int | None = None,
) -> DataFrame:
    """Render a registered prompt template for each interaction, using the latest version unless one is pinned."""
    service_data, templates = load_tables(
        spark, data_dir, "cust_service_data", "prompt_templates"
    )
    interactions = select_distinct(service_data, "interaction_id", *TEMPLATE_COLUMNS)
    rendered = language.with_registered_prompt(
        interactions, templates, prompt_name, TEMPLATE_COLUMNS, version
    )
    return rendered.drop(*TEMPLATE_COLUMNS)


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends = stand_ins.ECHO,
    instruction: str = "Summarize: ",
    runs: int = 2,
) -> DataFrame:
    """Run inference on customer messages, deduplicating prompts to save cost and returning failures as rows.

    ``runs`` is the total number of passes; those after the first retry only failed prompts. The default backend
    echoes its input. No results table is published.
    """
    messages = load_table(spark, data_dir, "cust_service_data").select(
        "interaction_id", "issue_description"
    )
    model = Model(backend, Workspace(spark, output_dir))
    prompts = prompt(instruction, "issue_description")
    for _ in range(runs - 1):
        model.infer(messages, prompts)
    responses = model.infer(messages, prompts).withColumnRenamed(
        "input_sha256", "prompt_sha256"
    )
    return select_distinct(
        responses, "interaction_id", "prompt_sha256", "response", "error"
    )


def model_text_rewrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends | None = None,
    tasks: Sequence[str] = ("summarize", "translate", "fix_grammar", "draft_reply"),
    to_language: str = "English",
) -> DataFrame:
    """Use a language model to summarise resolutions and to translate, correct or draft replies to messages."""
    workspace = Workspace(spark, output_dir)
    tickets, interactions, templates = load_tables(
        spark, data_dir, "support_tickets", "cust_service_data", "prompt_templates"
    )
    messages = select_distinct(interactions, "interaction_id", *TEMPLATE_COLUMNS)
    messages_with_prompt = language.with_registered_prompt(
        messages, templates, REPLY_TEMPLATE, TEMPLATE_COLUMNS
    )
    ticket_prompts = {
        task: language.build_task_prompt(task, "resolution")
        for task in tasks
        if task == "summarize"
    }
    message_prompts = {
        task: (
            col("prompt")
            if task == "draft_reply"
            else language.build_task_prompt(task, "issue_description", to_language)
        )
        for task in tasks
        if task not in ticket_prompts
    }
    requests = language.build_task_rows(
        tickets, "ticket_id", ticket_prompts
    ).unionByName(
        language.build_task_rows(
            messages_with_prompt, "interaction_id", message_prompts
        )
    )
    rewritten = language.generate(
        requests, col("prompt"), Model(backend, workspace), output="text"
    )
    return workspace.publish("rewritten_texts", rewritten.drop("prompt"))


def model_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends | None = None,
) -> DataFrame:
    """Return the first successful request format for each input, or all errors if every format failed.

    Outcomes come from the call log. If assistant backends are given, they are tried on the pending questions instead.
    """
    if backend is None:
        return fallback_outcomes(load_table(spark, data_dir, "endpoint_logs"))
    questions = build_model_inputs(
        load_table(spark, data_dir, "support_requests"), col("question")
    )
    return live_fallback_outcomes(
        questions, ASSISTANT, Model(backend, Workspace(spark, output_dir))
    )


def audio_payload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build payloads for each audio clip in the three request formats that speech endpoints accept."""
    clips = speech.filter_audio_files(
        load_collection(spark, data_dir, AUDIO, folder, spread=False)
    )
    return clips.select(
        "path", _explode_payloads(audio_request, "content", list(AUDIO_REQUEST_FORMATS))
    )


def chat_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build payloads for each pending question in the two request formats that chat endpoints accept."""
    requests = load_table(spark, data_dir, "support_requests")
    return requests.select(
        "request_id", _explode_payloads(chat_request, "question", CHAT_REQUEST_FORMATS)
    )


def transcript_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the transcript from each logged speech response, regardless of response format."""
    calls = get_successful_calls(load_table(spark, data_dir, "endpoint_logs"), SPEECH)
    error = when(col("found").isNull(), "no_predictions")
    return compute_once(calls, found=transcript_of("body")).select(
        "call_id",
        col("found.text").alias("transcript"),
        "found.found_in",
        error.alias("error"),
    )


def answer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each logged assistant response, regardless of response format."""
    calls = get_successful_calls(
        load_table(spark, data_dir, "endpoint_logs"), ASSISTANT
    )
    answers = compute_once(calls, found=answer_of("body"))
    return answers.select(
        "call_id", col("found.text").alias("answer"), "found.found_in"
    )


def recognize_speech(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    backend: Backends | None = None,
) -> DataFrame:
    """Transcribe every recording with a speech model, ignoring the call log."""
    workspace = Workspace(spark, output_dir)
    files = load_collection(spark, data_dir, AUDIO, folder, spread=False)
    return workspace.publish(
        "recognized_speech", speech.recognize(files, Model(backend, workspace))
    )


def transcribe_audio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    backend: Backends | None = None,
) -> DataFrame:
    """Write a transcript per recording from its logged response, falling back to a backend. Failed clips are kept."""
    workspace = Workspace(spark, output_dir)
    transcripts = _load_transcripts(
        spark, data_dir, folder, Model.if_given(backend, workspace)
    )
    return workspace.publish(
        "transcripts",
        transcripts.select("path", "n_bytes", "call_id", "transcript", "error"),
    )


def speech_to_answer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    speech_backend: Backends | None = None,
    assistant_backend: Backends | None = None,
) -> DataFrame:
    """Write each recording's transcript and the assistant's answer, along with both raw responses."""
    workspace = Workspace(spark, output_dir)
    transcripts = _load_transcripts(
        spark, data_dir, folder, Model.if_given(speech_backend, workspace)
    )
    assistant = Model.if_given(assistant_backend, workspace)
    answers = speech.answer_transcripts(
        materialize(transcripts) if assistant else transcripts,
        load_replies(spark, data_dir, ASSISTANT),
        assistant,
    )
    return workspace.publish("call_answers", answers)


def call_ticket_drafts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    backend: Backends | None = None,
) -> DataFrame:
    """Draft a masked, triaged ticket for each recording that does not have one yet.

    Recordings with a missing or empty transcript are written to ``clips_to_review``.
    """
    workspace = Workspace(spark, output_dir)
    transcripts = _load_transcripts(
        spark, data_dir, folder, Model.if_given(backend, workspace)
    )
    calls = materialize(speech.mask_transcripts(transcripts))
    has_transcript = coalesce(has_text("description"), lit(False))
    reason = coalesce("error", lit("empty_transcript"))
    workspace.publish(
        "clips_to_review",
        calls.filter(~has_transcript).select("path", reason.alias("reason")),
    )

    drafts = AppendOnlyTable(
        spark, workspace.path("ticket_drafts"), keys=["clip_sha256"]
    )
    drafts.append(
        speech.draft_tickets(
            calls.filter(has_transcript).drop("error"),
            load_table(spark, data_dir, "term_rules"),
        )
    )
    return drafts.read().drop("clip_sha256")
