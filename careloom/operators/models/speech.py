"""Call recording processing: transcription, assistant responses, and ticket drafts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, trim, when

from careloom.functions.frequencies import summarize
from careloom.functions.masking import mask
from careloom.functions.replies import answer_of, transcript_of
from careloom.operators.core.relational import top_per_key
from careloom.operators.enrichment.priority import with_rule_priority
from careloom.operators.enrichment.rules import with_label, with_sentiment
from careloom.operators.models.call_log import missing_reply_error, with_reply
from careloom.operators.models.inference import Model

AUDIO_FILE_PATTERN = r"(?i)\.(?:mp3|m4a|wav)\z"


def filter_audio_files(files: DataFrame) -> DataFrame:
    """Return the files that have an audio file extension."""
    return files.filter(col("path").rlike(AUDIO_FILE_PATTERN))


def _transcript_error() -> Column:
    return when(col("transcript").isNull(), "no_predictions")


def recognize(files: DataFrame, model: Model) -> DataFrame:
    """Transcribe every clip with a single speech model and return ``(path, transcript, error)``."""
    responses_df = model.infer(filter_audio_files(files), col("content"))
    transcripts_df = responses_df.select(
        "path", transcript_of("response")["text"].alias("transcript"), "error"
    )
    return transcripts_df.withColumn("error", coalesce("error", _transcript_error()))


def transcribe(
    files: DataFrame, logged_responses: DataFrame, model: Model | None = None
) -> DataFrame:
    """Return one row per clip with its transcript, or an ``error`` explaining why it is missing.

    ``logged_responses`` holds previous speech endpoint responses; only clips without one are sent to ``model``.
    """
    clips_df = filter_audio_files(files).withColumn(
        "n_bytes", length("content").cast("bigint")
    )
    responses_df = with_reply(clips_df, col("content"), logged_responses, model)
    error = coalesce(missing_reply_error("no_reply"), _transcript_error())
    return responses_df.withColumn("transcript", transcript_of("body")["text"]).select(
        "path",
        "modified_at",
        col("input_sha256").alias("clip_sha256"),
        "n_bytes",
        "call_id",
        col("body").alias("speech_raw"),
        "transcript",
        error.alias("error"),
    )


def answer_transcripts(
    transcripts: DataFrame, logged_responses: DataFrame, model: Model | None = None
) -> DataFrame:
    """Get the assistant's answer to each transcript, keeping both raw responses and each clip's first error."""
    responses_df = with_reply(
        transcripts.drop("call_id"), col("transcript"), logged_responses, model
    )
    return responses_df.select(
        col("path").alias("audio_path"),
        "transcript",
        answer_of("body")["text"].alias("answer"),
        "speech_raw",
        col("body").alias("agent_raw"),
        coalesce("error", missing_reply_error("no_answer")).alias("error"),
    )


def mask_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return each clip with its masked transcript as ``description``, dropping all unmasked text."""
    description = mask(trim("transcript")).alias("description")
    return transcripts.select(
        "clip_sha256",
        "path",
        col("modified_at").alias("created_at"),
        description,
        "error",
    )


def draft_tickets(calls: DataFrame, term_rules: DataFrame) -> DataFrame:
    """Build triaged drafts from ``mask_transcripts`` rows, deduplicated by content hash, keeping the lowest path."""
    drafts_df = top_per_key(calls, ["clip_sha256"], ["path"], 1).drop("rank")
    labelled_df = with_label(drafts_df, "description", term_rules).select(
        *drafts_df.columns, col("label").alias("category")
    )
    triaged_df = with_rule_priority(
        labelled_df, "description", term_rules, output="priority"
    )
    return with_sentiment(triaged_df, "description", term_rules).select(
        *triaged_df.columns,
        "sentiment",
        summarize("description")["summary"].alias("summary"),
    )
