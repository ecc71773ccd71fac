"""Look up and reuse responses from the log of previous calls to hosted models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from careloom.functions.expressions import ColumnOrName
from careloom.functions.prompts import AUDIO_REQUEST_FORMATS, CHAT_REQUEST_FORMATS
from careloom.functions.text import sha256
from careloom.operators.core.relational import latest_per_key, lookup, select_distinct
from careloom.operators.models.inference import Model, build_model_inputs

PRIORITY = "priority"
PARSER = "parser"
SPEECH = "speech"
ASSISTANT = "assistant"

# Request formats in order of preference, for endpoints that accept more than one.
FORMAT_FALLBACK_ORDER = {
    SPEECH: list(AUDIO_REQUEST_FORMATS),
    ASSISTANT: list(CHAT_REQUEST_FORMATS),
}


def _is_successful() -> Column:
    return col("http_status") == 200


def get_successful_calls(logs: DataFrame, endpoint: str) -> DataFrame:
    """Return ``(call_id, body)`` for each successful call to an endpoint."""
    return select_distinct(
        logs.filter((col("endpoint") == endpoint) & _is_successful()), "call_id", "body"
    )


def get_logged_replies(logs: DataFrame, endpoint: str) -> DataFrame:
    """Return ``(input_sha256, call_id, body)`` of each input's latest successful call in the most preferred format."""
    calls_df = logs.filter((col("endpoint") == endpoint) & _is_successful())
    order_by: list[ColumnOrName] = ["call_id"]
    if formats := FORMAT_FALLBACK_ORDER.get(endpoint):
        calls_df = calls_df.filter(col("shape").isin(formats))
        order_by.insert(0, -array_position(lit(formats), col("shape")))
    candidates_df = calls_df.select("input_sha256", "call_id", "body", "shape")
    return latest_per_key(candidates_df, ["input_sha256"], order_by).drop("shape")


def with_reply(
    df: DataFrame,
    value: Column,
    logged_responses: DataFrame,
    model: Model | None = None,
) -> DataFrame:
    """Add the response to ``value`` for each ``path``: ``input_sha256``, ``call_id``, ``body`` and ``no_reply``.

    Only values missing from ``logged_responses`` are sent to the model; those responses have a null ``call_id``.
    ``no_reply`` is null if there is a response, otherwise a struct with the model's ``error``, if it was called.
    """
    responses_df = logged_responses.withColumn("_error", lit(None).cast("string"))
    if model is not None:
        outcomes_df = model.ask(
            lookup(
                build_model_inputs(df, value),
                logged_responses,
                "input_sha256",
                "left_anti",
            )
        )
        model_responses_df = outcomes_df.select(
            "input_sha256", col("response").alias("body"), col("error").alias("_error")
        )
        responses_df = responses_df.unionByName(
            model_responses_df.join(logged_responses, "input_sha256", "left_anti"),
            allowMissingColumns=True,
        )
    responses_df = responses_df.withColumn("_replied", col("_error").isNull())
    no_reply = when(col("_replied"), None).otherwise(
        struct(col("_error").alias("error"))
    )
    joined_df = lookup(
        df.withColumn("input_sha256", sha256(value)),
        responses_df,
        "input_sha256",
        row_id="path",
    )
    return joined_df.select(
        *df.columns, "input_sha256", "call_id", "body", no_reply.alias("no_reply")
    )


def missing_reply_error(prefix: str) -> Column:
    """Return ``prefix`` plus any model error for ``with_reply`` rows that have no response, and null otherwise."""
    return when(
        col("no_reply").isNotNull(), concat_ws(": ", lit(prefix), "no_reply.error")
    )


def fallback_outcomes(logs: DataFrame) -> DataFrame:
    """Reconstruct the outcome of request format fallback for each endpoint and input from the log.

    The first format with a successful call is used. If there is none, ``errors`` lists each format's last status.
    """
    formats = coalesce(
        *(
            when(col("endpoint") == name, lit(order))
            for name, order in FORMAT_FALLBACK_ORDER.items()
        )
    )
    attempt = col("attempt")
    calls_df = logs.withColumn(
        "attempt", array_position(formats, col("shape")).cast("int")
    ).filter(attempt > 0)

    status = coalesce(col("http_status").cast("string"), lit("timeout"))
    last_statuses = [
        max_by(status, when(attempt == position, col("call_id")))
        for position in range(1, max(map(len, FORMAT_FALLBACK_ORDER.values())) + 1)
    ]
    call_result = struct(attempt, "shape", col("body").alias("response"))
    outcomes_df = calls_df.groupBy("endpoint", "input_sha256").agg(
        max_by(call_result, when(_is_successful(), struct(-attempt, "call_id"))).alias(
            "winner"
        ),
        array(*last_statuses).alias("statuses"),
    )
    failures = transform(
        formats,
        lambda fmt, index: concat_ws(
            "=", fmt, coalesce(col("statuses")[index], lit("untried"))
        ),
    )
    errors = when(col("winner").isNull(), array_join(failures, "; "))
    return outcomes_df.select(
        "endpoint", "input_sha256", "winner.*", errors.alias("errors")
    )


def live_fallback_outcomes(inputs: DataFrame, endpoint: str, model: Model) -> DataFrame:
    """Like ``fallback_outcomes``, but run ``model`` on ``build_model_inputs`` rows, with backend names as formats."""
    outcomes_df = model.ask(inputs).join(
        inputs.select("input_sha256").distinct(), "input_sha256"
    )
    backend_names = lit([backend.name for backend in model.backends])
    attempt = col("attempt")
    request_format = when(attempt.isNotNull(), element_at(backend_names, attempt))
    report_df = outcomes_df.withColumns(
        {"endpoint": lit(endpoint), "shape": request_format, "errors": col("error")}
    )
    return report_df.select(
        "endpoint", "input_sha256", "attempt", "shape", "response", "errors"
    )
