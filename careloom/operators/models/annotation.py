"""LLM-based text classification, sentiment analysis and field extraction, with response validation."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from careloom.functions.prompts import prompt
from careloom.functions.replies import parse_fields, parse_label
from careloom.operators.core.relational import compute_once
from careloom.operators.models.inference import Model
from careloom.operators.models.language import (
    build_extraction_prompt,
    generate,
    build_task_rows,
)

SENTIMENTS = ("positive", "negative", "neutral", "mixed")


def annotate(
    df: DataFrame,
    key: str,
    text_column: str,
    labels: Sequence[str],
    fields: Sequence[str],
    model: Model,
) -> DataFrame:
    """Return ``category``, ``sentiment``, a column per field and an ``_error`` column per task for each ``key``.

    Labels are returned in their canonical spelling, and any other response is an ``invalid_reply``. A failed task
    yields nulls without affecting the other two. All three tasks share a single inference run.
    """
    prompts = {
        "category": _label_prompt("category", labels, text_column),
        "sentiment": _label_prompt("sentiment", SENTIMENTS, text_column),
        "fields": build_extraction_prompt(fields, text_column),
    }
    responses_df = generate(
        build_task_rows(df, key, prompts), col("prompt"), model, output="reply"
    )
    pivoted_df = (
        responses_df.groupBy("row_id")
        .pivot("task", list(prompts))
        .agg(F.max("reply").alias("reply"), F.max("error").alias("error"))
    )
    parsed_df = compute_once(
        pivoted_df,
        category=parse_label("category_reply", labels),
        sentiment=parse_label("sentiment_reply", SENTIMENTS),
        fields=parse_fields("fields_reply", fields),
    )
    error_columns = (
        coalesce(f"{task}_error", when(isnull(task), "invalid_reply")).alias(
            f"{task}_error"
        )
        for task in prompts
    )
    row_id = col("row_id").cast(df.schema[key].dataType).alias(key)
    return parsed_df.select(row_id, "category", "sentiment", "fields.*", *error_columns)


def _label_prompt(label_type: str, labels: Sequence[str], text_column: str) -> Column:
    labels_json = json.dumps(list(labels), ensure_ascii=False)
    return prompt(
        f"Give the {label_type} of this text. Reply with nothing but one of these labels: {labels_json}\n\n",
        text_column,
    )
