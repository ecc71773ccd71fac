"""Batch LLM tasks over DataFrames, and the registry of versioned prompt templates."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, desc, explode, lit, when

from careloom.functions.expressions import ColumnOrName
from careloom.functions.fields import field_name
from careloom.functions.prompts import fill_template, prompt
from careloom.functions.replies import answer_of, parse_fields, parse_label
from careloom.operators.models.inference import Model

# Prompt instruction for each rewriting task. The input text is appended to it.
INSTRUCTIONS = {
    "summarize": "Sum up this text in one sentence. Reply with that sentence only.\n\n",
    "translate": "Translate this text into {language}. Reply with the translation only.\n\n",
    "fix_grammar": "Correct the spelling and grammar of this text. Reply with the corrected text only.\n\n",
    "mask": "Replace all personal data in this text by [MASKED]. Reply with the masked text only.\n\n",
}


def build_task_prompt(
    task: str, text: ColumnOrName, language: str = "English"
) -> Column:
    """Build the prompt for a task in ``INSTRUCTIONS``."""
    return prompt(INSTRUCTIONS[task].format(language=language), text)


def build_task_rows(
    df: DataFrame, key: str, prompts: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one ``(row_id, task, prompt)`` per task, so several tasks can share an inference run."""
    prompt_map = create_map(
        *(part for task, column in prompts.items() for part in (lit(task), column))
    )
    tasks = explode(prompt_map.cast("map<string, string>")).alias("task", "prompt")
    return df.select(col(key).cast("string").alias("row_id"), tasks)


def generate(df: DataFrame, prompts: Column, model: Model, output: str) -> DataFrame:
    """Add the generated text for each row's prompt as ``output``, and an ``error`` column for failures."""
    responses_df = model.infer(df, prompts)
    return responses_df.select(
        *df.columns, answer_of("response")["text"].alias(output), "error"
    )


def choose_label(
    df: DataFrame, prompts: Column, labels: Sequence[str], model: Model, output: str
) -> DataFrame:
    """Like ``generate``, but flag responses that match none of the ``labels`` as ``invalid_reply``."""
    return _with_validated_output(
        generate(df, prompts, model, output), output, parse_label(output, labels)
    )


def build_extraction_prompt(labels: Sequence[str], text: ColumnOrName) -> Column:
    """Build a prompt to extract a value for each label, in the JSON format that ``parse_fields`` expects."""
    keys_json = json.dumps([field_name(label) for label in labels], ensure_ascii=False)
    return prompt(
        f"Reply with one JSON object, filled from this text or with null, with the keys {keys_json}\n\n",
        text,
    )


def extract_fields(
    df: DataFrame, text: ColumnOrName, labels: Sequence[str], model: Model, output: str
) -> DataFrame:
    """Like ``generate``, but ``output`` is a struct with the extracted value for each label."""
    return _with_validated_output(
        generate(df, build_extraction_prompt(labels, text), model, output),
        output,
        parse_fields(output, labels),
    )


def _with_validated_output(
    responses_df: DataFrame, output: str, parsed_output: Column
) -> DataFrame:
    error = coalesce("error", when(col(output).isNull(), "invalid_reply"))
    return responses_df.withColumn(output, parsed_output).withColumn("error", error)


def with_registered_prompt(
    df: DataFrame,
    templates: DataFrame,
    prompt_name: str,
    columns: Sequence[str],
    version: int | None = None,
) -> DataFrame:
    """Add ``template_id``, ``version`` and the rendered ``prompt``; all are null if no template matches.

    The latest version is used unless one is pinned. Duplicate versions resolve to the most recently saved one.
    """
    candidates_df = templates.filter(col("prompt_name") == prompt_name)
    if version is not None:
        candidates_df = candidates_df.filter(col("version") == version)
    template_row = candidates_df.orderBy(desc("version"), desc("template_id")).first()
    return df.withColumns(
        {
            "template_id": lit(template_row and template_row.template_id).cast(
                "bigint"
            ),
            "version": lit(template_row and template_row.version).cast("int"),
            "prompt": (
                fill_template(template_row.template, columns)
                if template_row
                else lit(None).cast("string")
            ),
        }
    )
