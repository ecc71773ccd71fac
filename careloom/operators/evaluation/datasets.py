"""Evaluation records and the versioned datasets that store them.

Each record stores ``inputs`` and ``expectations`` as JSON. Questions are joined on ``question_key``, the
lowercased and trimmed question text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from careloom.functions.expressions import ColumnOrName, null_if_empty
from careloom.functions.json_values import parse_json, string_at, strings_at
from careloom.functions.text import normalize_for_comparison
from careloom.operators.core.relational import compute_once, latest_per_key, lookup
from careloom.sources.sinks import AppendOnlyTable, Workspace

_RECENCY_ORDER = ["updated_at", "record_id"]


def question_key(question: ColumnOrName) -> Column:
    """Normalize a question into a join key; null if the question is blank."""
    return null_if_empty(normalize_for_comparison(question))


def extract_question(inputs: ColumnOrName) -> Column:
    """Extract the raw question from a record's JSON inputs; null if it is not a string."""
    return string_at(parse_json(inputs), "$.question")


def with_question_key(records: DataFrame) -> DataFrame:
    """Add ``question_key`` to each record; null if the question is missing, blank or not a string."""
    return compute_once(records, question_key=question_key(extract_question("inputs")))


def with_expectations(records: DataFrame) -> DataFrame:
    """Add the ``expected_facts`` and ``expected_docs`` string arrays parsed from each record's expectations."""
    parsed = records.withColumn("_parsed", parse_json("expectations"))
    array_columns = {
        name: strings_at("_parsed", f"$.{name}")
        for name in ("expected_facts", "expected_docs")
    }
    return compute_once(parsed, **array_columns).drop("_parsed")


def get_latest_expectations(records: DataFrame) -> DataFrame:
    """Return the expectations of the latest record for each question, across all datasets."""
    valid_records = with_question_key(records).dropna(subset="question_key")
    projected = valid_records.select(
        "question_key", *_RECENCY_ORDER, "expectations", "guidelines"
    )
    return with_expectations(
        latest_per_key(projected, ["question_key"], _RECENCY_ORDER)
    ).drop("updated_at", "expectations")


def join_expectations(
    traces: DataFrame, expectations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join traces to ``expectations`` on ``question_key``."""
    return lookup(
        traces.withColumn("question_key", normalize_for_comparison("question")),
        expectations,
        "question_key",
        how,
        "trace_id",
    )


class EvalDatasets:
    """Versioned datasets, where each version upserts its records into the previous version.

    Each version is stored as an append-only delta, so saving a version cannot affect an earlier one and
    unchanged records are not duplicated across versions.
    """

    def __init__(self, workspace: Workspace) -> None:
        keys = ["dataset", "version", "record_id"]
        self.saves = AppendOnlyTable(
            workspace.spark, workspace.path("eval_datasets"), keys
        )
        self.quarantine = AppendOnlyTable(
            workspace.spark, workspace.path("eval_datasets_quarantine"), keys
        )

    def save(self, records: DataFrame) -> None:
        """Save records, quarantining those without a question. The ``source_trace_id`` column is optional."""
        if "source_trace_id" not in records.columns:
            records = records.withColumn("source_trace_id", lit(None).cast("bigint"))
        keyed = with_question_key(records)
        reason = when(parse_json("inputs").isNull(), "malformed_inputs").otherwise(
            "no_question"
        )
        self.quarantine.append(
            keyed.filter(col("question_key").isNull()).withColumn("reason", reason)
        )
        self.saves.append(keyed.dropna(subset="question_key"))

    def together_with(self, unsaved: DataFrame) -> DataFrame:
        """Return the union of the ``unsaved`` records and all stored records."""
        return (
            unsaved.unionByName(self.saves.read().select(*unsaved.columns))
            if self.saves.exists()
            else unsaved
        )

    def load(self, dataset: str, version: int) -> DataFrame:
        """Load a dataset snapshot: the latest record for each question as of ``version``."""
        records = self.saves.read().filter(
            (col("dataset") == dataset) & (col("version") <= version)
        )
        return latest_per_key(records, ["question_key"], _RECENCY_ORDER).withColumn(
            "version", lit(version)
        )

    def load_all(self) -> DataFrame:
        """Load a snapshot of every version of every dataset, with the same semantics as ``load``."""
        records = self.saves.read()
        payload_columns = records.drop(
            "dataset", "version", "question_key", *_RECENCY_ORDER
        ).columns
        versions = _rank_versions(records)
        upserts = records.groupBy("dataset", "version", "question_key").agg(
            F.max(struct(*_RECENCY_ORDER, *payload_columns)).alias("record")
        )
        # Forward-fill each question's latest record until the next version that upserts that question.
        history_window = Window.partitionBy("dataset", "question_key").orderBy("step")
        validity_ranges = lookup(
            upserts, versions, ["dataset", "version"], "inner"
        ).select(
            "dataset",
            "question_key",
            F.max("record").over(history_window).alias("record"),
            "step",
            coalesce(lead("step").over(history_window) - 1, col("n_steps")).alias(
                "last_step"
            ),
        )
        exploded = validity_ranges.withColumn(
            "step", explode(sequence("step", "last_step"))
        )
        snapshots = lookup(exploded, versions, ["dataset", "step"], "inner")
        return snapshots.select("dataset", "version", "question_key", "record.*")


def get_next_version(records: DataFrame, dataset: str) -> int:
    """Return the next version number for a dataset, starting at 1."""
    return (
        records.filter(col("dataset") == dataset).agg(F.max("version")).first()[0] or 0
    ) + 1


def _rank_versions(records: DataFrame) -> DataFrame:
    """Number each dataset's versions consecutively as ``step``, from 1 to ``n_steps``."""
    dataset_window = Window.partitionBy("dataset")
    return (
        records.select("dataset", "version")
        .distinct()
        .withColumn("step", row_number().over(dataset_window.orderBy("version")))
        .withColumn("n_steps", F.max("step").over(dataset_window))
    )


def get_latest_version_records(records: DataFrame) -> DataFrame:
    """Build each dataset's latest snapshot directly from the saved records, with parsed expectations."""
    valid_records = with_question_key(records).dropna(subset="question_key")
    projected = valid_records.select(
        "dataset",
        "version",
        "question_key",
        *_RECENCY_ORDER,
        "inputs",
        "expectations",
        "guidelines",
    )
    latest_records = latest_per_key(
        projected, ["dataset", "question_key"], _RECENCY_ORDER
    ).drop("version")
    latest_versions = valid_records.groupBy("dataset").agg(
        F.max("version").alias("dataset_version")
    )
    return with_expectations(
        lookup(latest_records, latest_versions, "dataset", "inner")
    ).drop("updated_at", "expectations")
