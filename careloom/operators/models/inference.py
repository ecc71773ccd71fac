"""Batch inference that deduplicates inputs and caches responses across runs to avoid paying for repeated calls."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from careloom.functions.text import sha256
from careloom.operators.core.relational import lookup
from careloom.operators.models.backends import (
    NO_BACKEND,
    NO_INPUT,
    OUTCOME_SCHEMA,
    Backend,
    call_backends,
)
from careloom.sources import storage
from careloom.sources.sinks import AppendOnlyTable, Workspace
from careloom.sources.versioned import rebalance_for_write

Backends = Backend | Sequence[Backend]

_OUTCOME_SCHEMA = f"input_sha256 string, {OUTCOME_SCHEMA}"


def as_backend_list(backends: Backends | None) -> list[Backend]:
    """Normalize a backend, a sequence of backends or ``None`` to a list."""
    return [backends] if isinstance(backends, Backend) else list(backends or ())


class Model:
    """A fallback chain of backends with a response cache table in the workspace.

    Responses are keyed by backend names, parameters and the SHA-256 of the input. Failures are not cached, so
    the next run retries them. Without a backend every input fails with ``no_backend``.

    Calls run in batches of ``tasks`` tasks (one per core by default), each sized by the backends' ``calls_per_task``.
    A batch's responses are persisted before the next starts. Calls are at-least-once: losing an executor repeats
    the calls of its running tasks, and restarting an interrupted run repeats those of its last batch.
    """

    def __init__(
        self, backends: Backends | None, workspace: Workspace, tasks: int | None = None
    ) -> None:
        self.backends = as_backend_list(backends)
        self.tasks = tasks or workspace.spark.sparkContext.defaultParallelism
        cache_key = json.dumps(
            [[backend.name, dict(backend.parameters)] for backend in self.backends],
            sort_keys=True,
        )
        path = workspace.path(
            "model_replies", hashlib.sha256(cache_key.encode()).hexdigest()[:32]
        )
        self.stored = AppendOnlyTable(workspace.spark, path, keys=["input_sha256"])

    @classmethod
    def if_given(cls, backends: Backends | None, workspace: Workspace) -> Model | None:
        """Create a model, or return ``None`` if ``backends`` is ``None``, for jobs where the model is optional."""
        return None if backends is None else cls(backends, workspace)

    def ask(self, inputs: DataFrame) -> DataFrame:
        """Run inference on the uncached rows from ``build_model_inputs`` and cache the new responses.

        Returns ``(input_sha256, attempt, response, error)`` for every cached response and this run's failures.
        """
        if not self.backends:
            no_backend_df = (
                inputs.select("input_sha256")
                .distinct()
                .withColumn("error", lit(NO_BACKEND))
            )
            return no_backend_df.to(StructType.fromDDL(_OUTCOME_SCHEMA))
        spark = inputs.sparkSession
        has_error = col("error").isNotNull()
        failures_table = AppendOnlyTable(
            spark, storage.new_scratch_path(spark), self.stored.keys
        )
        for table in (self.stored, failures_table):
            table.declare(StructType.fromDDL(_OUTCOME_SCHEMA))

        for batch_df in self._waves(storage.materialize(self.stored.unseen(inputs))):
            repartitioned_df = batch_df.repartition(self.tasks, "input_sha256")
            outcomes_df = storage.materialize(
                call_backends(repartitioned_df, "input", self.backends)
            )
            self.stored.write(outcomes_df.filter(~has_error))
            failures_table.write(outcomes_df.filter(has_error))
        return self.stored.read().unionByName(failures_table.read())

    def infer(self, df: DataFrame, value: Column) -> DataFrame:
        """Add ``input_sha256``, ``response`` and ``error``. A null ``value`` is not sent and yields ``no_input``.

        The first column of ``df`` should identify each row, because it is used to salt null join keys.
        """
        result_df = df.withColumn("input_sha256", sha256(value))
        if self.backends:
            result_df = lookup(
                result_df,
                self.ask(build_model_inputs(df, value)),
                "input_sha256",
                row_id=df.columns[0],
            )
        else:
            result_df = result_df.withColumns(
                {"response": lit(None).cast("string"), "error": lit(NO_BACKEND)}
            )
        error = when(col("input_sha256").isNull(), NO_INPUT).otherwise(col("error"))
        return result_df.select(
            *df.columns, "input_sha256", "response", error.alias("error")
        )

    def _waves(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        """Yield pending inputs in batches, partitioned on disk so each batch scans only its own files."""
        spark = pending_df.sparkSession
        path = storage.new_scratch_path(pending_df.sparkSession)
        n_batches = math.ceil(
            pending_df.count()
            / (self.tasks * min(backend.calls_per_task for backend in self.backends))
        )
        if n_batches:
            batched_df = pending_df.withColumn(
                "wave", pmod(xxhash64("input_sha256"), n_batches)
            )
            rebalance_for_write(batched_df, ["wave"]).write.parquet(
                path, partitionBy="wave"
            )
        for name in storage.list_names(spark, path):
            if name.startswith("wave="):
                yield spark.read.schema(pending_df.schema).parquet(
                    storage.join_path(path, name)
                )


def build_model_inputs(df: DataFrame, value: Column) -> DataFrame:
    """Return ``(input_sha256, input)`` for rows with a non-null ``value``."""
    return (
        df.select(value.alias("input"))
        .dropna()
        .select(sha256("input").alias("input_sha256"), "input")
    )
