"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from careloom.sources import storage
from careloom.sources.sinks import ROWS, Workspace
from careloom.sources.tables import stream_table

_MIN_FILE_ROWS = 2_500


def start(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle_batch`` on each micro-batch, resuming from ``checkpoint``.

    By default the query stops after processing all available data, which suits a scheduled run. With a trigger
    ``interval`` such as ``"1 minute"`` it keeps running. An interrupted batch is reprocessed on restart.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(handle_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def replay_as_stream(
    workspace: Workspace,
    name: str,
    path: str,
    schema: str,
    where: Column | str = "true",
    batches: int = 3,
) -> DataFrame:
    """Replay a stored table, filtered by ``where``, as a stream of about ``batches`` micro-batches for a backfill.

    A stream consumes whole files. A table with too few files to use all cores in every batch is first copied into
    smaller files, without a shuffle. The copy is made only once, so an interrupted backfill resumes on the same files.
    """
    spark = workspace.spark
    staging = workspace.folder(f"{name}_backfill")
    cores = spark.sparkContext.defaultParallelism
    if staging.latest() is None and storage.count_files(spark, path) < batches * cores:
        df = spark.read.schema(schema).parquet(path).filter(where)
        batch_size = math.ceil(df.count() / batches)
        with staging.replace() as version:
            version.write(
                ROWS,
                df,
                max_file_rows=math.ceil(
                    batch_size / min(cores, batch_size // _MIN_FILE_ROWS + 1)
                ),
            )
    if (version := staging.latest()) is not None:
        (path,) = version.paths(ROWS)
    files_per_batch = max(1, storage.count_files(spark, path) // batches)
    return stream_table(spark, path, schema, files_per_batch).filter(where)
