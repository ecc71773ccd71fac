"""Broadcast a tokenizer's vocabulary file to the Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from careloom.sources import storage

MAX_VOCABULARY_BYTES = 64 * 2**20

Tokenizer = TypeVar("Tokenizer")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return storage.join_path(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer(Generic[Tokenizer]):
    """A tokenizer that each Python worker builds once, from a broadcast copy of a local file or URI."""

    def __init__(
        self, spark: SparkSession, path: str, factory: Callable[[str], Tokenizer]
    ) -> None:
        uri = path if "://" in path else f"file://{Path(path).resolve()}"
        if storage.size_in_bytes(spark, uri) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes that a vocabulary may have."
            )
        self._slot = spark.sparkContext.broadcast(
            {"content": storage.read_text(spark, uri)}
        )
        self._build = factory

    def get(self) -> Tokenizer:
        """Return this worker's tokenizer. It is cached in the broadcast value, which workers reuse across tasks."""
        cache = self._slot.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = self._build(cache["content"])
        return cache["tokenizer"]
