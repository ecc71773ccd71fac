"""Model backends. All calls to user-supplied models go through this module."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field, replace
from functools import cache, partial
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    when,
)

from careloom.functions.prompts import (
    AUDIO_REQUEST_FORMATS,
    CHAT_REQUEST_FORMATS,
    audio_request,
    chat_request,
)

# Takes one request (text or bytes) and returns a string or any JSON-serializable response.
Client = Callable[[Any], Any]

OUTCOME_SCHEMA = "attempt int, response string, error string"
NO_INPUT, NO_BACKEND = "no_input", "no_backend"


@dataclass(frozen=True)
class Backend:
    """Configuration for calling a model.

    Attributes:
        name: Identifies the model in error messages and, together with ``parameters``, in the response cache.
        connect: Creates a client. Called once per task that has requests for this backend.
        parameters: Any other settings that affect responses, such as temperature.
        request: Builds the request from the input column; by default the input is sent unchanged.
        concurrency: Maximum concurrent calls per task. Above 1 the client must be thread-safe.
        timeout_seconds: Per-call timeout. A slower call's thread is left running and its row fails with ``timeout``.
        calls_per_task: Number of calls a task makes before the responses are persisted. This limits how many
            calls can be billed twice if the task is lost.
    """

    name: str
    connect: Callable[[], Client]
    parameters: Mapping[str, Any] = field(default_factory=dict)
    request: Callable[[Column], Column] | None = None
    concurrency: int = 1
    timeout_seconds: float = 50.0
    calls_per_task: int = 2_000

    @classmethod
    def of(cls, name: str, func: Callable[..., Any], **parameters: Any) -> Backend:
        """Create a backend that needs no connection and calls ``func(request, **parameters)``."""
        return cls(name, lambda: partial(func, **parameters), parameters)

    def in_audio_shapes(self) -> list[Backend]:
        """Return a copy of this backend for each request format that speech endpoints accept."""
        return self._in_shapes(audio_request, list(AUDIO_REQUEST_FORMATS))

    def in_chat_shapes(self) -> list[Backend]:
        """Return a copy of this backend for each request format that chat endpoints accept."""
        return self._in_shapes(chat_request, CHAT_REQUEST_FORMATS)

    def _in_shapes(
        self, request: Callable[..., Column], formats: Sequence[str]
    ) -> list[Backend]:
        return [
            replace(
                self, name=f"{self.name}/{fmt}", request=partial(request, shape=fmt)
            )
            for fmt in formats
        ]


def _format_error(error: Exception) -> str:
    return (str(error) or type(error).__name__).encode(errors="replace").decode()


def _call_with_timeout(seconds: float, func: Callable[..., Any], *args: Any) -> Any:
    """Return ``func(*args)`` or raise ``TimeoutError``. Uses a daemon thread so it cannot block worker shutdown."""
    future: Future = Future()

    def run() -> None:
        try:
            future.set_result(func(*args))
        except Exception as error:
            future.set_exception(error)

    Thread(target=run, daemon=True).start()
    if wait([future], seconds).not_done:
        raise TimeoutError("timeout")
    return future.result()


def _call_client(
    client: Client, seconds: float, request: Any
) -> tuple[bytes | None, str | None]:
    try:
        response = _call_with_timeout(seconds, client, request)
        if response is None:
            return None, "empty_reply"
        return (
            response if isinstance(response, str) else json.dumps(response)
        ).encode(), None
    except Exception as error:
        return None, _format_error(error)


def _call_concurrently(
    backend: Backend, requests: list
) -> list[tuple[bytes | None, str | None]]:
    try:
        call = partial(
            _call_client,
            _call_with_timeout(backend.timeout_seconds, backend.connect),
            backend.timeout_seconds,
        )
    except Exception as error:
        return [(None, _format_error(error))] * len(requests)
    if backend.concurrency == 1:
        return list(map(call, requests))
    with ThreadPoolExecutor(backend.concurrency) as pool:
        return list(pool.map(call, requests))


def _call_with_fallback(backends: Sequence[Backend], requests: pa.Array) -> pa.Array:
    has_input = requests.is_valid().to_pylist()
    attempts = [None] * len(has_input)
    responses = [None] * len(has_input)
    errors = [
        (None if backends else NO_BACKEND) if present else NO_INPUT
        for present in has_input
    ]
    pending_indices = [index for index, present in enumerate(has_input) if present]
    for attempt, backend in enumerate(backends, start=1):
        if not pending_indices:
            break
        results = _call_concurrently(
            backend, requests.take(pending_indices).to_pylist()
        )
        for index, (response, error) in zip(pending_indices, results, strict=True):
            if error is None:
                attempts[index], responses[index], errors[index] = (
                    attempt,
                    response,
                    None,
                )
            else:
                errors[index] = "; ".join(
                    filter(
                        None, [errors[index], _error_prefix(backend, backends) + error]
                    )
                )
        pending_indices = [
            index for index in pending_indices if attempts[index] is None
        ]
    schema = pa.schema(
        {"attempt": pa.int32(), "response": pa.string(), "error": pa.string()}
    )
    return pa.record_batch(
        [attempts, responses, errors], schema=schema
    ).to_struct_array()


def _error_prefix(backend: Backend, backends: Sequence[Backend]) -> str:
    return f"{backend.name}=" if len(backends) > 1 else ""


def make_request_udf(backends: Sequence[Backend]) -> Callable[[Column], Column]:
    """Build a UDF that sends each request unchanged to the backends in order, returning ``OUTCOME_SCHEMA`` structs."""
    passthrough_backends = [replace(backend, request=None) for backend in backends]

    def send(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_backends = [
            replace(backend, connect=cache(backend.connect))
            for backend in passthrough_backends
        ]
        for requests in batches:
            yield _call_with_fallback(task_backends, requests)

    # Marked nondeterministic so that a filter on the result does not call the model a second time.
    return arrow_udf(send, OUTCOME_SCHEMA).asNondeterministic()


def call_backends(
    rows: DataFrame, input_column: str, backends: Sequence[Backend]
) -> DataFrame:
    """Replace ``input_column`` with ``attempt``, ``response`` and ``error``, trying the backends in order.

    ``attempt`` is the 1-based index of the first successful backend. If all fail, ``error`` lists every failure.
    An exception fails only its row, and a backend's request is built only for the rows that reach it. The result
    is lazy and calls the backends on every evaluation; ``Model`` materializes it once and caches the responses.
    """
    value = col(input_column)
    outcome = col("_outcome")
    is_pending = isnull("attempt")
    result_df = rows.withColumns(
        dict.fromkeys(("attempt", "response", "error"), lit(None))
    )
    for attempt, backend in enumerate(backends, start=1):
        request = when(is_pending, backend.request(value) if backend.request else value)
        backend_error = concat(lit(_error_prefix(backend, backends)), outcome["error"])
        result_df = result_df.withColumn(
            "_outcome", make_request_udf([backend])(request)
        ).withColumns(
            {
                "attempt": coalesce(
                    "attempt", when(outcome["error"].isNull(), attempt)
                ),
                "response": coalesce("response", outcome["response"]),
                "error": concat_ws("; ", "error", backend_error),
            }
        )
    error = when(value.isNull(), NO_INPUT).when(is_pending, col("error"))
    return result_df.withColumn("error", error).drop(input_column, "_outcome")
