"""Deterministic stub backends for testing a job's response and error handling at no cost.

They run no real inference. Their responses are cached under their own names, so a real model never reuses them.
"""

from __future__ import annotations

import json
import re
from dataclasses import replace

from careloom.operators.models.backends import Backend

# Stub calls are free and instant, so a large batch is cheap to repeat if it fails before being persisted.
_CALLS_PER_TASK = 250_000


def _validate_length(text: str, max_length: int) -> None:
    if len(text) > max_length:
        raise ValueError("too_long")


def _echo_tail(prompt: str, max_length: int, tail: int) -> str:
    _validate_length(prompt, max_length)
    return prompt[-tail:]


def _annotate(prompt: str, max_length: int) -> str | dict[str, str | None]:
    instruction, _, text = prompt.partition("\n\n")
    _validate_length(text, max_length)
    labels = json.loads(instruction[instruction.index("[") :])
    if "JSON object" not in instruction:
        return [*map(str.upper, labels), "unsure"][len(text) % (len(labels) + 1)]
    matches = {
        name: re.search(rf"(?im)^{re.escape(name)}:(.*)", text) for name in labels
    }
    return {
        name: (match and match[1].strip(" ")) or None for name, match in matches.items()
    }


# Echoes the end of the prompt, and rejects long prompts to simulate a small context window.
ECHO = replace(
    Backend.of("stand-in-echo", _echo_tail, max_length=2000, tail=40),
    calls_per_task=_CALLS_PER_TASK,
)
# Picks a label (possibly invalid) based on text length, and extracts fields from ``Name: value`` lines.
ANNOTATOR = replace(
    Backend.of("stand-in-annotator", _annotate, max_length=2000),
    calls_per_task=_CALLS_PER_TASK,
)
