"""Masking of personally identifiable information (PII) and account identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, struct, when

from careloom.functions.expressions import ColumnOrName, bind

MASK = "[MASKED]"

# ASCII word boundaries. Whether ``\b`` counts accented letters as word characters varies between JVMs.
_START = r"(?<!\w)"
_END = r"(?!\w)"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Patterns by entity type, in masking order. Email matching is only attempted at the start of a run of
# local-part characters, which keeps the search linear on pasted logs.
ENTITY_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
    "imei": rf"(?i)(?=\d)(?<=IMEI )\d{{9,15}}{_END}",
    "card": rf"(?=\d){_START}\d{{4}}(?:[ -]?\d{{4}}){{3}}{_END}",
    "phone": rf"(?=[(\d])(?:\(\d{{3}}\) |{_START}\d{{3}}-)\d{{3}}-\d{{4}}{_END}",
    "ip": rf"(?=\d){_START}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_END}",
    "account": rf"(?i)(?=[CS]){_START}(?:CUS|SUB)-\d+{_END}",
}
# Every identifier above contains an at sign, a digit after a dot or hyphen, or four consecutive digits.
ENTITY_PREFILTER_PATTERN = r"[@\d](?:(?<=@|[.-]\d)|\d{3})"
# These entity types cannot match without the given substring, which is much cheaper to check than the regex.
_REQUIRED_SUBSTRINGS = {"email": "@", "phone": "-", "account": "-"}


def mask_with_counts(
    text: ColumnOrName, kinds: Sequence[str] = tuple(ENTITY_PATTERNS)
) -> Column:
    """Mask identifiers and count the matches per entity type, returning ``struct<masked, n_<kind>...>``.

    Patterns are applied sequentially, each to the output of the previous one.
    """

    def mask_remaining(current_text: Column, counts: list[Column]) -> Column:
        if len(counts) == len(kinds):
            return struct(current_text.alias("masked"), *counts)
        kind = kinds[len(counts)]
        pattern = lit(ENTITY_PATTERNS[kind])
        replaced = regexp_replace(current_text, pattern, lit(MASK))
        if kind in _REQUIRED_SUBSTRINGS:
            replaced = when(
                current_text.contains(_REQUIRED_SUBSTRINGS[kind]), replaced
            ).otherwise(current_text)

        def count_and_continue(masked_text: Column) -> Column:
            count = when(masked_text == current_text, 0).otherwise(
                regexp_count(current_text, pattern)
            )
            return mask_remaining(masked_text, [*counts, count.alias(f"n_{kind}")])

        return bind(replaced, count_and_continue)

    return bind(text, lambda original: mask_remaining(original, []))


def mask(text: ColumnOrName, kinds: Sequence[str] = tuple(ENTITY_PATTERNS)) -> Column:
    """Replace every identifier of the given entity types with ``[MASKED]``."""
    return mask_with_counts(text, kinds)["masked"]
