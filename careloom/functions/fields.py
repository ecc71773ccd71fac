"""Extract values from free text: labelled fields, error codes, monetary amounts, dates and timestamps.

All parsers are strict and return null for malformed input, so a bad value never fails a job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    upper,
)

from careloom.functions.expressions import ColumnOrName, bind, null_if_empty
from careloom.functions.text import strip

# Prefixes of the error codes that devices and the billing system show to customers.
ERROR_CODE_PREFIXES = ("ERR", "BIL", "E")

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"


def field_name(label: str) -> str:
    """Convert a label to a snake_case column name: ``Customer name`` becomes ``customer_name``."""
    return re.sub(r"\W+", "_", label.strip().lower())


def extract_labelled_value(text: ColumnOrName, label: str) -> Column:
    """Extract the value of the first line starting with ``label:`` (case-insensitive); null if empty or missing."""
    return null_if_empty(
        trim(regexp_extract(text, rf"(?dimu)^{re.escape(label)}:(.*)", 1))
    )


def extract_labelled_values(text: ColumnOrName, labels: Sequence[str]) -> Column:
    """Apply ``extract_labelled_value`` for each label and return a struct with fields named by ``field_name``."""
    return bind(
        text,
        lambda bound: struct(
            *(
                extract_labelled_value(bound, label).alias(field_name(label))
                for label in labels
            )
        ),
    )


def extract_header_value(header: ColumnOrName, key: str) -> Column:
    """Extract the value of a file header's first ``key:`` line (case-sensitive); null if empty or missing."""
    return null_if_empty(
        strip(regexp_extract(header, rf"(?dm)^{re.escape(key)}:(.*)", 1))
    )


def error_codes(
    text: ColumnOrName, prefixes: Sequence[str] = ERROR_CODE_PREFIXES
) -> Column:
    """Extract a sorted array of distinct error codes, normalized to uppercase with a hyphen."""
    prefix_pattern = "|".join(map(re.escape, prefixes))
    matches = regexp_extract_all(
        text, lit(rf"(?i)(?<![a-z0-9])(?:{prefix_pattern})-?\d{{3,5}}(?![a-z0-9])"), 0
    )
    normalized = transform(
        matches, lambda code: upper(regexp_replace(code, r"-?(\d+)\z", "-$1"))
    )
    return sort_array(array_distinct(normalized))


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    return null_if_empty(regexp_extract(text, rf"\A(?:{pattern})\z", 0))


def money(text: ColumnOrName, precision: int = 12) -> Column:
    """Parse an amount such as ``-$1,234.50`` into a decimal with scale 2."""
    amount = full_match_or_null(text, r"-?\$\d[\d,]*\.\d{2}")
    return translate(amount, "$,", "").try_cast(f"decimal({precision},2)")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return full_match_or_null(text, _DATE).try_cast("date")


def local_time(text: ColumnOrName, separators: str = " ") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` as ``timestamp_ntz``, with one of ``separators`` before the time."""
    return full_match_or_null(text, f"{_DATE}[{separators}]{_TIME}").try_cast(
        "timestamp_ntz"
    )
