"""Typed JSON accessors built on Spark's variant type. A missing path or type mismatch returns null."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from careloom.functions.expressions import ColumnOrName, bind

# Parse strict JSON without the variant parser's string and number length limits.
_JSON_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session's variant parser to keep the last value of a duplicate key. There is no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: ColumnOrName) -> Column:
    """Parse text into a variant; null unless the entire input is valid JSON. Duplicate keys keep their last value.

    Spark's parser ignores anything after the first value, so the text is wrapped in a two-element array to force
    a full parse. Input that the variant parser rejects falls back to the slower ``from_json``.
    """
    allow_duplicate_keys(SparkSession.active())

    def parse_array(wrapped: Column) -> Column:
        return coalesce(
            array_at(try_parse_json(wrapped), "$"),
            from_json(wrapped, "array<variant>", _JSON_PARSER_OPTIONS),
        )

    return bind(
        bind(concat(lit("["), text, lit(',"end"]')), parse_array),
        lambda pair: when(
            (array_size(pair) == 2) & (text_at(get(pair, 1)) == "end"), pair[0]
        ),
    )


def value_at(variant: ColumnOrName, path: str) -> Column:
    """Return the variant at ``path``. A missing path returns SQL null, while a JSON null returns a variant null."""
    return try_variant_get(variant, path, "variant")


def text_at(variant: ColumnOrName, path: str = "$") -> Column:
    """Return the value at ``path`` as text: strings unchanged, JSON null as null, other values as compact JSON."""
    return try_variant_get(variant, path, "string")


def string_at(variant: ColumnOrName, path: str = "$") -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    return bind(
        value_at(variant, path),
        lambda value: when(schema_of_variant(value) == "STRING", text_at(value)),
    )


def int_at(variant: ColumnOrName, path: str) -> Column:
    """Return the JSON integer or digit string at ``path`` as a 32-bit integer."""

    def parse_int(value: Column) -> Column:
        data_type = schema_of_variant(value)
        text = text_at(value)
        return when(
            (data_type == "BIGINT")
            | ((data_type == "STRING") & text.rlike(r"\A\d+\z")),
            text.try_cast("int"),
        )

    return bind(value_at(variant, path), parse_int)


def array_at(variant: ColumnOrName, path: str) -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return try_variant_get(variant, path, "array<variant>")


def strings_at(variant: ColumnOrName, path: str) -> Column:
    """Return only the string elements of the JSON array at ``path``."""
    return array_compact(
        transform(array_at(variant, path), lambda element: string_at(element))
    )
