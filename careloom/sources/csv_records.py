"""CSV (RFC 4180) parsing in which every record is either loaded or rejected with a reason.

For very large files, use ``read_csv``, which wraps Spark's built-in reader. That reader cannot report each
file's header or why a record failed, and it coerces values that validation should reject. Validated loads
therefore use this module to split a collection's files into records, parsing each file within a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from careloom.functions.expressions import null_if_empty
from careloom.functions.fields import iso_date, full_match_or_null
from careloom.sources.files import decode_utf8, strip_bom

# Candidate types for schema inference, narrowest first. A column that matches none falls back to string.
INFERRED_TYPES = (LongType(), DoubleType(), BooleanType())

# Only LF and CRLF terminate a record; a bare carriage return is part of the field value.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header using Spark's built-in reader, inferring the schema if none is given.

    Disable ``multi_line`` when no field contains a line break, so that Spark can split a file across tasks.
    """
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        multiLine=multi_line,
        inferSchema=schema is None,
    )


def filter_csv_files(files: DataFrame, table: str | None = None) -> DataFrame:
    """Select files matching ``csv/<table>/*.csv``, for one table or all tables, and add ``table_name``."""
    labeled_df = files.withColumn(
        "table_name", regexp_extract("path", r"\Acsv/([^/]+)/[^/]*\.csv\z", 1)
    )
    return labeled_df.filter(
        col("table_name") != "" if table is None else col("table_name") == table
    )


def _parse_fields(record: Column) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
        return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))

    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(
        when(record.contains('"'), quote_aware_fields).otherwise(split(record, ",")),
        parse_field,
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the fields of each file's first record, or null if the file is empty or not valid UTF-8."""
    first_record = null_if_empty(
        regexp_extract(strip_bom(decode_utf8("content")), _RECORD_PATTERN, 0)
    )
    return files.withColumn("header", first_record).withColumn(
        "header", _parse_fields(col("header"))
    )


def records(files: DataFrame) -> DataFrame:
    """Explode files into records, replacing ``content`` with ``record_no``, the raw ``record`` and its ``fields``.

    Record 0 is the header and is emitted even for an empty file. Blank lines are skipped, and empty fields become
    null. Files with invalid UTF-8 are also split, so that their records can be quarantined.
    """
    text = strip_bom(make_valid_utf8(col("content").cast("string")))
    exploded = posexplode_outer(
        regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    records_df = files.select("*", exploded).drop("content").fillna(0, ["record_no"])
    return records_df.withColumn("fields", _parse_fields(col("record")))


def structure_error(is_header_valid: Column) -> Column:
    """Return the structural error code for a row of ``records(with_header(...))``, or null if it is well formed."""
    return (
        when(col("record").isNull(), "empty_file")
        .when(col("header").isNull(), "bad_encoding")
        .when(~is_header_valid, "schema_mismatch")
        .when(array_size("fields") != array_size("header"), "field_count")
    )


def try_cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Strictly cast a field to ``data_type``, returning null for invalid values. Arrays are comma-separated."""
    match data_type:
        case StringType():
            return raw_value
        case ArrayType(elementType=StringType()):
            return transform(split(raw_value, ","), lambda element: trim(element))
        case DateType():
            return iso_date(raw_value)
        case BooleanType():
            pattern = "(?i)true|false"
        case IntegralType():
            pattern = r"[+-]?\d+"
        case DecimalType(scale=scale):
            pattern = rf"[+-]?(?=\.?\d)\d*(?:\.\d{{0,{scale}}})?"
        case DoubleType():
            pattern = r"[+-]?(?=\.?\d)\d*(?:\.\d*)?"
        case _:
            raise ValueError(
                f"CSV fields cannot be read as {data_type.simpleString()}."
            )
    return full_match_or_null(raw_value, pattern).try_cast(data_type)


def column_names(header: Sequence[str | None]) -> list[str]:
    """Build unique column names from a header, suffixing empty or duplicate names with their position."""
    names: list[str] = []
    for position, field in enumerate(header, start=1):
        name = field or f"column_{position}"
        while name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return names


def parse_typed_records(
    files: DataFrame, schema: StructType, required: str
) -> DataFrame:
    """Parse records against a schema into ``path``, ``record_no``, the raw ``record``, ``row`` and ``reason``.

    The header must contain exactly the schema's columns, in any order. ``reason`` is null for a valid record.
    """
    expected_columns = lit(schema.names)
    positions = transform(
        expected_columns, lambda name: array_position("header", name).cast("int") - 1
    )
    with_header_df = with_header(files).withColumns(
        {
            "header_fits": sort_array("header") == sort_array(expected_columns),
            "positions": positions,
        }
    )
    raw_values = {name: col("texts")[index] for index, name in enumerate(schema.names)}
    row = struct(
        *(
            try_cast_field(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    value_error = coalesce(
        when(raw_values[required].isNull(), f"no_{required}"),
        *(
            when(raw.isNotNull() & col("row")[name].isNull(), f"bad_{name}")
            for name, raw in raw_values.items()
        ),
    )
    reason = coalesce(
        structure_error(col("header_fits")), when(col("record_no") > 0, value_error)
    )
    return (
        records(with_header_df)
        .withColumn(
            "texts", transform("positions", lambda position: get("fields", position))
        )
        .withColumn("row", row)
        .select("path", "record_no", "record", "row", reason.alias("reason"))
    )
