"""Helpers for building small test inputs and comparing results."""

import hashlib
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from functools import cache, partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.operators.models import stand_ins
from careloom.plans.directory import get_all_jobs, build_equivalent_sql
from careloom.sources.tables import SCHEMAS, load_table

KEY_ACCOUNT = "Quorvane Fleet Desk"
# Parameter values assumed by each job's reference SQL.
JOB_PARAMETERS = {
    "latest_customer_history": {"today": date(2025, 6, 1)},
    "order_history": {"today": date(2025, 6, 1)},
    "returns_trailing": {"as_of": date(2025, 4, 30)},
    "customer_interactions": {"user_name": KEY_ACCOUNT},
    "model_ticket_enrichment": {"backend": stand_ins.ANNOTATOR},
}
JOBS = {
    name: partial(job, **JOB_PARAMETERS.get(name, {}))
    for name, job in get_all_jobs().items()
}


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def file_row(path, content, modified_at="2025-01-01"):
    data = content.encode() if isinstance(content, str) else content
    return {"path": path, "modified_at": parse_timestamp(modified_at), "content": data}


def sha256_hex(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def call_log_row(call_id, endpoint, request, shape, reply):
    """Build a call log row for a successful call."""
    row = {
        "call_id": call_id,
        "endpoint": endpoint,
        "input_sha256": sha256_hex(request),
        "shape": shape,
    }
    return row | {"http_status": 200, "body": json.dumps(reply)}


def reply_template(template_id, version, template):
    return {
        "template_id": template_id,
        "prompt_name": "reply_draft",
        "version": version,
        "template": template,
    }


@cache
def arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(path, table, rows):
    """Write dict rows to a Parquet file using an input table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_files(root, contents):
    """Write files to disk from a mapping of relative path to content, and return the root folder."""
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


class DataFolder:
    def __init__(self, spark, path):
        self.spark, self.dir = spark, str(path)
        self.put(**dict.fromkeys(SCHEMAS, ()))

    def put(self, **tables):
        """Overwrite the given tables and return the folder's path."""
        for table, rows in tables.items():
            write_rows(f"{self.dir}/{table}.parquet", table, rows)
        return self.dir

    def table(self, name, rows):
        """Overwrite one table and load it as a DataFrame."""
        return load_table(self.spark, self.put(**{name: rows}), name)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def collect_by_key(df, key, *columns):
    """Collect one or more columns into a dict indexed by a unique key column."""
    rows = collect_sorted_rows(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def evaluate_column_function(spark, column_fn, inputs, schema="value string"):
    """Return a column function's result for each input. Pass tuples if the function takes multiple columns."""
    rows = [
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(inputs)
    ]
    df = spark.createDataFrame(rows, f"position int, {schema}").coalesce(1)
    results = collect_by_key(
        df.withColumn("result", column_fn(*map(col, df.columns[1:]))),
        "position",
        "result",
    )
    return [_normalize_value(results[index]) for index in range(len(rows))]


def _normalize_value(value):
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list | tuple)
    ]
    return [
        (is_not_null, type(value).__name__, value)
        for is_not_null, value in exact_values
    ]


def _values_match(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and allowing a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, job_name, data_dir):
    """Assert that a job's result matches its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(build_equivalent_sql(job_name))
        assert df.columns == result.columns
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopping_before_commit():
    """Simulate a job failure after the data is written but before it is committed."""
    with patch(
        "careloom.sources.storage.create_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def plans_of_stored_steps(spark):
    """Capture the physical plan of every DataFrame written or checkpointed inside the block."""
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    with patch.multiple(
        df_class,
        write=property(lambda df: write(record_plan(df))),
        checkpoint=lambda df: checkpoint(record_plan(df)),
    ):
        yield plans
