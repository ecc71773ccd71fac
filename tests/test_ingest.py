"""Tests for CSV loading, volume staging and document ingestion. Malformed files are synthetic."""

import csv
import hashlib
import io
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat_ws, lit

from careloom.operators.ingest.csv_loads import FILES_TABLE, AppendOnlyCsvTable
from careloom.operators.ingest.revisions import ARTICLE_KIND, DocumentTable
from careloom.operators.ingest.staging import Volume
from careloom.plans.ingest import jobs
from careloom.sources import catalog, csv_records
from careloom.sources.sinks import QUARANTINE
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    file_row,
    collect_by_key,
    collect_sorted_rows,
    stopping_before_commit,
    write_files,
)

PLANS_HEADER = (
    "plan_id,plan_name,plan_type,monthly_price,data_limit_gb,unlimited_calls,unlimited_texts,contract_required,"
    "description,is_active"
)


def read_sample_exports(sample_dir, table):
    """Parse a table's sample CSV files with ``csv.reader`` and return the records keyed by path."""
    file_rows = (
        pq.read_table(f"{sample_dir}/data_files.parquet").sort_by("path").to_pylist()
    )
    return {
        row["path"]: [
            record
            for record in csv.reader(io.StringIO(row["content"].decode(), newline=""))
            if record
        ]
        for row in file_rows
        if re.fullmatch(rf"csv/{table}/[^/]*\.csv", row["path"])
    }


def make_strict_parser(pattern, convert):
    def parse(field):
        if not re.fullmatch(pattern, field):
            raise ValueError(field)
        return convert(field)

    return parse


parse_price = make_strict_parser(r"-?\d+(\.\d\d?)?", Decimal)
parse_integer = make_strict_parser(r"-?\d+", int)
parse_float = make_strict_parser(r"-?\d+(\.\d+)?", float)
parse_boolean = make_strict_parser(
    "(?i)true|false", lambda field: field.lower() == "true"
)
parse_date = make_strict_parser(r"\d{4}-\d\d-\d\d", date.fromisoformat)


def colours(field):
    return [colour.strip(" ") for colour in field.split(",")]


def parse_record(record, parsers):
    try:
        return tuple(
            parse(field) if field else None
            for field, parse in zip(record, parsers, strict=True)
        )
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a é,"\r\n', max_size=6), min_size=2, max_size=4),
        min_size=2,
        max_size=12,
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_writer_output_round_trips(spark, records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    file_df = spark.createDataFrame([(buffer.getvalue().encode(),)], "content binary")
    header, *body = [[field or None for field in record] for record in records]
    actual = collect_by_key(
        csv_records.records(csv_records.with_header(file_df)),
        "record_no",
        "header",
        "fields",
    )
    assert actual == {
        record_no: (header, record) for record_no, record in enumerate([header, *body])
    }


@pytest.mark.parametrize(
    ("job", "table", "readers"),
    [
        (
            jobs.devices_csv_ingest,
            "devices",
            [str] * 4
            + [
                parse_price,
                parse_price,
                parse_integer,
                colours,
                parse_date,
                parse_boolean,
                parse_boolean,
            ],
        ),
        (
            jobs.plans_csv_ingest,
            "plans",
            [str] * 3
            + [
                parse_price,
                parse_integer,
                parse_boolean,
                parse_boolean,
                parse_boolean,
                str,
                parse_boolean,
            ],
        ),
    ],
)
def test_explicit_schema_loads_match_python_csv_reader(
    spark, sample_dir, workspace, job, table, readers
):
    records = [
        record
        for export in read_sample_exports(sample_dir, table).values()
        for record in export[1:]
    ]
    valid_rows = [
        row for record in records if (row := parse_record(record, readers)) and row[0]
    ]
    assert_same_rows(
        collect_sorted_rows(
            job(spark, sample_dir, workspace.root).drop("unlimited_data")
        ),
        valid_rows,
    )
    assert (
        workspace.read(table, QUARANTINE).count() == len(records) - len(valid_rows) > 0
    )


def test_inferred_schema_loads_match_python_csv_reader(spark, sample_dir):
    expected = []
    for table in ("billing", "customers", "devices", "plans"):
        exports = list(read_sample_exports(sample_dir, table).values())
        header = exports[0][0]
        rows = [
            row
            for export in exports
            if export[0] == header
            for row in export[1:]
            if len(row) == len(header)
        ]
        for position, name in enumerate(header):
            non_empty_values = [row[position] for row in rows if row[position]]
            parsers = {
                "bigint": parse_integer,
                "double": parse_float,
                "boolean": parse_boolean,
                "string": str,
            }
            candidates = (
                (
                    data_type,
                    parse_record(non_empty_values, [parse] * len(non_empty_values)),
                )
                for data_type, parse in parsers.items()
            )
            data_type, values = next(
                (data_type, values) for data_type, values in candidates if values
            )
            expected.append(
                (
                    table,
                    name,
                    position + 1,
                    data_type,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                )
            )
    assert_same_rows(
        collect_sorted_rows(jobs.setup_load_tables(spark, sample_dir)), expected
    )


def test_append_load_matches_python_csv_reader(spark, sample_dir, workspace):
    exports = read_sample_exports(sample_dir, "billing")
    header = next(iter(exports.values()))[0]
    valid_rows_by_path = {
        path: [
            row for row in export[1:] if export[0] == header and len(row) == len(header)
        ]
        for path, export in exports.items()
    }
    ledger = collect_by_key(
        jobs.csv_append_load(spark, sample_dir, workspace.root),
        "path",
        "status",
        "n_loaded",
        "n_rejected",
    )
    for path, export in exports.items():
        status = "loaded" if export[0] == header else "schema_mismatch"
        assert ledger.pop(path) == (
            status,
            len(valid_rows_by_path[path]),
            len(export) - 1 - len(valid_rows_by_path[path]),
        )
    assert not ledger

    billing_df = AppendOnlyCsvTable(workspace.folder("billing")).read()
    assert billing_df.columns == header
    assert Counter(collect_sorted_rows(billing_df)) == Counter(
        tuple(v or None for v in row)
        for rows in valid_rows_by_path.values()
        for row in rows
    )


def test_invalid_records_are_quarantined_with_reasons(spark, data, workspace):
    records = [
        'P1,A,T,5,0,TRUE,false,,"two\r\nlines, ""quoted""",true',
        "",
        ",A,T,5,1,true,true,true,x,true",
        "P3,A,T,5.001,1,true,true,true,x,true",
        "P4,A,T,5,1 ,true,true,true,x,true",
        "P5,A,T,5,1,yes,true,true,x,true",
        "P6,A",
    ]
    exports = [
        file_row("csv/plans/a.csv", "\r\n".join([PLANS_HEADER, *records])),
        file_row("csv/plans/b.csv", "plan_id,other\nP7,x"),
        file_row("csv/plans/c.csv", PLANS_HEADER.encode() + b"\nP8\xff"),
        file_row("csv/plans/d.csv", "\n"),
        file_row("csv/plans/old/d.csv", f"{PLANS_HEADER}\n{records[0]}"),
    ]
    plans_df = jobs.plans_csv_ingest(
        spark, data.put(data_files=exports), workspace.root
    )
    assert collect_sorted_rows(plans_df) == [
        ("P1", "A", "T", 5, 0, True, False, None, 'two\r\nlines, "quoted"', True, True)
    ]
    assert [
        reason
        for *_, reason in collect_sorted_rows(workspace.read("plans", QUARANTINE))
    ] == [
        "no_plan_id",
        "bad_monthly_price",
        "bad_data_limit_gb",
        "bad_unlimited_calls",
        "field_count",
        "schema_mismatch",
        "bad_encoding",
    ]
    file_reasons = [
        reason
        for *_, reason in collect_sorted_rows(workspace.read("plans", FILES_TABLE))
    ]
    assert file_reasons == [None, "schema_mismatch", "bad_encoding", "empty_file"]


def test_manifest_load_infers_types_and_overwrites_schema(
    spark, data, workspace, tmp_path
):
    first_dir = write_files(tmp_path / "first", {"a.csv": "old\n1"})
    content = f"n,x,flag,day,none,big,a.b,N\n01,1,TRUE,2024-01-01,,{2**63},-0.0,\n1,1.5,true,,,1,0, 1\n"
    second_dir = write_files(
        tmp_path / "second",
        {"a.csv": content, "b.csv": "other\n1", "notes.txt": "n\n2"},
    )
    jobs.setup_load_tables(
        spark, data.dir, workspace.root, "manifest_load", {"sales": first_dir}
    )
    profile_df = jobs.setup_load_tables(
        spark, data.dir, workspace.root, "manifest_load", {"sales": second_dir}
    )

    assert collect_by_key(
        profile_df, "column_name", "data_type", "n_nulls", "n_distinct"
    ) == {
        "n": ("bigint", 0, 1),
        "x": ("double", 0, 2),
        "flag": ("boolean", 0, 1),
        "day": ("string", 1, 1),
        "none": ("string", 2, 0),
        "big": ("double", 0, 2),
        "a.b": ("double", 0, 1),
        "N_8": ("string", 1, 1),
    }
    assert (
        catalog.scan_table(spark, "spark_catalog.manifest_load", "sales").count() == 2
    )
    assert collect_by_key(
        workspace.read("csv_records", QUARANTINE), "path", "reason"
    ) == {"csv/sales/b.csv": "schema_mismatch"}


def test_loads_empty_table_with_special_characters_in_name(spark, data):
    profile_df = jobs.setup_load_tables(
        spark, data.put(data_files=[file_row("csv/Größe 1%/a.csv", "a\n")])
    )
    assert collect_sorted_rows(profile_df) == [("Größe 1%", "a", 1, "string", 0, 0, 0)]


def test_append_is_atomic_and_idempotent(data, workspace):
    table = AppendOnlyCsvTable(workspace.folder("billing"))
    exports = [
        file_row("1.csv", "a,b\n1,2\n1,2"),
        file_row("2.csv", "a,b\n3,\n4"),
        file_row("3.csv", "b,a\n5,6"),
    ]
    table.append(data.table("data_files", exports[:1]))
    all_files_df = data.table("data_files", [*exports, file_row("4.csv", "")])
    with stopping_before_commit():
        table.append(all_files_df)
    assert collect_sorted_rows(table.read()) == [("1", "2"), ("1", "2")]

    table.append(all_files_df)
    table.append(all_files_df)
    assert collect_sorted_rows(table.read()) == [("1", "2"), ("1", "2"), ("3", None)]
    assert collect_sorted_rows(table.ledger()) == [
        ("1.csv", "loaded", 2, 0),
        ("2.csv", "loaded", 1, 1),
        ("3.csv", "schema_mismatch", 0, 1),
        ("4.csv", "schema_mismatch", 0, 0),
    ]
    assert collect_sorted_rows(table.rejects()) == [
        ("2.csv", 2, "4", "field_count"),
        ("3.csv", 1, "5,6", "schema_mismatch"),
    ]


def test_append_preserves_bare_carriage_returns_and_reports_invalid_encoding(
    data, workspace
):
    table = AppendOnlyCsvTable(workspace.folder("billing"))
    exports = [
        file_row("1.csv", "a,b\r\n1,x\ry\r\n\r\n\r2,z\n"),
        file_row("2.csv", b"a,b\n3,\xff"),
    ]
    table.append(data.table("data_files", exports))
    assert collect_sorted_rows(table.read()) == [("\r2", "z"), ("1", "x\ry")]
    assert collect_sorted_rows(table.ledger()) == [
        ("1.csv", "loaded", 2, 0),
        ("2.csv", "bad_encoding", 0, 1),
    ]


def test_csv_load_into_catalog_table_enforces_schema_on_append(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": 'id,note\n1,"a, ""b""\nc"\n'})
    notes_df = csv_records.read_csv(spark, input_dir)
    catalog.write_table(notes_df, "plain_load", "notes")
    assert (
        collect_sorted_rows(
            catalog.write_table(notes_df, "plain_load", "notes", mode="append")
        )
        == [(1, 'a, "b"\nc')] * 2
    )
    with pytest.raises(AnalysisException):
        catalog.write_table(
            notes_df.withColumn("extra", lit(1)), "plain_load", "notes", mode="append"
        )


def test_staging_a_directory_preserves_paths_and_content(
    spark, data, workspace, tmp_path
):
    files = {
        "audio/2025/a 100%é.mp3": b"\xff\x00",
        "audio/_index.txt": b"x",
        "invoice/.d/empty.txt": b"",
        "other/x": b"1",
    }
    root = write_files(tmp_path / "raw files", files)

    def stage_and_collect_digests(**options):
        listing_df = jobs.setup_stage_volumes(spark, data.dir, folder=root, **options)
        return collect_by_key(
            listing_df.withColumn("path", concat_ws("/", "volume", "rel_path")),
            "path",
            "sha256",
        )

    def compute_expected_digests():
        return {
            path: hashlib.sha256(content).hexdigest()
            for path, content in files.items()
            if path != "other/x"
        }

    assert (
        stage_and_collect_digests(output_dir=workspace.root)
        == compute_expected_digests()
    )
    files["audio/_index.txt"] = b"revised"
    write_files(root, files)
    assert (
        stage_and_collect_digests(output_dir=workspace.root)
        == compute_expected_digests()
    )
    assert (
        collect_by_key(
            Volume(workspace.folder("volumes/audio")).read(), "file_name", "content"
        )["_index.txt"]
        == b"revised"
    )
    assert list(stage_and_collect_digests(pattern="*.mp3")) == [
        "audio/2025/a 100%é.mp3"
    ]


def test_article_ingest_partitions_by_type_and_category(
    spark, data, workspace, tmp_path
):
    lines = [
        "\ufeffID: KB-1",
        "Type: FAQ",
        "Category: Billing",
        "Title: A: b",
        "Tags: x, ,y,x",
        "---",
        "Body",
        "---",
    ]
    article = "\r\n".join(lines) + "\r\n"
    files = {
        "faq/1.txt": article,
        "2.txt": "ID: KB-2",
        "3.txt": "ID:\nID: KB-3\n---",
        "4.txt": b"ID: \xff\n---",
    }
    articles_df = jobs.article_ingest(
        spark, data.dir, workspace.root, write_files(tmp_path / "in", files)
    )

    assert collect_sorted_rows(articles_df, "path", "title", "tags", "body") == [
        ("knowledge_base/faq/1.txt", "A: b", ["x", "y"], "Body\n---")
    ]
    assert all(
        "/type_folder=faq/category_folder=billing/" in path
        for path in articles_df.inputFiles()
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(workspace.read("articles", QUARANTINE))
    ]
    assert reasons == ["no_separator", "no_id", "bad_encoding"]


def test_ticket_ingest_partitions_by_year_and_month(spark, data, workspace, tmp_path):
    header = "Ticket ID: T-1\nCreated: 2024-06-01 10:00:00"
    ticket = f"{header}\n---\nDESCRIPTION:\n---\nStatus: x\n---\nRESOLUTION:\n---\n ok "
    tickets_df = jobs.ticket_ingest(
        spark,
        data.dir,
        workspace.root,
        write_files(tmp_path / "in", {"1": ticket, "2": "x"}),
    )
    assert collect_sorted_rows(
        tickets_df, "ticket_id", "status", "description", "resolution"
    ) == [("T-1", None, "Status: x", "ok")]
    assert all("/year=2024/month=6/" in path for path in tickets_df.inputFiles())
    assert collect_sorted_rows(workspace.read("tickets", QUARANTINE)) == [
        ("support_tickets/2", "no_description")
    ]


def test_article_upsert_ignores_stale_revisions_and_is_idempotent(
    spark, data, workspace
):
    def make_revision(article_id, day):
        text = (
            f"ID: {article_id}\nLast Updated: 2025-01-0{day} 00:00:00\n---\nfrom file"
        )
        return file_row(f"knowledge_base/{article_id}.txt", text)

    existing_articles = [
        {
            "article_id": article_id,
            "last_updated": parse_timestamp("2025-01-02"),
            "body": "stored",
        }
        for article_id in "ABC"
    ]
    revisions = [
        make_revision("A", 1),
        make_revision("B", 2),
        make_revision("C", 3),
        make_revision("D", 1),
        make_revision("", 1),
    ]
    data.put(knowledge_base=existing_articles, data_files=revisions)
    for _ in range(2):
        assert collect_by_key(
            jobs.article_upsert(spark, data.dir, workspace.root),
            "article_id",
            "outcome",
            "body",
        ) == {
            "A": ("kept", "stored"),
            "B": ("kept", "stored"),
            "C": ("updated", "from file"),
            "D": ("inserted", "from file"),
        }
    table = DocumentTable(
        ARTICLE_KIND, workspace, data.table("knowledge_base", existing_articles)
    )
    assert collect_sorted_rows(table.quarantine.read(), "path", "reason") == [
        ("knowledge_base/.txt", "no_id")
    ]

    rows_before = collect_sorted_rows(table.read())
    with stopping_before_commit():
        table.merge_files(data.table("data_files", [make_revision("A", 9)]))
    assert collect_sorted_rows(table.read()) == rows_before
