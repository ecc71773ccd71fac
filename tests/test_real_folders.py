"""Tests that jobs return the same results whether files are read from a directory or the ``data_files`` table."""

from datetime import UTC
from os import utime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from careloom.plans.directory import get_all_jobs
from careloom.sources.folders import read_folder
from careloom.sources.sinks import Workspace
from careloom.streaming.upserts import InvoiceRegister
from tests.helpers import (
    assert_same_rows,
    file_row,
    collect_by_key,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(scope="module")
def stored_files(sample_dir):
    return pq.read_table(f"{sample_dir}/data_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def tree(stored_files, tmp_path_factory):
    root = write_files(
        tmp_path_factory.mktemp("tree"),
        {file["path"]: file["content"] for file in stored_files},
    )
    for file in stored_files:
        utime(
            Path(root, file["path"]),
            (0, file["modified_at"].replace(tzinfo=UTC).timestamp()),
        )
    return root


@pytest.mark.parametrize(
    ("name", "parameter", "subfolder"),
    [
        ("setup_stage_volumes", "folder", ""),
        ("devices_csv_ingest", "folder", "csv/devices"),
        ("csv_append_load", "folder", "csv/billing"),
        ("article_upsert", "folder", "knowledge_base"),
        ("ticket_ingest", "folder", "support_tickets"),
        ("invoice_details", "folder", "invoice"),
        ("transcribe_audio", "folder", "audio"),
        ("stream_ticket_upsert", "landing_dir", "support_tickets"),
        ("stream_invoice_register", "landing_dir", "invoice"),
    ],
)
def test_folder_source_matches_table_source(
    spark, sample_dir, tree, name, parameter, subfolder
):
    job = get_all_jobs()[name]
    folder_df = job(spark, sample_dir, **{parameter: f"{tree}/{subfolder}"})
    assert_same_rows(
        collect_sorted_rows(folder_df), collect_sorted_rows(job(spark, sample_dir))
    )


def test_paths_are_relative_and_unescaped(spark, tmp_path):
    root = write_files(
        tmp_path / "in 1%",
        {"a b/ü%20.txt": "x", "c.md": "y", "empty.txt": "", "_tmp/d.txt": "z"},
    )
    expected = {"top/a b/ü%20.txt": b"x", "top/empty.txt": b"", "top/_tmp/d.txt": b"z"}
    assert (
        collect_by_key(
            read_folder(spark, f"{root}/", "*.txt", "top/"), "path", "content"
        )
        == expected
    )


def test_hidden_and_empty_files_are_loaded_or_quarantined_consistently_across_sources(
    spark, data, tmp_path
):
    files = {
        name: f"Invoice number: {number}"
        for number, name in enumerate(["a.md", "_b.md", ".c.md", "_2025/d.md"])
    }
    files |= {"empty.md": "", "_dir/.junk.md": "?"}
    data.put(
        data_files=[file_row(f"invoice/{name}", text) for name, text in files.items()]
    )
    root = write_files(tmp_path / "in", files)
    jobs = get_all_jobs()
    table_df, folder_df = (
        jobs["invoice_details"](spark, data.dir, folder=folder)
        for folder in (None, root)
    )
    assert collect_sorted_rows(folder_df) == collect_sorted_rows(table_df)
    for landing_dir in (None, root):
        workspace = Workspace(spark)
        register_df = jobs["stream_invoice_register"](
            spark, data.dir, workspace.root, landing_dir
        )
        assert collect_sorted_rows(register_df, "invoice_number") == [
            ("0",),
            ("1",),
            ("2",),
            ("3",),
        ]
        assert collect_sorted_rows(InvoiceRegister(workspace).quarantine.read()) == [
            ("invoice/_dir/.junk.md", "no_invoice_number"),
            ("invoice/empty.md", "no_invoice_number"),
        ]


def test_read_folder_raises_when_filesystem_cannot_be_fully_listed(spark, tmp_path):
    with patch("careloom.sources.folders.fs") as mock_fs, pytest.raises(
        OSError, match="cannot be listed completely"
    ):
        mock_fs.FileSystem.from_uri.side_effect = OSError("unknown scheme")
        read_folder(spark, write_files(tmp_path, {"a.txt": "x", "empty.txt": ""}))
