"""Tests for column pruning and shuffles in the jobs' physical plans."""

import re

import pytest

from careloom.plans.directory import get_all_jobs
from tests.helpers import get_query_plan

JOBS = get_all_jobs()


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "trace_metrics",
            {
                "trace_id",
                "ts",
                "user_id",
                "app_version",
                "latency_ms",
                "tokens",
                "error",
            },
        ),
        ("eval_relevance", {"trace_id", "question", "answer"}),
        ("returns_trailing", {"interaction_id", "name", "date_time", "issue_category"}),
        ("order_history", {"name", "issue_category"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, name, columns):
    assert (
        get_scanned_columns(get_query_plan(JOBS[name](spark, sample_dir), "formatted"))
        == columns
    )


def test_passage_text_is_pruned_when_only_ids_are_needed(spark, sample_dir):
    scanned_columns = get_scanned_columns(
        get_query_plan(JOBS["source_quality_report"](spark, sample_dir), "formatted")
    )
    assert "doc_id" in scanned_columns and not scanned_columns & {
        "text",
        "body",
        "note",
    }


@pytest.mark.parametrize(
    "name", ["classify_interactions", "interaction_sentiment", "eval_groundedness"]
)
def test_texts_are_scored_before_deduplication(spark, sample_dir, name):
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*)\)",
        get_query_plan(JOBS[name](spark, sample_dir)),
    )
    assert not re.search("description|answer|retrieved", shuffle_keys)


@pytest.mark.parametrize(
    "name",
    ["summarize_resolutions", "chunk_documents", "parse_html_pages", "audio_payload"],
)
def test_row_level_transforms_do_not_shuffle_by_key(spark, sample_dir, name):
    assert "hashpartitioning" not in get_query_plan(JOBS[name](spark, sample_dir))
