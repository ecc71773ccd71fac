"""Test that task count, not task size, grows with passages and answers. All articles and questions are synthetic."""

import json
import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from careloom.operators.core.relational import lookup
from careloom.operators.retrieval import answers, knowledge_index, supervisor
from careloom.plans.inputs import current_index
from tests.helpers import JOBS, collect_by_key, plans_of_stored_steps

N_ARTICLES, N_WORDS, N_QUESTIONS = 200, 10, 120


@pytest.fixture
def support_dir(data):
    bodies = [
        " ".join(f"w{n}x{pos}" for pos in range(N_WORDS)) for n in range(N_ARTICLES)
    ]
    records = [
        {
            "record_id": n,
            "dataset": "core",
            "version": 1,
            "inputs": json.dumps({"question": f"w{n}x0"}),
            "expectations": json.dumps({"expected_docs": [f"KB-{n}"]}),
        }
        for n in range(N_QUESTIONS)
    ]
    return data.put(
        knowledge_base=[
            {"article_id": f"KB-{n}", "body": body} for n, body in enumerate(bodies)
        ],
        support_requests=[
            {"request_id": n, "question": f"w{n}x0"} for n in range(N_QUESTIONS)
        ],
        eval_records=records,
    )


def assert_written_in_parts(base_dir, pattern, n_rows):
    """Assert that the files total `n_rows` rows and that no file (one task's output) holds more than 20% of them."""
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in base_dir.glob(f"{pattern}/*.parquet")
    ]
    assert sum(row_counts) == n_rows
    assert max(row_counts) <= n_rows / 5


def test_single_run_archives_traces_in_multiple_tasks(
    spark, support_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(answers, "TASK_TEXT_BYTES", 3_000)
    answers_df = JOBS["generated_answers"](spark, support_dir, str(tmp_path))
    assert collect_by_key(answers_df, "request_id", "citations") == {
        n: f"KB-{n}#0" for n in range(N_QUESTIONS)
    }
    assert_written_in_parts(tmp_path, "answer_traces/*", N_QUESTIONS)


def test_evaluation_reads_answers_from_all_part_files(
    spark, support_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(answers, "TASK_TEXT_BYTES", 3_000)
    scored_df = JOBS["answer_and_evaluate"](spark, support_dir, str(tmp_path))
    assert collect_by_key(scored_df, "record_id", "citations") == {
        n: f"KB-{n}#0" for n in range(N_QUESTIONS)
    }
    assert_written_in_parts(tmp_path, "answer_traces/*", N_QUESTIONS)


def test_routed_requests_use_postings_written_by_multiple_tasks(
    spark, support_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(knowledge_index, "TASK_POSTINGS", 200)
    responses_df = JOBS["supervisor_response"](spark, support_dir, str(tmp_path))
    assert collect_by_key(responses_df, "request_id", "citations") == {
        n: f"KB-{n}#0" for n in range(N_QUESTIONS)
    }
    assert_written_in_parts(
        tmp_path, "knowledge_index/*-postings-*", N_ARTICLES * N_WORDS
    )


def test_term_counts_for_long_documents_use_multiple_partitions(
    spark, data, workspace, monkeypatch
):
    monkeypatch.setattr(knowledge_index, "TASK_POSTINGS", 200)
    docs = [
        [f"w{(n + pos) % 150}" for pos in range(length)]
        for n, length in enumerate([3, 200, 201, 500] * 4)
    ]
    articles = [
        {"article_id": f"KB-{n}", "body": " ".join(tokens)}
        for n, tokens in enumerate(docs)
    ]
    with plans_of_stored_steps(spark) as plans:
        index = current_index(data.put(knowledge_base=articles), workspace)

    passages = [
        tokens[start : start + 200]
        for tokens in docs
        for start in range(0, max(len(tokens) - 40, 1), 160)
    ]
    term_groupings = map(set, passages), map(set, docs), passages
    counters = [
        Counter(term for terms in grouping for term in terms)
        for grouping in term_groupings
    ]
    expected = {
        term: tuple(counter[term] for counter in counters) for term in counters[0]
    }
    assert (
        collect_by_key(index.terms(), "term", "n_chunks", "n_docs", "n_occurrences")
        == expected
    )
    partition_counts = re.findall(
        r"hashpartitioning\(source#\d+, doc_id#\d+, (\d+)\)", "".join(plans)
    )
    assert max(map(int, partition_counts), default=1) >= 20


@pytest.mark.parametrize(
    ("names_in_questions", "subject", "n_rows"),
    [(False, "Ada N3", 3), (True, "Ada N7", 7)],
)
def test_history_aggregates_only_requested_customers(
    spark, names_in_questions, subject, n_rows
):
    rows = [
        (f"Ada N{n}", category) for n in range(20) for category in ["Billing", None] * n
    ]
    interactions_df = spark.createDataFrame(
        [*rows, (None, "Billing")], "name string, issue_category string"
    )
    requests_df = spark.createDataFrame(
        [
            (1, "Ada N3", "What about Ada N7?"),
            (2, "Nobody", "And me?"),
            (3, None, None),
        ],
        "request_id bigint, name string, question string",
    )
    with patch.object(supervisor, "lookup", side_effect=lookup) as lookup_spy:
        result_df = supervisor.make_history_specialist(
            interactions_df, names_in_questions
        )(requests_df)
    expected = (2 * n_rows, f"(none)={n_rows}; Billing={n_rows}")
    assert collect_by_key(result_df, "request_id", "n_interactions", "history") == {
        1: expected,
        2: (0, ""),
        3: (0, ""),
    }
    assert {row["name"] for row in lookup_spy.call_args.args[1].collect()} == {subject}
