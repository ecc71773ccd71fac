"""Test ties, nulls and boundary conditions against hand-calculated results. All rows are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from careloom.operators.service.policies import RETURN_POLICY
from tests.helpers import (
    JOBS,
    assert_same_rows,
    parse_timestamp,
    file_row,
    call_log_row,
    collect_sorted_rows,
)


@pytest.fixture
def expect(spark, data):
    """Return a helper that runs a job on the test tables and checks its rows, optionally on selected columns."""

    def assert_job_output(job_name, expected_rows, columns=""):
        assert_same_rows(
            collect_sorted_rows(JOBS[job_name](spark, data.dir), *columns.split()),
            expected_rows,
        )

    return assert_job_output


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def make_passages(**texts):
    return [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]


def record(record_id, question, **expectations):
    metadata = {"record_id": record_id, "dataset": "core", "version": 1}
    return metadata | {
        "inputs": json.dumps({"question": question}),
        "expectations": json.dumps(expectations),
    }


def make_feedback_rows(*rows):
    return table(
        "feedback_id trace_id reviewer_role reviewer_id label",
        *((i, *row) for i, row in enumerate(rows)),
    )


POLICIES = table(
    "policy_id policy last_updated policy_details window_days defective_window_days max_returns",
    (1, RETURN_POLICY, date(2025, 1, 1), "superseded", 1, 1, 1),
    (2, RETURN_POLICY, date(2025, 1, 1), "current", 30, 60, 2),
    (3, RETURN_POLICY, None, "draft", 1, 1, 1),
)
# Include enough filler articles for terms in the first two to count as rare.
ARTICLES = table(
    "article_id title body",
    ("A", "Router", "Restart it. Wait."),
    ("B", None, "Pay the bill."),
    *((f"F{i}", None, "filler") for i in range(18)),
)


def test_return_review_checks_eligibility_of_latest_return(data, expect):
    returns = [
        (1, "LastDay", parse_timestamp("2025-03-31 23:59")),
        (2, "Late", parse_timestamp("2025-04-01")),
        (3, "Broken", parse_timestamp("2025-04-30"), False),
        (4, "Broken", parse_timestamp("2025-04-30"), True),
        (5, "Often", parse_timestamp("2024-03-01")),
        (6, "Often", parse_timestamp("2024-03-02")),
        *[(7, "Often", parse_timestamp("2025-03-01"))] * 2,
        (8, "Often", parse_timestamp("2025-03-02")),
        (9, "Early", parse_timestamp("2025-02-28")),
        (10, None, parse_timestamp("2025-03-02")),
        (11, "Undated", None),
    ]
    invoices = [
        (name, name, "2025-03-01")
        for name in ("LastDay", "Late", "Broken", "Often", "Early")
    ]
    invoices += [
        ("Z copy", "Late", "2025-03-01"),
        ("A older", "Late", "2025-01-01"),
        ("later", "Late", "2025-04-02"),
    ]
    data.put(
        policies=POLICIES,
        cust_service_data=table(
            "issue_category interaction_id name date_time defective",
            *((" RETURNS", *row) for row in returns),
        ),
        data_files=[
            file_row(
                f"invoice/{file_stem}.md",
                f"Customer name: {name}\nInvoice date: {invoice_date}",
            )
            for file_stem, name, invoice_date in invoices
        ],
    )
    purchase_date = date(2025, 3, 1)
    expect(
        "customer_return_review",
        [
            ("LastDay", 1, 0, "invoice/LastDay.md", purchase_date, 30, 2, "eligible"),
            ("Late", 2, 0, "invoice/Late.md", purchase_date, 31, 2, "outside_window"),
            ("Broken", 4, 0, "invoice/Broken.md", purchase_date, 60, 2, "eligible"),
            (
                "Often",
                8,
                2,
                "invoice/Often.md",
                purchase_date,
                1,
                2,
                "too_many_returns",
            ),
            ("Early", 9, 0, None, None, None, 2, "no_invoice"),
        ],
    )


def test_customer_lookups(data, expect):
    data.put(
        policies=POLICIES,
        cust_service_data=table(
            "interaction_id name date_time issue_category issue_description",
            (1, "Kim", parse_timestamp("2024-04-30 23:00"), "Returns"),
            *[(2, "Kim", parse_timestamp("2024-05-01"), "returns ")] * 2,
            (3, "Kim", parse_timestamp("2025-04-30 23:00"), "Billing"),
            (4, "Lee", parse_timestamp("2025-05-01"), None, "tied"),
            (5, "Kim", parse_timestamp("2025-05-01"), "Billing", "newest"),
            (6, None, None, "Returns"),
        ),
        support_requests=table("request_id name", (1, "Kim"), (2, "kim"), (3, None)),
        data_files=[file_row("invoice/a.md", "Customer name: Kim")],
    )
    latest_date = date(2025, 5, 1)
    policy_date = date(2025, 1, 1)
    today = date(2025, 6, 1)
    expect("latest_interaction", [(latest_date, "Billing", "newest", "Kim")])
    expect(
        "latest_customer_history",
        [
            ("Kim", *category_count, today)
            for category_count in (("Billing", 2), ("Returns", 1), ("returns ", 2))
        ],
    )
    expect("returns_trailing", [("Kim", 2, 1, date(2024, 5, 1)), ("Lee", 0, 0, None)])
    expect(
        "customer_context",
        [
            (
                "Kim",
                5,
                parse_timestamp("2025-05-01"),
                "Billing",
                "newest",
                4,
                2,
                2,
                "current",
                policy_date,
            ),
            (
                "Lee",
                4,
                parse_timestamp("2025-05-01"),
                None,
                "tied",
                1,
                0,
                1,
                "current",
                policy_date,
            ),
        ],
    )
    expect(
        "sql_tool_calls",
        [
            (*counts, latest_date, policy_date)
            for counts in ((1, 3, 5, 1), (2, 0, 0, 0), (3, 0, 0, 0))
        ],
    )


def test_error_code_lookup_ranks_prior_resolutions(data, expect):
    data.put(
        support_tickets=table(
            "ticket_id description resolution resolved_at created_at",
            (
                "new",
                "err7150, xE-100 and E-12",
                None,
                None,
                parse_timestamp("2025-02-01"),
            ),
            ("T9", "ERR-7150 ERR-7150", "nine", parse_timestamp("2025-01-03")),
            ("T10", None, "ten: Err7150", parse_timestamp("2025-01-03")),
            ("T2", "ERR-7150", "two", parse_timestamp("2025-01-02")),
            ("T1", "ERR-7150 E-100", "fourth", parse_timestamp("2025-01-01")),
            ("same time", "ERR-7150", "too new", parse_timestamp("2025-02-01")),
            ("open", "ERR-7150", None, parse_timestamp("2025-01-09")),
        )
    )
    fixes = [(1, "T10", "ten: Err7150"), (2, "T9", "nine"), (3, "T2", "two")]
    expect(
        "error_code_lookup",
        [("new", "ERR-7150", *fix) for fix in fixes],
        "ticket_id error_code rank fix_ticket_id resolution",
    )


def test_document_jobs_handle_loosely_typed_parser_responses(data, expect):
    elements = [
        {"type": "title", "content": " T "},
        7,
        {"type": "table", "content": [1]},
        {"type": "text", "content": "b"},
    ]
    responses = [
        {"document": {"elements": elements, "page_count": "03"}},
        {"document": {"page_count": 2**31}, "error_status": {"a": 1}},
    ]
    calls = [
        call_log_row(call_id, "parser", "x", "binary", response)
        for call_id, response in enumerate(responses)
    ]
    data.put(
        endpoint_logs=[
            *calls,
            calls[0],
            calls[0] | {"call_id": 2, "body": "{} x"},
            calls[0] | {"call_id": 3, "http_status": 500},
        ]
    )
    expect(
        "document_elements",
        [
            (0, 1, "title", " T "),
            (0, 2, None, None),
            (0, 3, "table", "[1]"),
            (0, 4, "text", "b"),
        ],
    )
    expect("document_text", [(0, " T \n\nb", ["[1]"]), (1, "", None), (2, "", None)])
    expect(
        "document_status",
        [
            (0, True, 3, None, 4, 1),
            (1, True, None, '{"a":1}', None, None),
            (2, False, *[None] * 4),
        ],
    )


def test_parses_invoice_line_items(data, expect):
    lines = [
        "| Item | Qty | Unit price | Amount |",
        "|-|",
        "| A | 2 | $1,000.50 | -$0.10 |",
        "| short | 1 |",
    ]
    lines += [
        "| B | 1x | $1.5 | 3.00 |",
        "| Total | | | $9.00 |",
        "",
        "| Other | Qty | Unit price | Amount |",
        "|-|",
        "|C|1|1|1|",
    ]
    data.put(data_files=[file_row("invoice/a.md", "\n".join(lines))])
    expect(
        "invoice_line_items",
        [
            ("invoice/a.md", 1, "A", 2, Decimal("1000.50"), Decimal("-0.10")),
            ("invoice/a.md", 2, "B", None, None, None),
        ],
    )


def test_keyword_rules(data, expect):
    rules = [
        ("category", "Bill", "billing", 2),
        ("category", "slow", "technical", 1),
        ("category", "router", "technical", 1),
        ("sentiment", "good", "positive", 1),
        ("sentiment", "slow", "negative", 1),
        ("glossary", "hola", "hi", 1),
        ("glossary", "hola", "hello", 2),
        ("route", "bill", "lookup", 1),
        ("route", "router", "documents", 9),
    ]
    texts = [
        "Slow, slow router; good BILL",
        "good bill",
        "¡Hola, Kim!",
        "hola dear Kim",
        None,
    ]
    data.put(
        term_rules=table(
            "rule_id rule_set term label weight",
            *((i, *rule) for i, rule in enumerate(rules)),
        ),
        cust_service_data=table("interaction_id issue_description", *enumerate(texts))
        * 2,
        support_requests=table("request_id question", *enumerate(texts)),
    )
    expect(
        "classify_interactions",
        [(0, "billing", 2), (1, "billing", 2), *((i, None, None) for i in (2, 3, 4))],
    )
    expect(
        "interaction_sentiment",
        [
            (0, "mixed", 1, 2),
            (1, "positive", 1, 0),
            (2, "neutral", 0, 0),
            (3, "neutral", 0, 0),
            (4, None, None, None),
        ],
    )
    expect(
        "glossary_translate",
        [
            (0, 0.0, texts[0]),
            (1, 0.0, texts[1]),
            (2, 0.5, "¡hello, Kim!"),
            (3, 1 / 3, texts[3]),
            (4, None, None),
        ],
    )
    expect(
        "route_requests",
        [
            (0, "documents", 1),
            (0, "lookup", 1),
            (1, "lookup", 1),
            *((i, "documents", 0) for i in (2, 3, 4)),
        ],
    )


def test_knowledge_union_combines_articles_and_tickets(data, expect):
    data.put(
        knowledge_base=ARTICLES[:2],
        support_tickets=table(
            "ticket_id description resolution", ("T", "a", "b"), ("U",)
        ),
    )
    expect(
        "knowledge_union",
        [
            ("knowledge_base", "A", "Router", "Router Restart it. Wait."),
            ("knowledge_base", "B", None, "Pay the bill."),
            ("support_tickets", "T", None, "a b"),
            ("support_tickets", "U", None, ""),
        ],
    )


def test_cited_answers_from_call_transcripts(data, expect):
    data.put(
        knowledge_base=ARTICLES,
        data_files=[
            file_row("audio/a.mp3", "heard"),
            file_row("audio/b.mp3", "unheard"),
        ],
        endpoint_logs=[
            call_log_row(
                1, "speech", "heard", "inputs", {"predictions": ["Must I wait?"]}
            )
        ],
    )
    expect(
        "call_cited_answers",
        [
            ("audio/a.mp3", "Must I wait?", "Wait.", "A", "A#0", None),
            ("audio/b.mp3", None, None, None, "", "no_reply"),
        ],
    )


def test_retrieval_metrics(data, expect):
    # The shorter article ranks higher when each article matches one query term.
    records = [
        record(1, "router bill", expected_docs=["A", "A", "gone", 5]),
        record(2, "?", expected_docs=["B"]),
    ]
    data.put(
        knowledge_base=ARTICLES,
        eval_records=[*records, record(3, "router", expected_docs=[])],
    )
    expect("retrieval_eval", [(1, 2, 1, 0.5, 0.5), (2, 1, 0, 0.0, 0.0)])
    data.put(eval_records=[record(1, "Pay the bill", expected_docs=["B"]), records[1]])
    expect(
        "retrieval_compare", [("keyword", 0.5), ("vector", 0.5)], "method mean_recall"
    )


def test_answer_scores(data, expect):
    passages = make_passages(X="one two three", Y="four why")
    data.put(
        eval_records=[
            record(1, "why", expected_facts=["stale"]),
            record(2, "Why", expected_facts=["One", "six"], expected_docs=["Y"]),
        ],
        traces=table(
            "trace_id app_version question answer retrieved",
            *[(1, "v2", " WHY", "One two three four five. One six!", passages)] * 2,
            (2, "v3", "why", "Why four?", [None, *passages]),
            (3, "v3", "two words", "...", passages),
            (4, "v2", None, None, []),
        ),
    )
    expect(
        "eval_precision", [(1, 2, 1 / 3), (2, 2, 0.0), (3, None, None), (4, None, None)]
    )
    expect(
        "eval_chunk_relevance",
        [
            (1, "judged", 2, 0.5, 0.5),
            (2, "judged", 3, 1 / 3, 1 / 3),
            (3, "overlap", 2, 0.5, 1.0),
            (4, "overlap", 0, None, None),
        ],
    )
    expect(
        "version_compare",
        [
            ("groundedness", 1, 0.5, 1.0, 0.5, 1, 0, 0),
            ("relevance", 1, 0.0, 1.0, 1.0, 1, 0, 0),
        ],
    )


def test_feedback_consensus_and_downstream_reports(data, expect):
    data.put(
        knowledge_base=ARTICLES[:3],
        traces=table(
            "trace_id answer retrieved ts",
            (
                1,
                "yes",
                make_passages(A="yes", B="") + make_passages(A=""),
                parse_timestamp("2025-05-01"),
            ),
            (2, "no", make_passages(B="yes", A=""), parse_timestamp("2025-05-02")),
            (3, "yes", make_passages(A="yes")),
            (4, "yes", make_passages(B="yes")),
            (5,),
        ),
        trace_feedback=make_feedback_rows(
            (1, "expert", 1, "bad"),
            (1, "expert", 1, " Good"),
            (1, "user", 2, "bad"),
            (1, "user", 3, "bad"),
            (2, "expert", None, "good"),
            (2, "expert", None, "bad"),
            (3, "expert", 1, "bad"),
            (4, "user", 1, "good"),
            (4, "expert", 1, "great"),
            (9, "user", 1, "good"),
        ),
    )
    expect(
        "feedback_consensus",
        [
            (1, "expert", "good", 1, 1.0),
            (2, "expert", "bad", 2, 0.5),
            (3, "expert", "bad", 1, 1.0),
            (4, "user", "good", 1, 1.0),
            (5, None, None, 0, None),
        ],
    )
    expect("judge_agreement", [(None, 1, 1, 0, 1, 2 / 3, 0.4)])
    latest_ts = parse_timestamp("2025-05-02")
    expect(
        "source_quality_report",
        [
            ("A", 3, 2, 1, 2, 2 / 3, latest_ts),
            ("B", 3, 2, 2, 1, 1 / 3, latest_ts),
            ("F0", 0, 0, 0, 0, None, None),
        ],
    )


def test_policy_article_versions_and_stale_citations(data, expect):
    jan_1 = parse_timestamp("2025-01-01")
    feb_1 = parse_timestamp("2025-02-01")
    data.put(
        knowledge_base=table(
            "article_id title article_type last_updated",
            ("P1", "Fees", "Policy", jan_1),
            ("P9", "Fees", "Policy", feb_1),
            ("P10", "Fees", "Policy", feb_1),
            ("undated", "Fees", "Policy"),
            ("other", "Fees", "policy", feb_1),
        ),
        traces=table(
            "trace_id ts retrieved",
            (1, parse_timestamp("2024-12-31"), make_passages(P1="", other="")),
            (2, jan_1, make_passages(P1="") * 2),
            (3, feb_1, make_passages(P10="", P9="")),
            (4, None, make_passages(P1="")),
        ),
    )
    expect(
        "policy_article_versions",
        [
            ("P1", "Fees", 1, jan_1, feb_1, False),
            ("P10", "Fees", 2, feb_1, feb_1, False),
            ("P9", "Fees", 3, feb_1, None, True),
        ],
    )
    expect(
        "stale_policy_citations",
        [
            (1, "P1", None, True),
            (2, "P1", "P1", False),
            (3, "P10", "P9", True),
            (3, "P9", "P9", False),
        ],
    )


def test_extracts_question_answer_pairs_from_conversations(data, expect):
    data.put(
        conversations=table(
            "conv_id turn role text",
            (1, 1, "user", "ignored"),
            (1, 2, "user", "Why?"),
            (1, 70_000, "assistant", "b"),
            (1, 70_000, "assistant", "a"),
            (2, 1, "user", " why?"),
            (2, 2, "assistant", "again"),
            (2, 3, "user", "blank"),
            (2, 4, "assistant", " "),
            (3, 1, "user", "last"),
            (3, None, "assistant", "unnumbered"),
            (4, 2, "assistant", "elsewhere"),
        )
    )
    expect(
        "conversations_to_eval", [(1, 2, "Why?", "a")], "conv_id turn question answer"
    )


def test_dashboard_metrics(data, expect):
    def make_spans(*steps):
        return table("step duration_ms", *steps)

    data.put(
        traces=table(
            "trace_id ts app_version user_id latency_ms tokens question spans error",
            *[
                (
                    1,
                    parse_timestamp("2025-05-01 10:59"),
                    "v1",
                    7,
                    100,
                    5,
                    "Why",
                    make_spans(("b", 2), ("b", 3), ("a", 5), (None, 9)),
                )
            ]
            * 2,
            (
                2,
                parse_timestamp("2025-05-01 11:00"),
                "v1",
                7,
                200,
                None,
                " why",
                make_spans(("b", 10)),
                "boom",
            ),
            (
                3,
                parse_timestamp("2025-05-02 11:30"),
                None,
                None,
                401,
                None,
                "How",
                make_spans(("a", 0)),
            ),
            (4, None, "v1", 8, 1, 1, " "),
        )
    )
    day1_metrics = (2, 1, 1, 5, 150.0, 195.0)
    day2_metrics = (1, 0, 0, 0, 401.0, 401.0)
    expect(
        "trace_metrics",
        [
            ("day_version", date(2025, 5, 1), "v1", *day1_metrics),
            ("day", date(2025, 5, 1), None, *day1_metrics),
            ("day_version", date(2025, 5, 2), None, *day2_metrics),
            ("day", date(2025, 5, 2), None, *day2_metrics),
            ("total", None, None, 3, 1, 1, 5, 200.0, 380.9),
        ],
    )
    expect("frequent_questions", [("why", 2), ("how", 1)])
    expect(
        "trace_bottlenecks",
        [
            ("v1", "a", 1, 5, 5, 0.25, 1),
            ("v1", "b", 2, 15, 10, 0.75, 1),
            (None, "a", 1, 0, 0, None, 1),
        ],
    )
    expect(
        "trace_anomalies",
        [
            (parse_timestamp("2025-05-01 10:00"), 1, 0, 100.0, None, False),
            (parse_timestamp("2025-05-01 11:00"), 1, 1, 200.0, 100.0, False),
            (parse_timestamp("2025-05-02 11:00"), 1, 0, 401.0, 200.0, True),
        ],
    )
