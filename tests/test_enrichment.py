"""Tests for keyword rules and trained text classifiers."""

from collections import Counter

import pytest

from careloom.functions.text import tokens
from careloom.operators.enrichment import rules
from careloom.operators.enrichment.classifier import TextClassifier
from careloom.plans.enrichment import jobs
from tests.helpers import parse_timestamp, get_query_plan, collect_sorted_rows, settings
from tests.odd_tables import EdgeCaseTables


def test_inline_and_join_based_rule_matching_are_equivalent(data):
    tables = EdgeCaseTables(seed=5).tables()
    tickets = [
        {"ticket_id": "none"},
        {"ticket_id": "blank", "description": "!"},
        *tables["support_tickets"],
    ]
    tickets_df = data.table("support_tickets", tickets).select(
        "ticket_id", "description"
    )
    category_rules = rules.rule_set(
        data.table("term_rules", tables["term_rules"]), "category"
    )

    inline_df, joined_df = (
        rules.with_matches(tickets_df, tokens("description"), category_rules, limit)
        for limit in (100, 3)
    )
    assert "Exchange" not in get_query_plan(inline_df) and "Join" in get_query_plan(
        joined_df
    )
    inline_matches, join_matches = (
        {
            key: matches and [sorted(group or []) for group in matches]
            for key, matches in collect_sorted_rows(df, "ticket_id", "matches")
        }
        for df in (inline_df, joined_df)
    )
    assert inline_matches == join_matches
    assert any(any(matches or []) for matches in join_matches.values())


def test_extract_ticket_fields_supports_custom_labels(spark, data):
    data.put(
        support_tickets=[
            {"ticket_id": "T", "description": "Order number: 7\nDevice: X"}
        ]
    )
    extracted_df = jobs.extract_ticket_fields(spark, data.dir, labels=["Order number"])
    assert extracted_df.first().asDict() == {
        "ticket_id": "T",
        "order_number": "7",
        "error_codes": "",
    }


@pytest.mark.parametrize(
    ("job", "column", "margin"),
    [
        (jobs.learned_ticket_category, "category", 0.35),
        (jobs.learned_ticket_priority, "priority", 0.25),
    ],
)
def test_classifiers_beat_majority_class_baseline_on_test_split(
    spark, sample_root, workspace, job, column, margin
):
    rows = collect_sorted_rows(job(spark, f"{sample_root}/sf0.1", workspace.root))
    train_label_counts = Counter(
        actual for _, split, actual, *_ in rows if split == "train"
    )
    test_pairs = [
        (actual, predicted)
        for _, split, actual, predicted, _ in rows
        if split == "test"
    ]
    n_correct = sum(actual == predicted for actual, predicted in test_pairs)
    n_baseline_correct = sum(
        actual == train_label_counts.most_common(1)[0][0] for actual, _ in test_pairs
    )
    assert (n_correct - n_baseline_correct) / len(test_pairs) >= margin
    assert all(
        predicted in train_label_counts and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )

    report = collect_sorted_rows(workspace.read(f"{column}_accuracy"))
    assert sum(n_rows * accuracy for _, n_rows, accuracy in report) == pytest.approx(
        n_correct
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_sorted_rows(job(spark, f"{sample_root}/sf0.1")) == rows


def test_classifier_trains_on_tickets_before_cutoff_and_predicts_for_all(
    spark, data, workspace
):
    train_ts = parse_timestamp("2025-02-28 23:59:59")
    test_ts = parse_timestamp("2025-03-01")
    examples = [("Billing", train_ts, "fee")] * 3 + [
        (" TECHNICAL", train_ts, "router")
    ] * 2
    examples += [("Account", test_ts, "router")] * 9
    examples += [("Billing", None, "unseen"), ("other", train_ts, None)]
    tickets = [
        {
            "ticket_id": str(i),
            "category": category,
            "created_at": created_at,
            "description": description,
        }
        for i, (category, created_at, description) in enumerate(examples)
    ]
    predictions_df = jobs.learned_ticket_category(
        spark, data.put(support_tickets=tickets), workspace.root
    )
    assert set(collect_sorted_rows(predictions_df, "split", "actual", "predicted")) == {
        ("train", "billing", "billing"),
        ("train", "technical", "technical"),
        ("test", "account", "technical"),
        ("test", "billing", "billing"),
        ("unlabelled", None, "billing"),
    }
    saved_model = TextClassifier.load(workspace.folder("category_model"))
    new_ticket_df = spark.createDataFrame([(1, "Router?")], "id int, text string")
    assert saved_model.predict(new_ticket_df, "text").first().predicted == "technical"
