"""Tests that the SQL text functions return the same values as their DataFrame API equivalents."""

import pytest
from pyspark.sql.functions import array_join, col, expr, lit

from careloom.functions import fields, masking, text
from careloom.functions.elements import markdown_document
from careloom.functions.frequencies import summarize
from careloom.operators.enrichment import rules
from careloom.operators.models.backends import Backend
from careloom.plans.enrichment.jobs import TICKET_LABELS, sql_text_functions
from careloom.plans.models.jobs import template_generate
from careloom.sources.tables import load_tables
from tests.helpers import (
    assert_same_rows,
    evaluate_column_function,
    get_query_plan,
    collect_sorted_rows,
)
from tests.odd_tables import EdgeCaseTables


@pytest.mark.parametrize("odd", [False, True])
def test_sql_text_functions_match_dataframe_operators(spark, data, sample_root, odd):
    data_dir = (
        data.put(**EdgeCaseTables(seed=4).tables()) if odd else f"{sample_root}/sf0.001"
    )
    tickets_df, interactions_df, term_rules_df = load_tables(
        spark, data_dir, "support_tickets", "cust_service_data", "term_rules"
    )
    ticket_texts_df = tickets_df.select(
        lit("support_tickets").alias("source"),
        col("ticket_id").alias("row_id"),
        col("description").alias("text"),
        text.similarity("description", "resolution")["similarity"].alias("similarity"),
        array_join(
            markdown_document("resolution")["elements"]["element_type"], ","
        ).alias("element_types"),
    )
    message_texts_df = (
        interactions_df.distinct()
        .join(template_generate(spark, data_dir), "interaction_id")
        .selectExpr(
            "'cust_service_data' AS source",
            "string(interaction_id) AS row_id",
            "issue_description AS text",
            "prompt",
        )
    )
    texts_df = ticket_texts_df.unionByName(message_texts_df, allowMissingColumns=True)
    for operator in (rules.with_label, rules.with_sentiment, rules.with_translation):
        texts_df = operator(texts_df, "text", term_rules_df)
    expected_df = texts_df.select(
        "source",
        "row_id",
        "label",
        "sentiment",
        masking.mask("text"),
        text.tidy("text"),
        "translated",
        summarize("text")["summary"],
        *(fields.extract_labelled_value("text", label) for label in TICKET_LABELS),
        "prompt",
        "similarity",
        "element_types",
    )
    assert_same_rows(
        collect_sorted_rows(sql_text_functions(spark, data_dir)),
        collect_sorted_rows(expected_df),
    )
    elements_match = expr("parse_document(resolution)").eqNullSafe(
        markdown_document("resolution")["elements"]
    )
    assert set(collect_sorted_rows(tickets_df, elements_match)) == {(True,)}


def test_query_model_requires_backend(spark, data):
    for backend, expected in (
        (None, (None, None, "no_backend")),
        (Backend.of("loud", str.upper), (1, "HI", None)),
    ):
        sql_text_functions(spark, data.dir, backend)
        assert collect_sorted_rows(spark.sql("SELECT query_model('hi')")) == [
            (expected,)
        ]


def rule(rule_id, rule_set, term, label, weight=1):
    return {
        "rule_id": rule_id,
        "rule_set": rule_set,
        "term": term,
        "label": label,
        "weight": weight,
    }


@pytest.fixture
def call(spark, data):
    """Register the SQL functions with sample rules and return a helper that evaluates an expression per ``value``."""
    term_rules = [
        rule(1, "category", "Invoice", "billing"),
        rule(2, "category", "router", "technical", 2),
        rule(3, "sentiment", "great", "positive"),
        rule(4, "sentiment", "awful", "negative"),
        rule(5, "sentiment", "meh", None),
        rule(6, "glossary", "hola", "hi"),
        rule(7, "glossary", "hola", "hello", 2),
    ]
    sql_text_functions(spark, data.put(term_rules=term_rules))
    return lambda expression, values, *schema: evaluate_column_function(
        spark, lambda _: expr(expression), values, *schema
    )


def test_expensive_expressions_are_guarded_by_cheap_checks(spark, call):
    def get_expression_plan(expression):
        return get_query_plan(
            spark.range(1).selectExpr("string(id) AS value").selectExpr(expression)
        )

    assert "invoice" not in get_expression_plan(
        "analyze_sentiment(value)"
    ) + get_expression_plan("translate_text(value)")
    assert (
        "RLIKE"
        in get_expression_plan("mask_entities(value)").partition("regexp_replace")[0]
    )
    assert (
        "Contains"
        in get_expression_plan("extract_fields(value, array('A', 'B'))").partition(
            "regexp_extract"
        )[0]
    )
    assert "if (" in get_expression_plan("summarize(value)").partition("sort_array")[0]


def test_rules_apply_to_null_empty_and_repetitive_texts(call):
    expected = {
        None: (None, None, None),
        "": (None, "neutral", ""),
        "meh": (None, "neutral", "meh"),
        "HOLA, invoice": ("billing", "neutral", "hello, invoice"),
        "invoice invoice invoice router awful": (
            "technical",
            "negative",
            "invoice invoice invoice router awful",
        ),
        "meh great": (None, "positive", "meh great"),
        "hola Great awful": (None, "mixed", "hola Great awful"),
    }
    struct_expr = "struct(classify(value, 'category'), analyze_sentiment(value), translate_text(value))"
    assert call(struct_expr, list(expected)) == list(expected.values())


def test_sql_summarize_matches_column_function_for_short_and_long_texts(spark, call):
    texts = [None, "", " ?! ", " Alone. ", "a b. b a.", "One two. Two TWO\n... three"]
    texts += [
        " ".join(f"w{n * n % 17}{'.' * (n % 7 == 3)}" for n in range(length))
        for length in range(90, 112)
    ]
    assert call("summarize(value)", texts) == evaluate_column_function(
        spark, lambda value: summarize(value)["summary"], texts
    )


def test_each_entity_type_is_masked_in_isolation(call):
    # These identifiers and the invalid UTF-8 bytes are synthetic test data.
    minimal_examples = {
        "email": "a@b.cd",
        "imei": "imei 123456789",
        "card": "1234 5678 9012 3456",
        "phone": "(555) 555-0100",
        "ip": "1.2.3.4",
        "account": "sub-1",
    }
    assert minimal_examples.keys() == masking.ENTITY_PATTERNS.keys()
    assert all(
        masked.endswith(masking.MASK)
        for masked in call("mask_entities(value)", list(minimal_examples.values()))
    )
    assert call("mask_entities(value)", [None, "", "12 of 345"]) == [
        None,
        "",
        "12 of 345",
    ]
    assert call("hex(mask_entities(string(value)))", [b"a\xff"], "value binary") == [
        "61EFBFBD"
    ]


def test_fill_template_preserves_literal_braces_and_unknown_placeholders(call):
    expected = {
        None: None,
        "": "",
        "{{a}}{{none}}{{other}}": "{{none}}{{other}}",
        "{{{a}}} {a} {{ a }}\n{{a} {{": "{{{none}}} {a} {{ a }}\n{{a} {{",
    }
    assert call(
        "fill_template(value, map('a', '{{none}}', 'none', NULL))", list(expected)
    ) == list(expected.values())
