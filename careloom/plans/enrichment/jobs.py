"""Jobs that classify, clean and summarize customer messages and tickets without a hosted model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, when

from careloom.functions.fields import error_codes, extract_labelled_values
from careloom.functions.frequencies import summarize
from careloom.functions.masking import ENTITY_PATTERNS, mask_with_counts
from careloom.functions.text import normalize_for_comparison, similarity, tidy
from careloom.operators.core.relational import compute_once, select_distinct
from careloom.operators.enrichment import rules
from careloom.operators.enrichment.classifier import (
    TextClassifier,
    accuracy_per_label,
    assign_time_split,
)
from careloom.operators.enrichment.priority import PRIORITIES
from careloom.operators.models.inference import Backends
from careloom.operators.service import sql_functions
from careloom.sources.catalog import attach_data_dir
from careloom.sources.sinks import Workspace
from careloom.sources.tables import load_table

TICKET_LABELS = ("Device", "Location", "Callback")
TICKET_CATEGORIES = ("technical", "billing", "account", "services")
# Train/test cutoff: tickets created before this date form the training set, and the rest form the test set.
TEST_FROM = date(2025, 3, 1)
# Tuned over powers of two up to 32, holding out the most recent 20% of the training tickets for validation.
SMOOTHING = {"category": 4.0, "priority": 16.0}

_MESSAGE_COLUMN = "issue_description"


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cust_service_data", spread=True).select(
        "interaction_id", _MESSAGE_COLUMN
    )


def _load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "support_tickets", spread=True)


def classify_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a support category to each customer message using weighted keyword rules."""
    labelled_df = rules.with_label(
        _load_messages(spark, data_dir),
        _MESSAGE_COLUMN,
        load_table(spark, data_dir, "term_rules"),
    )
    return select_distinct(labelled_df, "interaction_id", "label", "score")


def interaction_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the sentiment of each customer message as positive, negative, mixed or neutral."""
    sentiment_df = rules.with_sentiment(
        _load_messages(spark, data_dir),
        _MESSAGE_COLUMN,
        load_table(spark, data_dir, "term_rules"),
    )
    return select_distinct(
        sentiment_df, "interaction_id", "sentiment", "n_positive", "n_negative"
    )


def glossary_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate messages in the glossary's language into rough English word by word, leaving others unchanged."""
    translated_df = rules.with_translation(
        _load_messages(spark, data_dir),
        _MESSAGE_COLUMN,
        load_table(spark, data_dir, "term_rules"),
    )
    return select_distinct(translated_df, "interaction_id", "coverage", "translated")


def mask_entities(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = tuple(ENTITY_PATTERNS)
) -> DataFrame:
    """Mask personal and account identifiers in customer messages and count them by entity type."""
    masked_df = compute_once(
        _load_messages(spark, data_dir), result=mask_with_counts(_MESSAGE_COLUMN, kinds)
    )
    return select_distinct(masked_df, "interaction_id", "result.*")


def fix_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace, punctuation and initial capitalization in customer messages."""
    cleaned_df = compute_once(
        _load_messages(spark, data_dir), fixed_text=tidy(_MESSAGE_COLUMN)
    )
    is_changed = col("fixed_text") != col(_MESSAGE_COLUMN)
    return select_distinct(
        cleaned_df, "interaction_id", "fixed_text", is_changed.alias("changed")
    )


def extract_ticket_fields(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = TICKET_LABELS
) -> DataFrame:
    """Extract labelled fields and error codes from ticket descriptions."""
    extracted_df = compute_once(
        _load_tickets(spark, data_dir),
        fields=extract_labelled_values("description", labels),
    )
    return extracted_df.select(
        "ticket_id",
        "fields.*",
        array_join(error_codes("description"), ",").alias("error_codes"),
    )


def summarize_resolutions(
    spark: SparkSession, data_dir: str, sentences: int = 1
) -> DataFrame:
    """Generate an extractive summary of each ticket's resolution."""
    summaries_df = compute_once(
        _load_tickets(spark, data_dir), result=summarize("resolution", sentences)
    )
    return summaries_df.select("ticket_id", "result.*")


def text_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text similarity between each ticket's description and resolution."""
    similarity_df = compute_once(
        _load_tickets(spark, data_dir), result=similarity("description", "resolution")
    )
    return similarity_df.select("ticket_id", "result.*")


def sql_text_functions(
    spark: SparkSession, data_dir: str, backend: Backends | None = None
) -> DataFrame:
    """Register the SQL text functions and apply them to all tickets and messages in a single statement."""
    sql_functions.register_text_functions(
        spark, attach_data_dir(spark, data_dir, sql_functions.TABLES), backend
    )
    # The expensive work follows deduplication, so set an explicit partition count to prevent AQE coalescing by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    interactions_df = load_table(spark, data_dir, "cust_service_data").repartition(
        num_partitions, "interaction_id"
    )
    messages_df = select_distinct(
        interactions_df, "interaction_id", "name", "issue_category", _MESSAGE_COLUMN
    )
    return sql_functions.prepare_texts(_load_tickets(spark, data_dir), messages_df)


def _train_and_predict(
    tickets_df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    test_from: date,
    workspace: Workspace,
) -> DataFrame:
    """Train on tickets before ``test_from``, predict all tickets with the saved model, and write test accuracy."""
    examples_df = tickets_df.withColumn(
        "actual",
        when(
            normalize_for_comparison(label_col).isin(*labels),
            normalize_for_comparison(label_col),
        ),
    ).select(
        "ticket_id",
        assign_time_split("actual", "created_at", test_from).alias("split"),
        "actual",
        "description",
    )
    model_folder = workspace.folder(f"{label_col}_model")
    train_df = examples_df.filter(col("split") == "train")
    TextClassifier.train(
        train_df, "description", "actual", labels, model_folder, SMOOTHING[label_col]
    )
    classifier = TextClassifier.load(model_folder)
    predictions_df = workspace.publish(
        f"{label_col}_predictions", classifier.predict(examples_df, "description")
    )
    workspace.publish(f"{label_col}_accuracy", accuracy_per_label(predictions_df))
    return predictions_df


def learned_ticket_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a classifier on agent-assigned categories and predict each ticket's category from its description.

    Accuracy is written to ``category_accuracy``.
    """
    return _train_and_predict(
        _load_tickets(spark, data_dir),
        "category",
        TICKET_CATEGORIES,
        test_from,
        Workspace(spark, output_dir),
    )


def learned_ticket_priority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a classifier on agent-assigned priorities and predict each ticket's priority from its description.

    Accuracy is written to ``priority_accuracy``.
    """
    return _train_and_predict(
        _load_tickets(spark, data_dir),
        "priority",
        PRIORITIES,
        test_from,
        Workspace(spark, output_dir),
    )
