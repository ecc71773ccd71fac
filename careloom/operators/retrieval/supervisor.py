"""Route requests to specialists and combine their replies."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from careloom.functions.expressions import null_if_empty
from careloom.operators.core.relational import lookup, measured
from careloom.operators.enrichment.rules import with_specialists
from careloom.operators.models.inference import Model
from careloom.operators.retrieval.answers import answer_questions
from careloom.operators.retrieval.knowledge_index import KnowledgeIndex
from careloom.operators.service.customers import filter_named_customers
from careloom.operators.service.mentions import find_mentions
from careloom.sources.storage import materialize

DOCUMENTS, LOOKUP = "documents", "lookup"

# Takes the requests routed to it. Returns one row per request: ``request_id``, ``reply`` and any detail columns.
Specialist = Callable[[DataFrame], DataFrame]

# Reply templates.
CITED_ANSWER = "%s (Sources: %s) Next step: try this, and reply if it does not help."
NO_ARTICLE = "No help article covers this question. Next step: open a ticket so that an agent can look into it."
HISTORY = "Interactions on record: %d (%s)."
NO_HISTORY = "No interactions are on record under this name."
NO_SPECIALIST = (
    "No specialist is available for this request. Next step: pass it on to an agent."
)


def make_document_specialist(
    index: KnowledgeIndex, model: Model | None = None
) -> Specialist:
    """Create a specialist that answers policy, how-to and troubleshooting questions from the knowledge index."""

    def answer_requests(requests: DataFrame) -> DataFrame:
        cited_answer = format_string(CITED_ANSWER, "answer", "citations")
        reply = when(col("answer").isNull(), NO_ARTICLE).otherwise(cited_answer)
        answers = answer_questions(
            requests.select("request_id", "question"), index, model=model
        )
        return answers.select("request_id", "answer", "citations", reply.alias("reply"))

    return answer_requests


def make_history_specialist(
    interactions: DataFrame, names_in_questions: bool = False
) -> Specialist:
    """Create a specialist that reports the requesting customer's interaction counts by issue category.

    With ``names_in_questions``, a question that mentions known customers returns their history instead. This is
    meant for staff questions; a customer could use it to see another customer's history.
    """

    def look_up_history(requests: DataFrame) -> DataFrame:
        named_interactions = filter_named_customers(interactions)
        subjects = filter_named_customers(requests).select("request_id", "name")
        if names_in_questions:
            names = materialize(named_interactions.select("name").distinct())
            mentions = materialize(
                find_mentions(requests, "request_id", "question", names)
            )
            subjects = mentions.unionByName(
                subjects.join(mentions, "request_id", "left_anti")
            )
        # Filter to the requested customers before aggregating, so tasks don't hold counts for every customer.
        relevant_interactions = lookup(
            named_interactions,
            measured(subjects.select("name").distinct()),
            "name",
            "left_semi",
        )
        counts = relevant_interactions.groupBy(
            "name", coalesce("issue_category", lit("(none)")).alias("category")
        ).count()
        by_request = lookup(subjects, counts, "name", "inner").repartition("request_id")
        category_counts = by_request.groupBy("request_id", "category").agg(
            F.sum("count").alias("count")
        )
        entries = transform(
            sort_array(collect_list(struct("category", "count"))),
            lambda entry: concat_ws("=", entry["category"], entry["count"]),
        )
        histories = category_counts.groupBy("request_id").agg(
            F.sum("count").alias("n_interactions"),
            array_join(entries, "; ").alias("history"),
        )
        with_history = requests.join(histories, "request_id", "left").fillna(
            {"n_interactions": 0, "history": ""}
        )
        summary = format_string(HISTORY, "n_interactions", "history")
        reply = when(col("n_interactions") > 0, summary).otherwise(NO_HISTORY)
        return with_history.select(
            "request_id", "n_interactions", "history", reply.alias("reply")
        )

    return look_up_history


def respond(
    requests: DataFrame,
    term_rules: DataFrame,
    specialists: Mapping[str, Specialist],
    default: str = DOCUMENTS,
) -> DataFrame:
    """Return one row per request with its ``specialists``, their detail columns and the combined ``response``."""
    routed = materialize(with_specialists(requests, "question", term_rules, default))
    combined = routed.select(
        "request_id", array_join("specialists", ",").alias("specialists")
    )
    reply_cols = [f"_reply_{i}" for i in range(len(specialists))]
    for reply_col, (name, specialist) in zip(
        reply_cols, specialists.items(), strict=True
    ):
        replies = specialist(
            routed.filter(array_contains("specialists", name)).select(*requests.columns)
        )
        combined = combined.join(
            replies.withColumnRenamed("reply", reply_col), "request_id", "left"
        )
    response = coalesce(
        null_if_empty(concat_ws("\n\n", *reply_cols)), lit(NO_SPECIALIST)
    )
    return combined.withColumn("response", response).drop(*reply_cols)
