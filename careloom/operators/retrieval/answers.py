"""Batch retrieval-augmented generation (Lewis et al., 2020) over a table of questions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from careloom.functions.text import intersection_size, tokens
from careloom.operators.core.relational import (
    compute_once,
    lookup,
    measured,
    estimate_num_partitions,
)
from careloom.operators.models.inference import Model
from careloom.operators.models.language import generate
from careloom.operators.monitoring.archive import TraceArchive
from careloom.operators.retrieval.corpus import CHUNK_KEY
from careloom.operators.retrieval.keyword_search import bm25_hits
from careloom.operators.retrieval.knowledge_index import KnowledgeIndex
from careloom.operators.retrieval.ranking import FEATURES
from careloom.operators.retrieval.word_sets import (
    TOKEN_SET_KEY,
    distinct_queries,
    with_token_set,
)
from careloom.sources.storage import materialize, unique_name
from careloom.sources.tables import SCHEMAS

ANSWER_INSTRUCTION = (
    "Answer the customer's question from the passages below and from nothing else. Cite each passage that you "
    "use by the label in front of it, and end with the next steps that the customer should take."
)
# Target bytes of questions, prompts and answers per archive task. Retrieved passages roughly double this.
TASK_TEXT_BYTES = 32 * 2**20


def _citation(passage: Column) -> Column:
    return concat_ws("#", passage["doc_id"], passage["chunk_no"])


def _select_best_sentence(question_tokens: Column, passages: Column) -> Column:
    """Select the sentence sharing the most tokens with the question. Break ties by passage rank, then position."""

    def score_sentences(passage: Column) -> Column:
        return transform(
            split(passage["text"], r" (?<=[.!?] )"),
            lambda sentence, position: struct(
                (-intersection_size(tokens(sentence), question_tokens)).alias("missed"),
                passage["rank"].alias("rank"),
                position.alias("position"),
                sentence.alias("sentence"),
                passage["doc_id"].alias("doc_id"),
            ),
        )

    return array_min(flatten(transform(passages, score_sentences)))


def _format_passages(passages: Column) -> Column:
    def format_line(passage: Column) -> Column:
        return concat(lit("["), _citation(passage), lit("] "), passage["text"])

    return array_join(transform(passages, format_line), "\n")


def _extract_answers(queries: DataFrame, index: KnowledgeIndex, k: int) -> DataFrame:
    """Return the ``retrieved`` passages, extractive ``answer`` and ``answer_doc_id`` for each query with hits."""
    hits = lookup(
        measured(bm25_hits(queries, index, k)),
        index.chunks().select(*CHUNK_KEY, "text"),
        CHUNK_KEY,
        "inner",
    )
    ranked_passages = sort_array(
        collect_list(struct("rank", *CHUNK_KEY, "score", "text"))
    )
    query_results = (
        hits.groupBy(TOKEN_SET_KEY)
        .agg(ranked_passages.alias("retrieved"))
        .join(queries, TOKEN_SET_KEY)
    )
    return compute_once(
        query_results, best=_select_best_sentence(col(FEATURES), col("retrieved"))
    ).select(
        TOKEN_SET_KEY,
        "retrieved",
        col("best.sentence").alias("answer"),
        col("best.doc_id").alias("answer_doc_id"),
    )


def answer_questions(
    requests: DataFrame, index: KnowledgeIndex, k: int = 3, model: Model | None = None
) -> DataFrame:
    """Answer each request's ``question`` and add the trace columns.

    The new columns are ``retrieved``, ``prompt``, ``answer``, ``answer_doc_id``, ``citations`` and ``error``. By
    default the answer is extracted from a passage. If ``model`` is given, it generates the answer, falling back to
    the extractive answer on failure. Questions with no hits get no answer and are never sent to the model.
    """
    tokenized = with_token_set(requests, "question")
    extractive_answers = _extract_answers(
        materialize(distinct_queries(tokenized)), index, k
    )
    passages = _format_passages(col("retrieved"))
    answers = lookup(
        tokenized, extractive_answers, TOKEN_SET_KEY, row_id=requests.columns[0]
    ).select(
        *requests.columns,
        "retrieved",
        concat(
            lit(f"{ANSWER_INSTRUCTION}\n\n"),
            passages,
            lit("\n\nQuestion: "),
            "question",
        ).alias("prompt"),
        "answer",
        "answer_doc_id",
        concat_ws(",", transform("retrieved", _citation)).alias("citations"),
    )
    if model is None:
        return answers.withColumn("error", lit(None).cast("string"))
    generated = generate(materialize(answers), col("prompt"), model, output="_worded")
    return generated.withColumn("answer", coalesce("_worded", "answer")).drop("_worded")


def _archive_partition_count(traces: DataFrame) -> int:
    """Estimate the partition count for archiving from the size of the traces' text.

    A run's traces share one date and repeat their passages, so partitioning by date would overload a single task.
    """
    n_bytes = F.sum(
        octet_length(concat_ws(" ", "trace_id", "question", "prompt", "answer"))
    )
    return estimate_num_partitions(
        traces.sparkSession, traces.agg(zeroifnull(n_bytes)).first()[0], TASK_TEXT_BYTES
    )


def log_answers(
    answers: DataFrame, archive: TraceArchive, app_version: str
) -> tuple[DataFrame, DataFrame]:
    """Archive one trace per row of ``answer_questions``, using the request log schema.

    Returns the rows with their ``trace_id``, and this run's traces as read back from the archive. New IDs are
    negative and lower than all stored IDs, so they never collide with those of the live assistant.
    """
    run_id = unique_name("run")
    now = datetime.now(UTC).replace(tzinfo=None)
    min_trace_id = (
        archive.table.read().agg(F.min("trace_id")).first()[0]
        if archive.table.exists()
        else None
    )
    trace_id = min(min_trace_id or 0, 0) - 1 - monotonically_increasing_id()
    answers_with_ids = materialize(answers.withColumn("trace_id", trace_id))

    metadata_columns = {
        "ts": lit(now.isoformat()).cast("timestamp_ntz"),
        "app_version": lit(app_version),
    }
    schema = StructType.fromDDL(SCHEMAS["traces"])
    traces = (
        answers_with_ids.withColumns(metadata_columns)
        .withColumn("tokens", array_size(tokens("answer")))
        .to(schema)
    )
    archive.add(traces, run_id, _archive_partition_count(traces))
    return answers_with_ids, archive.table.read([now.date()]).filter(
        col("run_id") == run_id
    ).select(*schema.names)
