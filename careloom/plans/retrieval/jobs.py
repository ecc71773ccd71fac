"""Jobs that index and search articles and tickets, and use them to answer pending requests.

Jobs that search an index use the one in ``output_dir``, building it if it is missing and refreshing it if its
source tables have changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from careloom.concurrency import map_concurrently
from careloom.operators.enrichment.rules import with_specialists
from careloom.operators.ingest.revisions import ARTICLE_KIND, TICKET_KIND, DocumentKind
from careloom.operators.models.call_log import PARSER, SPEECH
from careloom.operators.models.inference import Backends, Model
from careloom.operators.models.speech import transcribe
from careloom.operators.monitoring.archive import ANSWER_TRACES, TraceArchive
from careloom.operators.retrieval import passage_vectors, supervisor
from careloom.operators.retrieval.answers import answer_questions, log_answers
from careloom.operators.retrieval.corpus import (
    CHUNK_KEY,
    CHUNK_OVERLAP,
    CHUNK_WORDS,
    KnowledgeSource,
    combine_sources,
    cut_into_chunks,
    support_sources,
)
from careloom.operators.retrieval.file_corpus import (
    build_file_sources,
    extract_file_texts,
)
from careloom.operators.retrieval.keyword_search import search_keywords
from careloom.operators.retrieval.knowledge_index import KnowledgeIndex
from careloom.operators.retrieval.similar_texts import find_similar_texts
from careloom.operators.retrieval.vector_index import VectorIndex
from careloom.operators.retrieval.vector_search import (
    HASHED_DIMENSIONS,
    embed,
    find_nearest_neighbors,
    search_by_embedding,
    filter_valid_vectors,
)
from careloom.plans.inputs import (
    KNOWLEDGE_INDEX,
    KNOWLEDGE_TABLES,
    current_index,
    load_knowledge,
    load_replies,
)
from careloom.sources.files import ARTICLES, AUDIO, INVOICES, TICKETS, load_collection
from careloom.sources.folders import list_folder
from careloom.sources.sinks import Workspace
from careloom.sources.storage import materialize
from careloom.sources.tables import (
    listing_digest,
    load_table,
    load_tables,
    tables_digest,
)

# Dimensionality of the embeddings stored with articles and requests.
STORED_DIMENSIONS = 32
VECTOR_INDEX = "vector_index"
PASSAGE_VECTOR_INDEX = "passage_vector_index"
FILE_INDEX = "file_index"


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "support_requests").select(
        "request_id", "question"
    )


def _load_article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        load_table(spark, data_dir, "knowledge_base"), "article_id", STORED_DIMENSIONS
    )


def _load_request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        load_table(spark, data_dir, "support_requests"), "request_id", STORED_DIMENSIONS
    )


def _load_revised_documents(
    data_dir: str, workspace: Workspace
) -> dict[str, KnowledgeSource]:
    spark = workspace.spark

    def load_changes(kind: DocumentKind) -> DataFrame:
        documents = load_table(spark, data_dir, kind.table)
        files = load_collection(spark, data_dir, kind.table)
        return kind.changes(documents, files, workspace)

    return support_sources(
        *map_concurrently(spark, load_changes, (ARTICLE_KIND, TICKET_KIND))
    )


def knowledge_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union articles and tickets into a single corpus of unchunked documents."""
    return combine_sources(
        support_sources(*load_tables(spark, data_dir, *KNOWLEDGE_TABLES))
    )


def chunk_documents(
    spark: SparkSession,
    data_dir: str,
    size: int = CHUNK_WORDS,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Split articles and tickets into overlapping passages."""
    return cut_into_chunks(
        combine_sources(load_knowledge(spark, data_dir)), size, overlap
    )


def knowledge_index_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Mapping[str, KnowledgeSource] | None = None,
) -> DataFrame:
    """Rebuild the search index from named sources (articles and tickets by default) and return its terms."""
    folder = Workspace(spark, output_dir).folder(KNOWLEDGE_INDEX)
    digest = None if sources else tables_digest(spark, data_dir, *KNOWLEDGE_TABLES)
    return KnowledgeIndex.build(
        folder, sources or load_knowledge(spark, data_dir), built_from=digest
    ).terms()


def knowledge_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index new and updated documents from article and ticket files, and return the changed terms."""
    workspace = Workspace(spark, output_dir)
    previous_index = current_index(data_dir, workspace)
    changes = _load_revised_documents(data_dir, workspace)
    return KnowledgeIndex.refresh(
        workspace.folder(KNOWLEDGE_INDEX), changes
    ).changes_since(previous_index)


def keyword_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` passages for each question, ranked by BM25."""
    index = current_index(data_dir, Workspace(spark, output_dir))
    return search_keywords(_load_questions(spark, data_dir), "question", index, k).drop(
        "question"
    )


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends | None = None,
    dimensions: int = HASHED_DIMENSIONS,
) -> DataFrame:
    """Write a unit-length embedding for each passage, using feature hashing if no backend is given."""
    workspace = Workspace(spark, output_dir)
    embedded = embed(
        chunk_documents(spark, data_dir),
        "text",
        Model.if_given(backend, workspace),
        dimensions,
    )
    return workspace.publish(
        "chunk_vectors", embedded.select(*CHUNK_KEY, "norm", "embedding")
    )


def chunk_vector_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    backend: Backends | None = None,
    dimensions: int = HASHED_DIMENSIONS,
) -> DataFrame:
    """Return the ``k`` nearest passages for each question, embedding both as in ``embed_chunks``."""
    model = Model.if_given(backend, Workspace(spark, output_dir))
    passages = embed(
        chunk_documents(spark, data_dir), "text", model, dimensions
    ).select(*CHUNK_KEY, "embedding")
    return search_by_embedding(
        _load_questions(spark, data_dir), "question", passages, k, model, dimensions
    ).drop("question")


def vector_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest articles for each request by exact cosine similarity of their stored embeddings."""
    return find_nearest_neighbors(
        _load_request_vectors(spark, data_dir),
        _load_article_vectors(spark, data_dir),
        STORED_DIMENSIONS,
        k,
    )


def vector_index_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the vector index by clustering article embeddings, and return each article's cluster assignment."""
    folder = Workspace(spark, output_dir).folder(VECTOR_INDEX)
    digest = tables_digest(spark, data_dir, "knowledge_base")
    index = VectorIndex.build(
        folder,
        _load_article_vectors(spark, data_dir),
        STORED_DIMENSIONS,
        built_from=digest,
    )
    return index.vectors().select("article_id", "list_id", "centre_score")


def vector_index_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    n_probe: int | None = None,
) -> DataFrame:
    """Search the vector index for each request's approximate nearest articles. ``n_probe`` trades speed for recall."""
    folder = Workspace(spark, output_dir).folder(VECTOR_INDEX)
    digest = tables_digest(spark, data_dir, "knowledge_base")
    if folder.latest() is None:
        VectorIndex.build(
            folder,
            _load_article_vectors(spark, data_dir),
            STORED_DIMENSIONS,
            built_from=digest,
        )
    elif VectorIndex.open(folder).built_from != digest:
        VectorIndex.refresh(
            folder, _load_article_vectors(spark, data_dir), built_from=digest
        )
    return VectorIndex.open(folder).search(
        _load_request_vectors(spark, data_dir), k, n_probe
    )


def vector_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed and upsert new and updated passages from article and ticket files. Return each passage's change status."""
    workspace = Workspace(spark, output_dir)
    folder = workspace.folder(PASSAGE_VECTOR_INDEX)
    digest = tables_digest(spark, data_dir, *KNOWLEDGE_TABLES)
    previous_index = passage_vectors.ensure_current_index(
        folder, load_knowledge(spark, data_dir), digest
    )
    return passage_vectors.diff_indexes(
        previous_index,
        passage_vectors.upsert_documents(
            folder, _load_revised_documents(data_dir, workspace)
        ),
    )


def similar_resolved_tickets(
    spark: SparkSession, data_dir: str, k: int = 3, minimum: float = 0.5
) -> DataFrame:
    """For each unresolved ticket, find the resolved tickets with the most similar descriptions."""
    tickets = load_table(spark, data_dir, "support_tickets", spread=True)
    is_open = col("resolution").isNull()
    unresolved = tickets.filter(is_open).select("ticket_id", "description")
    resolved = tickets.filter(~is_open).select(
        col("ticket_id").alias("match_ticket_id"), "description"
    )
    matches = find_similar_texts(unresolved, resolved, "description", k, minimum)
    return matches.select(
        "ticket_id", "rank", "match_ticket_id", col("score").alias("similarity")
    )


def _answer_and_log_traces(
    data_dir: str, workspace: Workspace, model: Model | None, app_version: str
) -> DataFrame:
    answers = answer_questions(
        _load_questions(workspace.spark, data_dir),
        current_index(data_dir, workspace),
        model=model,
    )
    return log_answers(answers, TraceArchive(workspace, ANSWER_TRACES), app_version)[0]


def cited_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends | None = None,
    app_version: str = "cited",
) -> DataFrame:
    """Answer each question with a cited sentence or backend-generated text, and log traces to ``answer_traces``."""
    workspace = Workspace(spark, output_dir)
    answers = _answer_and_log_traces(
        data_dir, workspace, Model.if_given(backend, workspace), app_version
    )
    return answers.select("request_id", "answer", "answer_doc_id", "citations")


def generated_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends | None = None,
    app_version: str = "generated",
) -> DataFrame:
    """Use a language model to generate a cited answer with next steps for each question.

    If the model fails or is not configured, ``error`` is set and the answer falls back to a quoted passage.
    """
    workspace = Workspace(spark, output_dir)
    answers = _answer_and_log_traces(
        data_dir, workspace, Model(backend, workspace), app_version
    )
    return answers.select("request_id", "question", "answer", "citations", "error")


def answers_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Mapping[str, str] | None = None,
    decoder: Backends | None = None,
) -> DataFrame:
    """Answer each question from raw files, including scans, and cite the source files.

    ``folders`` maps source names to filesystem directories and defaults to the articles, tickets and invoices in
    ``data_files``. Files are reparsed only if they or the call log have changed, or a ``decoder`` is given.
    Files that cannot be indexed are listed in ``unindexed_files``.
    """
    workspace = Workspace(spark, output_dir)
    source_dirs = folders or dict.fromkeys((ARTICLES, TICKETS, INVOICES))
    listing_digests = (
        f"{name}={listing_digest(list_folder(spark, root))}"
        for name, root in source_dirs.items()
        if root
    )
    tables = ["endpoint_logs"] if folders else ["endpoint_logs", "data_files"]
    digest = " ".join([tables_digest(spark, data_dir, *tables), *listing_digests])
    folder = workspace.folder(FILE_INDEX)
    if (
        folder.latest() is None
        or KnowledgeIndex.open(folder).built_from != digest
        or decoder
    ):
        files = reduce(
            DataFrame.unionByName,
            (load_collection(spark, data_dir, *entry) for entry in source_dirs.items()),
        )
        logged_replies = load_replies(spark, data_dir, PARSER)
        model = Model.if_given(decoder, workspace)
        texts = materialize(extract_file_texts(files, logged_replies, model))
        workspace.publish("unindexed_files", texts.select("path", "reason").dropna())
        update_index = (
            KnowledgeIndex.build
            if folder.latest() is None
            else KnowledgeIndex.synchronize
        )
        update_index(folder, build_file_sources(texts, source_dirs), built_from=digest)
    answers = answer_questions(
        _load_questions(spark, data_dir), KnowledgeIndex.open(folder)
    )
    return answers.select(
        "request_id", "answer", col("answer_doc_id").alias("answer_path"), "citations"
    )


def call_cited_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    speech_backend: Backends | None = None,
) -> DataFrame:
    """Answer each call with a cited sentence from the knowledge index. ``error`` reports transcription failures."""
    workspace = Workspace(spark, output_dir)
    clips = load_collection(spark, data_dir, AUDIO, folder, spread=False)
    transcripts = transcribe(
        clips,
        load_replies(spark, data_dir, SPEECH),
        Model.if_given(speech_backend, workspace),
    )
    questions = materialize(
        transcripts.select("path", "transcript", "error").toDF(
            "path", "question", "speech_error"
        )
    )
    answers = answer_questions(questions, current_index(data_dir, workspace))
    result = answers.select(
        "path", "question", "answer", "answer_doc_id", "citations", "speech_error"
    )
    return result.withColumnsRenamed(
        {"question": "transcript", "speech_error": "error"}
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request to the specialists with the best keyword match, defaulting to the document specialist."""
    term_rules = load_table(spark, data_dir, "term_rules")
    routed = with_specialists(
        _load_questions(spark, data_dir),
        "question",
        term_rules,
        default=supervisor.DOCUMENTS,
    )
    return routed.select(
        "request_id", explode_outer("specialists").alias("specialist"), "overlap"
    )


def supervisor_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specialists: Mapping[str, supervisor.Specialist] | None = None,
    names_in_questions: bool = False,
) -> DataFrame:
    """Route each request to named specialists (documents and history lookup by default) and combine their replies."""
    if specialists is None:
        index = current_index(data_dir, Workspace(spark, output_dir))
        interactions = load_table(spark, data_dir, "cust_service_data")
        specialists = {
            supervisor.DOCUMENTS: supervisor.make_document_specialist(index),
            supervisor.LOOKUP: supervisor.make_history_specialist(
                interactions, names_in_questions
            ),
        }
    requests = load_table(spark, data_dir, "support_requests").select(
        "request_id", "name", "question"
    )
    return supervisor.respond(
        requests, load_table(spark, data_dir, "term_rules"), specialists
    )
