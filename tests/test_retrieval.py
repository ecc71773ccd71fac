"""Tests for search indexes, retrieval and answer generation, using brute-force results as a baseline."""

import math
import re
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, format_string, lit

from careloom.operators.documents.parsing import parse_pages
from careloom.operators.models.backends import Backend
from careloom.operators.monitoring.archive import ANSWER_TRACES, TraceArchive
from careloom.operators.retrieval import kmeans, vector_index, vector_search
from careloom.operators.retrieval.corpus import (
    KnowledgeSource,
    cut_into_chunks,
    parsed_source,
)
from careloom.operators.retrieval.knowledge_index import KnowledgeIndex
from careloom.operators.retrieval.similar_texts import find_similar_texts
from careloom.operators.retrieval.tiles import TiledSearch, store_search_inputs
from careloom.operators.retrieval.vector_index import VectorIndex
from careloom.plans.inputs import KNOWLEDGE_INDEX
from careloom.plans.retrieval import jobs
from careloom.sources.sinks import Workspace
from careloom.sources.tables import load_table
from tests.fake_models import make_failing_reply
from tests.helpers import (
    assert_same_rows,
    file_row,
    collect_by_key,
    call_log_row,
    get_query_plan,
    collect_sorted_rows,
    settings,
    stopping_before_commit,
    write_files,
)

# Include enough filler articles for the terms in the first two to count as rare.
ARTICLES = [
    {"article_id": "KB-1", "body": "Intro. Restart the router twice."},
    {"article_id": "KB-2", "body": "Pay the bill online."},
    *({"article_id": f"KB-9{i}", "body": "the filler"} for i in range(20)),
]


def notes(spark, **texts):
    notes_df = spark.createDataFrame(list(texts.items()), "id string, text string")
    return {"notes": KnowledgeSource(notes_df, "id", ["text"])}


def make_embeddings_df(spark, key_col, matrix):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), f"{key_col} int, embedding array<double>"
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def top_k_pairs(scores, k, minimum=-1):
    """Return ``(row, rank, column, score)`` for each row's top ``k`` columns that score at least ``minimum``."""
    ranked = np.argsort(-scores.round(6), axis=1, kind="stable")[:, :k].tolist()
    pairs = [
        (row, rank, column)
        for row, columns in enumerate(ranked)
        for rank, column in enumerate(columns, start=1)
    ]
    return [
        (*pair, float(scores[pair[0], pair[2]]))
        for pair in pairs
        if scores[pair[0], pair[2]].round(6) >= minimum
    ]


@pytest.fixture(scope="module")
def clustered_vectors():
    """Return query and item vectors in 30 clusters. A third of the items are duplicates; some queries are outliers."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 12))
    queries, items = (
        centroids[rng.integers(30, size=n)] + rng.normal(0, 0.1, (n, 12))
        for n in (200, 600)
    )
    items[rng.choice(600, 200, replace=False)] = items[0] * rng.choice(
        [1, 2, 4], (200, 1)
    )
    queries[:20], queries[20:60] = rng.normal(size=(20, 12)), items[0]
    return queries, items


@pytest.mark.parametrize(("size", "overlap"), [(5, 2), (4, 0), (3, 2)])
def test_chunking_covers_all_words_without_redundant_chunks(spark, size, overlap):
    words_by_doc = {
        str(length): [f"w{i}" for i in range(length)] for length in range(14)
    }
    rows = [("s", doc_id, " \n".join(words)) for doc_id, words in words_by_doc.items()]
    chunks_df = cut_into_chunks(
        spark.createDataFrame(rows, "source string, doc_id string, text string"),
        size,
        overlap,
    )
    reconstructed = {doc_id: [] for doc_id in words_by_doc}
    for _, doc_id, chunk_no, n_words, text in collect_sorted_rows(chunks_df):
        new_words = text.split(" ")[overlap if chunk_no else 0 :]
        assert new_words and n_words <= size
        reconstructed[doc_id] += new_words
    assert reconstructed == words_by_doc


def test_incremental_index_refresh_matches_full_rebuild(spark, workspace):
    def snapshot_index(index):
        postings_df = index.postings(
            index.version.read("terms").select("term").distinct()
        )
        return (
            collect_sorted_rows(index.chunks()),
            collect_sorted_rows(postings_df),
            collect_sorted_rows(index.terms()),
            index.n_chunks,
            index.mean_tokens,
        )

    folder = workspace.folder("index")
    original = {"a": "old one one two three one", "b": "kept one", "c": "gone"}
    initial_snapshot = snapshot_index(
        KnowledgeIndex.build(folder, notes(spark, **original), size=4, overlap=1)
    )
    changes = {"a": "new one two two", "c": None, "d": "added one . . . . one"}
    with stopping_before_commit():
        KnowledgeIndex.refresh(folder, notes(spark, **changes))
    assert snapshot_index(KnowledgeIndex.open(folder)) == initial_snapshot

    rebuilt_snapshot = snapshot_index(
        KnowledgeIndex.build(
            workspace.folder("anew"), notes(spark, **original | changes), 4, 1
        )
    )
    for _ in range(2):
        assert (
            snapshot_index(KnowledgeIndex.refresh(folder, notes(spark, **changes)))
            == rebuilt_snapshot
        )
    assert folder.current().read("chunks", start=-1).isEmpty()
    assert snapshot_index(KnowledgeIndex.compact(folder)) == rebuilt_snapshot
    assert (
        snapshot_index(KnowledgeIndex.refresh(folder, notes(spark, **original, d=None)))
        == initial_snapshot
    )
    assert (
        snapshot_index(
            KnowledgeIndex.build(folder, notes(spark, **original), size=4, overlap=1)
        )
        == initial_snapshot
    )


def test_new_session_reuses_stored_index_until_source_tables_change(
    spark, data, workspace
):
    data.put(
        knowledge_base=ARTICLES,
        support_requests=[{"request_id": 1, "question": "the ROUTER"}],
    )
    jobs.knowledge_index_build(spark, data.dir, workspace.root)
    new_session = spark.newSession()
    assert collect_sorted_rows(
        jobs.keyword_search(new_session, data.dir, workspace.root), "rank", "doc_id"
    ) == [(1, "KB-1")]
    assert (
        Workspace(new_session, workspace.root).folder(KNOWLEDGE_INDEX).current().number
        == 1
    )

    data.put(
        knowledge_base=[{"article_id": "KB-3", "body": "A new router."}, *ARTICLES[1:]]
    )
    assert collect_sorted_rows(
        jobs.keyword_search(new_session, data.dir, workspace.root), "rank", "doc_id"
    ) == [(1, "KB-3")]


def test_web_pages_can_be_a_knowledge_source(spark, data, workspace):
    pages_df = data.table(
        "pages",
        [
            {
                "page_id": 7,
                "html": "<h1>Caf&eacute;</h1><script>hidden</script><table><td>open",
            }
        ],
    )
    sources = {"web": parsed_source(parse_pages(pages_df), "page_id")}
    terms_df = jobs.knowledge_index_build(spark, data.dir, workspace.root, sources)
    assert collect_sorted_rows(terms_df, "term") == [("café",), ("open",)]


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_values": 400}, {"max_candidate_share": 1}, {"max_candidate_share": 99}],
    ids=["large tiles", "small tiles", "joins and tiles", "joins"],
)
def test_find_similar_texts_matches_brute_force(spark, options):
    rng = np.random.default_rng(2)
    doc_term_matrix = rng.random((400, 150)) < 0.9 / np.arange(1, 151) ** 0.8
    doc_term_matrix[rng.choice(400, 130, replace=False)] = doc_term_matrix[7]
    texts = [
        " ".join(f"w{term_id}" for term_id in np.flatnonzero(row))
        for row in doc_term_matrix
    ]
    queries_df, candidates_df = (
        spark.createDataFrame(list(enumerate(subset)), f"{key_col} int, text string")
        for key_col, subset in (("id", texts[:100]), ("other", texts[100:]))
    )
    n_terms = np.maximum(doc_term_matrix.sum(axis=1), 1)
    scores = (
        doc_term_matrix[:100].astype(int)
        @ doc_term_matrix[100:].T
        / np.sqrt(np.outer(n_terms[:100], n_terms[100:]))
    )
    matches_df = find_similar_texts(
        queries_df, candidates_df, "text", k=3, minimum=0.5, **options
    )
    assert_same_rows(
        collect_sorted_rows(matches_df.drop("text")),
        top_k_pairs(scores, 3, minimum=0.5),
    )


def test_texts_with_rare_terms_are_matched_without_cogroup(spark):
    def make_texts_df(key_col, suffix):
        text = format_string(f"the a%d b%d c%d {suffix}", "id", "id", "id")
        return spark.range(2000).select(col("id").alias(key_col), text.alias("text"))

    matches_df = find_similar_texts(
        make_texts_df("id", ""),
        make_texts_df("other", "again"),
        "text",
        k=3,
        minimum=0.6,
    )
    assert "CoGroups" not in get_query_plan(matches_df)
    assert collect_sorted_rows(matches_df, "id", "other") == [
        (i, i) for i in range(2000)
    ]


def test_tile_size_is_bounded_when_all_features_are_identical(spark):
    def score_by_tile_size(queries, items, k):
        yield np.arange(len(queries)), np.zeros(len(queries), int), np.full(
            len(queries), max(len(queries), len(items)), float
        )

    duplicates_df = spark.range(3000).withColumn("features", lit([1, 2]))
    queries_df = duplicates_df.filter("id < 900").withColumnRenamed("id", "query")
    items_df = duplicates_df
    matches_df = TiledSearch(score_by_tile_size, k=1, tile_values=600).in_all_shards(
        *store_search_inputs(queries_df, items_df)
    )
    assert (
        matches_df.count() == 900
        and matches_df.agg(F.max("score")).first()[0] < 1.25 * 300
    )


@pytest.mark.parametrize("minimum", [-1.0, 0.9])
@pytest.mark.parametrize("cluster_items", [1000, 1])
def test_vector_search_is_exact_with_clusters_of_any_size(
    spark, clustered_vectors, cluster_items, minimum
):
    queries, items = clustered_vectors
    input_dfs = make_embeddings_df(spark, "query", queries), make_embeddings_df(
        spark, "item", items
    )
    matches_df = vector_search.find_nearest_neighbors(
        *input_dfs,
        12,
        k=5,
        minimum=minimum,
        cluster_items=cluster_items,
        tile_values=1000,
    )
    assert_same_rows(
        collect_sorted_rows(matches_df),
        top_k_pairs(normalize_rows(queries) @ normalize_rows(items).T, 5, minimum),
    )


def test_exact_search_prunes_most_inverted_lists(spark, workspace, clustered_vectors):
    queries, items = clustered_vectors
    index = VectorIndex.build(
        workspace.folder("index"),
        make_embeddings_df(spark, "item", items[:, :3]),
        dimensions=3,
    )
    with patch.object(
        TiledSearch, "within_cells", autospec=True, side_effect=TiledSearch.within_cells
    ) as search_spy:
        matches_df = replace(index, tile_values=100).search_exactly(
            make_embeddings_df(spark, "query", queries[:, :3])
        )
    assert (
        search_spy.call_args.args[1].agg(avg(F.size("list_id"))).first()[0]
        < index.centres().count() / 4
    )
    assert_same_rows(
        collect_sorted_rows(matches_df),
        top_k_pairs(normalize_rows(queries[:, :3]) @ normalize_rows(items[:, :3]).T, 5),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_vector_index_converges_deterministically_with_high_recall(
    spark, sample_root, workspace, scale
):
    data_dir = f"{sample_root}/{scale}"
    assignments = collect_sorted_rows(
        jobs.vector_index_train(spark, data_dir, workspace.root)
    )
    embeddings = collect_by_key(
        load_table(spark, data_dir, "knowledge_base"), "article_id", "embedding"
    )
    vectors = normalize_rows(
        np.array([embeddings[article_id] for article_id, *_ in assignments])
    )
    list_ids, cluster_labels = np.unique(
        [list_id for _, list_id, _ in assignments], return_inverse=True
    )
    n_lists = math.ceil(math.sqrt(len(assignments)))
    assert 0 <= list_ids.min() and list_ids.max() < n_lists <= 2 * len(list_ids)

    scores = (
        vectors
        @ normalize_rows(
            np.array(
                [
                    vectors[cluster_labels == i].mean(axis=0)
                    for i in range(len(list_ids))
                ]
            )
        ).T
    )
    assigned_scores = scores[np.arange(len(assignments)), cluster_labels]
    assert [score for *_, score in assignments] == pytest.approx(
        assigned_scores, abs=1e-9
    )
    assert np.mean(scores.max(axis=1) <= assigned_scores + 1e-6) >= 0.95
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            collect_sorted_rows(jobs.vector_index_train(spark, data_dir)), assignments
        )

    index = VectorIndex.open(workspace.folder(jobs.VECTOR_INDEX))
    assert index.centres().count() == len(list_ids) and all(
        "/list_id=" in path for path in index.vectors().inputFiles()
    )

    def collect_pair_scores(matches_df):
        return {
            (request_id, article_id): score
            for request_id, _, article_id, score in collect_sorted_rows(matches_df)
        }

    exact_hits = collect_pair_scores(jobs.vector_search(spark, data_dir))
    default_hits, exhaustive_hits = (
        collect_pair_scores(
            jobs.vector_index_search(spark, data_dir, workspace.root, n_probe=n)
        )
        for n in (None, 999)
    )
    assert len(default_hits.keys() & exact_hits.keys()) >= 0.9 * len(exact_hits)
    assert {request_id for request_id, _ in default_hits} == {
        request_id for request_id, _ in exact_hits
    }
    assert exhaustive_hits == pytest.approx(exact_hits)


def test_single_query_reads_only_probed_partitions(spark, workspace, clustered_vectors):
    queries, items = clustered_vectors
    index = VectorIndex.build(
        workspace.folder("index"),
        make_embeddings_df(spark, "item", items),
        dimensions=12,
    )
    matches_df = index.search(
        make_embeddings_df(spark, "query", queries[:1]), n_probe=2
    )
    assert re.search(
        r"PartitionFilters: \[.*list_id#\d+ IN \(\d+,\d+\)",
        get_query_plan(matches_df, "formatted"),
    )
    assert matches_df.count() == 5


def test_duplicate_vectors_are_rebalanced_across_unused_lists(spark, workspace):
    items = np.vstack([np.eye(4), np.ones((396, 4))])
    index = VectorIndex.build(
        workspace.folder("index"),
        make_embeddings_df(spark, "item", items),
        dimensions=4,
    )
    list_sizes = collect_by_key(index.centres(), "list_id", "n_items")
    assert (
        10 <= len(list_sizes) and max(list_sizes) < 20 and max(list_sizes.values()) < 50
    )
    assert [
        score for (score,) in collect_sorted_rows(index.vectors(), "centre_score")
    ] == pytest.approx([1.0] * 400)
    matches_df = index.search(make_embeddings_df(spark, "query", items[3:5]))
    assert_same_rows(
        collect_sorted_rows(matches_df),
        top_k_pairs(normalize_rows(items[3:5]) @ normalize_rows(items).T, 5),
    )


def test_tuning_n_probe_reaches_target_recall_on_unclustered_vectors(spark, workspace):
    queries, items = np.split(np.random.default_rng(3).normal(size=(3500, 32)), [1000])
    VectorIndex.build(
        workspace.folder("index"),
        make_embeddings_df(spark, "item", items),
        dimensions=32,
    )
    VectorIndex.tune(
        workspace.folder("index"), make_embeddings_df(spark, "query", queries)
    )
    index = VectorIndex.open(workspace.folder("index"))
    exact_hits = {
        (query, item)
        for query, _, item, _ in top_k_pairs(
            normalize_rows(queries) @ normalize_rows(items).T, 5
        )
    }
    tuned_hits, low_probe_hits = (
        set(
            collect_sorted_rows(
                index.search(
                    make_embeddings_df(spark, "query", queries), n_probe=n_probe
                ),
                "query",
                "item",
            )
        )
        for n_probe in (None, 8)
    )
    assert (
        len(low_probe_hits & exact_hits)
        < 0.9 * len(exact_hits)
        <= len(tuned_hits & exact_hits)
    )


def test_embedding_backend_replaces_feature_hashing(spark, data, workspace):
    data.put(
        knowledge_base=ARTICLES[:3],
        support_requests=[{"request_id": 1, "question": "modem"}],
    )
    vectors = {"Intro.": [3, 4], "Pay": [-1, 0], "modem": [2, 0], "the": [1, 2, 3]}
    options = {
        "backend": Backend.of("embedder", lambda text: vectors[text.split()[0]]),
        "dimensions": 2,
    }
    embeddings = collect_by_key(
        jobs.embed_chunks(spark, data.dir, workspace.root, **options),
        "doc_id",
        "embedding",
    )
    assert embeddings == {"KB-1": [0.6, 0.8], "KB-2": [-1.0, 0.0], "KB-90": None}
    matches_df = jobs.chunk_vector_search(spark, data.dir, workspace.root, **options)
    assert collect_sorted_rows(matches_df, "doc_id", "score") == [("KB-1", 0.6)]


def test_model_generates_answers_from_retrieved_passages(spark, data, workspace, calls):
    questions = [
        {"request_id": i, "question": text}
        for i, text in enumerate(["router?", "bill?", "zzz"])
    ]
    data.put(knowledge_base=ARTICLES, support_requests=questions)
    answers_df = jobs.generated_answers(
        spark,
        data.dir,
        workspace.root,
        calls.backend("writer", make_failing_reply("bill?", "Worded.")),
    )
    assert collect_by_key(answers_df, "question", "answer", "citations", "error") == {
        "router?": ("Worded.", "KB-1#0", None),
        "bill?": ("Pay the bill online.", "KB-2#0", "refused"),
        "zzz": (None, "", "no_input"),
    }
    traces_df = TraceArchive(workspace, ANSWER_TRACES).table.read()
    prompt, (passage,) = collect_by_key(traces_df, "question", "prompt", "retrieved")[
        "router?"
    ]
    assert prompt.endswith(f"[KB-1#0] {passage.text}\n\nQuestion: router?")
    assert len(sent_prompts := calls.new_requests()) == 2 and prompt in sent_prompts


def test_specialist_receives_only_requests_routed_to_it(spark, data):
    rules = [
        {
            "rule_id": 1,
            "rule_set": "route",
            "term": "Refund",
            "label": "billing",
            "weight": 1,
        }
    ]
    data.put(
        term_rules=rules,
        support_requests=[{"request_id": 1, "question": "refund"}, {"request_id": 2}],
    )
    received = []

    def handle_billing(requests_df):
        received.extend(collect_sorted_rows(requests_df, "request_id"))
        return requests_df.select("request_id", lit("On its way.").alias("reply"))

    responses = collect_by_key(
        jobs.supervisor_response(
            spark, data.dir, specialists={"billing": handle_billing}
        ),
        "specialists",
        "response",
    )
    assert received == [(1,)]
    assert (
        responses["billing"] == "On its way." and "pass it on" in responses["documents"]
    )


def test_vector_index_build_raises_when_limits_are_exceeded(
    spark, workspace, monkeypatch
):
    items_df = make_embeddings_df(
        spark, "item", np.random.default_rng(4).normal(size=(200, 8))
    )
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        VectorIndex.build(workspace.folder("index"), items_df, 8)
    monkeypatch.setattr(vector_index, "MAX_CENTRE_VALUES", 100)
    with pytest.raises(ValueError, match="too many to broadcast"):
        VectorIndex.build(workspace.folder("index"), items_df, 8)
    assert workspace.folder("index").latest() is None


def test_vector_search_refreshes_stale_index(spark, data, workspace):
    def make_articles(**axes):
        return [
            {"article_id": article_id, "embedding": np.eye(32)[axis].tolist()}
            for article_id, axis in axes.items()
        ]

    def search():
        return collect_sorted_rows(
            jobs.vector_index_search(spark, data.dir, workspace.root),
            "rank",
            "article_id",
        )

    data.put(
        knowledge_base=make_articles(A=0, B=1, C=2),
        support_requests=[{"request_id": 1, "embedding": [1.0] + [0.0] * 31}],
    )
    assert search() == [(1, "A"), (2, "B"), (3, "C")]
    data.put(knowledge_base=make_articles(B=1, C=3, D=0))
    with stopping_before_commit():
        search()
    assert collect_sorted_rows(
        VectorIndex.open(workspace.folder(jobs.VECTOR_INDEX)).vectors(), "article_id"
    ) == [("A",), ("B",), ("C",)]
    assert search() == [(1, "D"), (2, "B"), (3, "C")]


def test_vector_index_refresh_preserves_centroids_and_matches_merged_tables(
    spark, data, workspace
):
    prefix = " ".join(f"w{i}" for i in range(200))
    bodies = {
        "long": f"{prefix} old end",
        "short": f"{prefix} more",
        **{f"K{n}": f"text {n}" for n in range(7)},
    }
    updates = {"long": f"{prefix} new end", "short": "less", "new": "text 3"}
    files = [
        file_row(
            f"knowledge_base/{article_id}.txt",
            f"ID: {article_id}\nLast Updated: 2025-01-01 00:00:00\n---\n{body}",
        )
        for article_id, body in updates.items()
    ]
    data.put(
        knowledge_base=[
            {"article_id": article_id, "body": body}
            for article_id, body in bodies.items()
        ],
        data_files=files,
    )
    rows = collect_sorted_rows(
        jobs.vector_index_refresh(spark, data.dir, workspace.root).drop("source")
    )
    assert {row[:3] for row in rows if row[2] != "kept"} == {
        ("long", 1, "updated"),
        ("short", 0, "updated"),
        ("short", 1, "deleted"),
        ("new", 0, "inserted"),
    }
    centroids = collect_by_key(
        VectorIndex.open(workspace.folder(jobs.PASSAGE_VECTOR_INDEX)).centres(),
        "list_id",
        "centre",
    )
    for _, _, outcome, old_list_id, new_list_id, embedding in rows:
        if outcome in ("inserted", "updated"):
            assert (
                new_list_id
                == list(centroids)[
                    np.argmax(
                        normalize_rows(np.array(list(centroids.values()))) @ embedding
                    )
                ]
            )
        else:
            assert new_list_id == (old_list_id if outcome == "kept" else None)

    rerun_df = jobs.vector_index_refresh(spark, data.dir, workspace.root)
    assert collect_sorted_rows(rerun_df.drop("source")) == [
        (*row[:2], "kept", row[4], *row[4:]) for row in rows if row[2] != "deleted"
    ]
    indexed_rows = collect_sorted_rows(rerun_df, "doc_id", "chunk_no", "embedding")
    data.put(
        knowledge_base=[
            {"article_id": article_id, "body": body}
            for article_id, body in (bodies | updates).items()
        ]
    )
    assert indexed_rows == collect_sorted_rows(
        jobs.embed_chunks(spark, data.dir), "doc_id", "chunk_no", "embedding"
    )
    assert set(
        collect_sorted_rows(
            jobs.vector_index_refresh(spark, data.put(knowledge_base=[])), "outcome"
        )
    ) == {("inserted",)}


def test_questions_are_answered_from_text_files_and_scanned_documents(
    spark, data, workspace, calls, tmp_path
):
    def make_parser_response(text):
        return {
            "document": {
                "elements": [{"type": "figure", "content": text}, {"type": "text"}]
            }
        }

    files = {
        "_a.md": "\ufeff# Setup\nRestart the router.",
        "b.pdf": "logged",
        "c.pdf": "unsent",
        "empty.txt": "",
    }
    files |= {
        "bad.txt": b"\xff",
        **{f"filler/{i}.txt": "the filler" for i in range(20)},
    }
    questions = [
        {"request_id": i, "question": text}
        for i, text in enumerate(["router", "bill", "fax", None])
    ]
    data.put(
        support_requests=questions,
        endpoint_logs=[
            call_log_row(
                1, "parser", "logged", "binary", make_parser_response("Pay the bill.")
            )
        ],
    )
    options = {
        "output_dir": workspace.root,
        "folders": {"docs": write_files(tmp_path / "in", files)},
    }
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.answers_from_files(spark, data.dir, **options)
        ) == [
            (0, "Setup Restart the router.", "docs/_a.md", "docs/_a.md#0"),
            (1, "Pay the bill.", "docs/b.pdf", "docs/b.pdf#0"),
            (2, None, None, ""),
            (3, None, None, ""),
        ]
    assert workspace.folder(jobs.FILE_INDEX).current().number == 1
    assert collect_sorted_rows(workspace.read("unindexed_files")) == [
        ("docs/bad.txt", "bad_encoding"),
        ("docs/c.pdf", "no_reply"),
        ("docs/empty.txt", "no_words"),
    ]
    decoder = calls.backend(
        "decoder", make_failing_reply(b"bad", make_parser_response("Send a fax."))
    )
    answers_df = jobs.answers_from_files(spark, data.dir, decoder=decoder, **options)
    assert collect_by_key(answers_df, "request_id", "answer")[2] == "Send a fax."
    assert calls.new_requests() == ["unsent"]


def test_each_run_appends_traces_and_missing_backend_falls_back_to_cited_answer(
    spark, data, workspace
):
    data.put(
        knowledge_base=ARTICLES,
        support_requests=[{"request_id": 1, "question": "bill"}],
    )
    jobs.cited_answers(spark, data.dir, workspace.root)
    assert collect_sorted_rows(
        jobs.generated_answers(spark, data.dir, workspace.root), "error"
    ) == [("no_backend",)]
    assert collect_sorted_rows(
        TraceArchive(workspace, ANSWER_TRACES).table.read(), "app_version", "answer"
    ) == [("cited", "Pay the bill online."), ("generated", "Pay the bill online.")]


def test_lookup_can_use_customer_named_in_question(spark, data):
    data.put(
        term_rules=[
            {
                "rule_id": 1,
                "rule_set": "route",
                "term": "history",
                "label": "lookup",
                "weight": 1,
            }
        ],
        cust_service_data=[
            {"interaction_id": i, "name": name}
            for i, name in enumerate(["Kim", "Lee", "Lee"])
        ],
        support_requests=[
            {"request_id": i, "name": "Kim", "question": text}
            for i, text in enumerate(["Lee's history", "history"])
        ],
    )
    responses_df = jobs.supervisor_response(spark, data.dir, names_in_questions=True)
    assert collect_by_key(responses_df, "request_id", "history") == {
        0: "(none)=2",
        1: "(none)=1",
    }
