"""Jobs that evaluate the assistant's answers and maintain the evaluation datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when, zeroifnull

from careloom.functions import scores
from careloom.functions.expressions import count_where, size_or_zero
from careloom.operators.core.relational import compute_once, preview, select_distinct
from careloom.operators.enrichment.classifier import assign_time_split
from careloom.operators.evaluation import (
    curation,
    datasets,
    feedback,
    judges,
    policy_articles,
    retrieval,
    scoring,
)
from careloom.operators.models.inference import Backends, Model
from careloom.operators.monitoring.archive import ANSWER_TRACES, TraceArchive
from careloom.operators.retrieval import reranking
from careloom.operators.retrieval.answers import answer_questions, log_answers
from careloom.operators.retrieval.corpus import CHUNK_KEY
from careloom.operators.retrieval.keyword_search import search_keywords
from careloom.operators.retrieval.vector_search import embed, search_by_embedding
from careloom.plans.inputs import current_index
from careloom.sources.sinks import AppendOnlyTable, Workspace
from careloom.sources.storage import materialize
from careloom.sources.tables import load_table, load_tables

# Train/test cutoff for the learned judge: traces before this date form the training set, and the rest the test set.
TEST_FROM = date(2025, 5, 22)


def _load_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "traces", spread=True)


def _load_logged_or_archived_traces(
    data_dir: str, workspace: Workspace, archive: str | None
) -> DataFrame:
    return (
        _load_traces(workspace.spark, data_dir)
        if archive is None
        else TraceArchive(workspace, archive).table.read()
    )


def _load_traces_with_record(spark: SparkSession, data_dir: str) -> DataFrame:
    expectations_df = datasets.get_latest_expectations(
        load_table(spark, data_dir, "eval_records")
    )
    return datasets.join_expectations(_load_traces(spark, data_dir), expectations_df)


def _select_quality_scorers(*names: str) -> scoring.Scorers:
    scorers = scoring.quality_scorers()
    return {name: scorers[name] for name in names}


def eval_dataset_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save evaluation records to versioned datasets and return the latest record per question in each version."""
    dataset_store = datasets.EvalDatasets(Workspace(spark, output_dir))
    dataset_store.save(load_table(spark, data_dir, "eval_records"))
    return dataset_store.load_all().select(
        "dataset",
        "version",
        "question_key",
        "record_id",
        "expectations",
        size_or_zero("guidelines").alias("n_guidelines"),
        size_or_zero("tags").alias("n_tags"),
    )


def eval_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each answer's precision against the expected facts in its evaluation record."""
    return scoring.score_traces(
        _load_traces_with_record(spark, data_dir),
        _select_quality_scorers("fact_precision"),
        ["record_id"],
    )


def eval_groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each answer's sentences that are supported by its retrieved passages."""
    return select_distinct(
        compute_once(
            _load_traces(spark, data_dir),
            support=scores.sentence_support("answer", "retrieved"),
        ),
        "trace_id",
        size_or_zero("support").alias("n_sentences"),
        zeroifnull(count_where("support", lambda is_supported: is_supported)).alias(
            "n_supported"
        ),
        scores.fraction_true("support").alias("groundedness"),
    )


def eval_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each answer's relevance to its question."""
    return scoring.score_traces(
        _load_traces(spark, data_dir), _select_quality_scorers("relevance")
    )


def eval_chunk_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the relevance of each trace's passages against the expected documents, falling back to word overlap."""
    relevance_flags = scores.passage_relevance("question", "retrieved", "expected_docs")
    return select_distinct(
        compute_once(
            _load_traces_with_record(spark, data_dir), relevant=relevance_flags
        ),
        "trace_id",
        when(size_or_zero("expected_docs") > 0, "judged")
        .otherwise("overlap")
        .alias("basis"),
        size_or_zero("relevant").alias("n_retrieved"),
        scores.fraction_true("relevant").alias("precision_at_k"),
        scores.reciprocal_rank("relevant").alias("reciprocal_rank"),
    )


def eval_custom_scorers(
    spark: SparkSession, data_dir: str, scorers: scoring.Scorers | None = None
) -> DataFrame:
    """Run the project's custom scorers and any additional ``scorers``, returning one row per trace and metric."""
    all_scorers = {**scoring.custom_scorers(), **(scorers or {})}
    scores_df = scoring.score_traces(
        _load_traces_with_record(spark, data_dir), all_scorers
    )
    return scoring.unpivot_scores(scores_df, list(all_scorers))


def eval_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Evaluate every app version against the latest version of each dataset.

    Traces are read from the request log, or from the named ``archive`` in ``output_dir``, such as ``answer_traces``.
    Scores for each trace-record pair are written to ``eval_pair_scores``.
    """
    workspace = Workspace(spark, output_dir)
    records_df = datasets.get_latest_version_records(
        load_table(spark, data_dir, "eval_records")
    )
    pairs_df = datasets.join_expectations(
        _load_logged_or_archived_traces(data_dir, workspace, archive),
        records_df,
        how="inner",
    )
    scorers = {
        name.removeprefix("fact_"): scorer
        for name, scorer in scoring.quality_scorers().items()
    }
    group_cols = ["dataset", "dataset_version", "app_version"]
    scores_df = workspace.publish(
        "eval_pair_scores",
        scoring.score_traces(pairs_df, scorers, keep=[*group_cols, "record_id"]),
    )
    summary_df = scoring.summarize_scores(
        scoring.unpivot_scores(scores_df, list(scorers)), by=group_cols
    )
    return workspace.publish("eval_summary", summary_df).drop("dataset_version")


def answer_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    app_version: str = "candidate",
    backend: Backends | None = None,
) -> DataFrame:
    """Answer the questions in the latest version of each dataset, archive the traces, and score the archived traces.

    Each run appends its traces to ``answer_traces`` and its scores to ``answer_scores``.
    """
    workspace = Workspace(spark, output_dir)
    records_df = materialize(
        datasets.get_latest_version_records(load_table(spark, data_dir, "eval_records"))
    )
    questions_df = records_df.select(
        "record_id", datasets.extract_question("inputs").alias("question")
    )
    answers_df = answer_questions(
        questions_df,
        current_index(data_dir, workspace),
        model=Model.if_given(backend, workspace),
    )
    logged_answers_df, traces_df = log_answers(
        answers_df, TraceArchive(workspace, ANSWER_TRACES), app_version
    )

    pairs_df = traces_df.join(
        logged_answers_df.select("trace_id", "record_id", "citations"), "trace_id"
    ).join(records_df, "record_id")
    scores_df = materialize(
        pairs_df.withColumnRenamed("dataset_version", "version").select(
            "dataset",
            "question_key",
            "version",
            "record_id",
            "app_version",
            "trace_id",
            "answer",
            "citations",
            *scoring.score_columns(scoring.quality_scorers()),
        )
    )
    AppendOnlyTable(spark, workspace.path("answer_scores"), ["trace_id"]).write(
        scores_df
    )
    return scores_df


def version_compare(
    spark: SparkSession,
    data_dir: str,
    base: str = "v2",
    candidate: str = "v3",
    output_dir: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Compare two app versions on the questions both answered, reporting means, deltas, wins, ties and losses.

    See ``eval_run`` for the ``archive`` parameter.
    """
    traces_df = _load_logged_or_archived_traces(
        data_dir, Workspace(spark, output_dir), archive
    )
    return scoring.compare_versions(
        traces_df, _select_quality_scorers("groundedness", "relevance"), base, candidate
    )


def retrieval_eval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Evaluate keyword search against the expected documents of each evaluation record."""
    index = current_index(data_dir, Workspace(spark, output_dir))
    cases_df = materialize(
        retrieval.build_retrieval_cases(load_table(spark, data_dir, "eval_records"))
    )
    return retrieval.compute_retrieval_metrics(
        cases_df, search_keywords(cases_df, "question", index, k)
    ).drop("dataset")


def retrieval_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Compare keyword and vector search on the same passages by mean recall and mean reciprocal rank per dataset."""
    index = current_index(data_dir, Workspace(spark, output_dir))
    cases_df = materialize(
        retrieval.build_retrieval_cases(load_table(spark, data_dir, "eval_records"))
    )
    embeddings_df = embed(index.chunks(), "text").select(*CHUNK_KEY, "embedding")
    keyword_metrics_df = retrieval.compute_retrieval_metrics(
        cases_df, search_keywords(cases_df, "question", index, k)
    )
    vector_metrics_df = retrieval.compute_retrieval_metrics(
        cases_df, search_by_embedding(cases_df, "question", embeddings_df, k)
    )
    return retrieval.summarize_by_dataset(keyword_metrics_df, "keyword").union(
        retrieval.summarize_by_dataset(vector_metrics_df, "vector")
    )


def model_judge_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backend: Backends | None = None,
) -> DataFrame:
    """Score each answer against free-text guidelines using an LLM judge, including its rationale.

    Without a ``backend``, each judge call is reported as failed.
    """
    workspace = Workspace(spark, output_dir)
    scores_df = judges.judge_with_model(
        _load_traces_with_record(spark, data_dir), Model(backend, workspace)
    )
    return workspace.publish("judge_scores", scores_df)


def feedback_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each trace's feedback into a consensus label, giving experts precedence over users."""
    traces_df = select_distinct(load_table(spark, data_dir, "traces"), "trace_id")
    return feedback.with_consensus(
        traces_df, load_table(spark, data_dir, "trace_feedback")
    )


def labeling_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_version: int = 50,
) -> DataFrame:
    """Write negatively rated and ungrounded traces, with their passages, to the expert labeling queue."""
    queue_df = feedback.select_traces_for_labeling(
        _load_traces(spark, data_dir),
        load_table(spark, data_dir, "trace_feedback"),
        per_version,
    )
    published_df = Workspace(spark, output_dir).publish("labeling_queue", queue_df)
    return published_df.select(
        "trace_id", "app_version", "rank", "n_bad", "groundedness", "question", "answer"
    )


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the automatic groundedness score and expert labels for each app version."""
    return feedback.compute_expert_agreement(
        _load_traces(spark, data_dir), load_table(spark, data_dir, "trace_feedback")
    )


def learned_answer_judge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train an answer quality judge on feedback, score every trace, and write test metrics to ``judge_quality``."""
    workspace = Workspace(spark, output_dir)
    features_df = judges.extract_answer_features(
        _load_traces(spark, data_dir), keep=["ts"]
    )
    feature_cols = features_df.drop("trace_id", "ts").columns
    examples_df = materialize(
        feedback.with_consensus(
            features_df, load_table(spark, data_dir, "trace_feedback")
        )
        .withColumn("actual", when(col("label").isin("good", "bad"), col("label")))
        .select(
            "trace_id",
            assign_time_split("actual", "ts", test_from).alias("split"),
            "actual",
            *feature_cols,
        )
    )
    model_folder = workspace.folder("answer_judge")
    train_df = examples_df.filter(col("split") == "train")
    judges.LearnedJudge.fit(
        train_df, feature_cols, is_good=col("actual") == "good"
    ).save(model_folder)

    predictions_df = examples_df.select(
        "trace_id",
        "split",
        "actual",
        judges.LearnedJudge.load(model_folder).p_good().alias("p_good"),
    )
    workspace.publish(
        "judge_quality",
        judges.judge_quality(predictions_df.filter(col("split") == "test")),
    )
    return predictions_df


def learned_passage_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a reranker on the expected documents and rerank each trace's passages.

    Test metrics are written to ``ranker_quality``.
    """
    workspace = Workspace(spark, output_dir)
    passages_df = materialize(
        reranking.extract_passage_features(_load_traces_with_record(spark, data_dir))
    )
    model_folder = workspace.folder("passage_ranker")
    train_df = passages_df.filter(col("split") == "train")
    judges.LearnedJudge.fit(train_df, reranking.FEATURES, is_good=col("relevant")).save(
        model_folder
    )

    reranked_df = reranking.rerank_passages(
        passages_df, judges.LearnedJudge.load(model_folder).p_good()
    )
    workspace.publish(
        "ranker_quality",
        reranking.evaluate_ranking(reranked_df.filter(col("split") == "test")),
    )
    return reranked_df.select(
        "trace_id", "position", "doc_id", "split", "relevant", "new_rank"
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which articles the assistant uses, which it never retrieves, and which lead to poorly rated answers."""
    return feedback.summarize_article_usage(
        *load_tables(spark, data_dir, "knowledge_base", "traces", "trace_feedback")
    )


def policy_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of policy articles by title, with version numbers and validity periods."""
    return policy_articles.build_version_history(
        load_table(spark, data_dir, "knowledge_base")
    )


def stale_policy_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each retrieved policy article was the version in effect when the question was asked."""
    return policy_articles.check_citations(
        *load_tables(spark, data_dir, "traces", "knowledge_base")
    )


def conversations_to_eval(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Deterministically sample question-answer pairs from chat logs by taking the ``n`` lowest question hashes."""
    pairs_df = curation.extract_question_answer_pairs(
        load_table(spark, data_dir, "conversations")
    )
    return preview(pairs_df, n, order_by=["question_md5"])


def traces_to_eval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "production_traces",
) -> DataFrame:
    """Save positively rated answers to questions not yet in any dataset as the next version of ``dataset``."""
    traces_df, feedback_df, records_df = load_tables(
        spark, data_dir, "traces", "trace_feedback", "eval_records"
    )
    dataset_store = datasets.EvalDatasets(Workspace(spark, output_dir))
    existing_records_df = dataset_store.together_with(records_df)
    answers_df = materialize(
        curation.find_uncovered_good_answers(
            traces_df, feedback_df, existing_records_df
        )
    )
    dataset_store.save(
        curation.to_dataset_records(
            answers_df, dataset, datasets.get_next_version(existing_records_df, dataset)
        )
    )
    expected_docs = concat_ws(",", "expected_docs").alias("expected_docs")
    return answers_df.select(
        "question_key",
        "trace_id",
        "question",
        "expected_answer",
        expected_docs,
        "n_traces",
    )
