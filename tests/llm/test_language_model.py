"""Test the interpolated language model against a pure-Python reference and on held-out text."""

import math
import zlib
from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from careloom.llm import language_model
from careloom.llm.arrays import byte_view, from_varints, ranked
from careloom.llm.language_model import InterpolatedModel
from careloom.llm.ngram_counts import TokenBlock
from careloom.llm.queries import language_model_scores
from careloom.sources.catalog import namespace_for
from careloom.sources.storage import qualified_path, get_shared_folder
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    load_sample_texts,
    split_words,
    write_corpus,
)


def trigrams(text):
    padded = [" start", " start", *split_words(ascii_lower(text)), " end"]
    return list(zip(padded, padded[1:], padded[2:], strict=False))


def count(texts):
    """Return the counts of all n-grams of order 1 to 3 and of their contexts."""
    ngram_counts = Counter(
        ngram[skip:] for text in texts for ngram in trigrams(text) for skip in range(3)
    )
    return ngram_counts, Counter(ngram[:-1] for ngram in ngram_counts.elements())


def reference_estimates(ngram, ngram_counts, context_counts, n_types):
    """Return a token's weight bucket and its uniform, unigram, bigram and trigram probabilities."""
    totals = [context_counts[ngram[skip:-1]] for skip in (2, 1, 0)]
    max_order = sum(total > 0 for total in totals)
    probs = [
        ngram_counts[ngram[skip:]] / max(total, 1)
        for skip, total in zip((2, 1, 0), totals, strict=True)
    ]
    return 64 * max_order + totals[max_order - 1].bit_length() - 1, [
        1 / (n_types + 1),
        *probs,
    ]


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, states = Random(seed), [0, 1]
    for _ in range(60):
        states.append(
            (states[-1] * 7 + states[-2] * 3 + 1) % 23
            if rng.random() < 0.85
            else rng.randrange(23)
        )
    return " ".join(f"w{state}" for state in states)


TRAINING = [generate_markov_text(seed) for seed in range(120)]
HELD_OUT = [generate_markov_text(seed) for seed in range(120, 140)]
SHUFFLED = [" ".join(Random(1).sample(text.split(), 62)) for text in HELD_OUT]
TEXTS = [*TRAINING, *HELD_OUT, *SHUFFLED, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return InterpolatedModel.fit(documents(spark, TEXTS), col("doc_id") < len(TRAINING))


@pytest.fixture(scope="module")
def scores(model):
    return collect_by_key(model.scores(), "doc_id", "base_score", "score")


def test_counts_and_base_scores_use_only_training_folds(spark, sample_root, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(sample_root)]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(texts))
    ]
    token_lists = [[ngram[2] for ngram in trigrams(text)] for text in texts]
    counts = Counter(
        token
        for tokens, is_test in zip(token_lists, held_out, strict=True)
        if not is_test
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                held_out[doc_id],
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in enumerate(token_lists)
    ]
    result = language_model_scores(spark, write_corpus(tmp_path, texts))
    assert_same_rows(collect_sorted_rows(result.drop("score", "perplexity")), expected)


def test_scores_interpolate_maximum_likelihood_estimates_by_bucket(model, scores):
    ngram_counts, context_counts = count(TRAINING)
    for doc_id, text in enumerate(TEXTS):
        estimates = (
            reference_estimates(
                ngram, ngram_counts, context_counts, model.counts.n_types
            )
            for ngram in trigrams(text)
        )
        expected = sum(
            math.log10(model.weights[bucket] @ probs) for bucket, probs in estimates
        )
        assert scores[doc_id][1] == pytest.approx(expected)


@pytest.mark.parametrize(
    "context",
    [(" start", " start"), ("w0", "w1"), ("unknown", "w3"), ("w3", "unknown")],
)
def test_probabilities_after_any_context_sum_to_one(model, context):
    ngram_counts, context_counts = count(TRAINING)
    vocab = [*(ngram[0] for ngram in ngram_counts if len(ngram) == 1), "unknown"]
    estimates = (
        reference_estimates(
            (*context, token), ngram_counts, context_counts, model.counts.n_types
        )
        for token in vocab
    )
    assert sum(
        model.weights[bucket] @ probs for bucket, probs in estimates
    ) == pytest.approx(1)


def test_weights_from_aggregated_cells_match_per_token_expectation_maximisation(model):
    ngram_counts, context_counts = count(TRAINING)
    estimates = []
    for text in TRAINING:
        doc_ngram_counts, doc_context_counts = count([text])
        leave_one_out = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        estimates += [
            reference_estimates(ngram, *leave_one_out, model.counts.n_types)
            for ngram in trigrams(text)
        ]
    for bucket, _ in Counter(bucket for bucket, _ in estimates).most_common(3):
        probs = np.array([row for row_bucket, row in estimates if row_bucket == bucket])
        weights = np.full(4, 0.25)
        for _ in range(100):
            weights = (weights * probs / (probs @ weights)[:, None]).mean(axis=0)
        assert model.weights[bucket] == pytest.approx(weights, abs=0.02)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(scores):
    for doc_id in range(len(TRAINING), len(TRAINING) + len(HELD_OUT)):
        base_score, score = scores[doc_id]
        assert score > 0.7 * base_score
        assert score > scores[doc_id + len(HELD_OUT)][1]


def test_scores_are_zero_without_training_rows(spark):
    untrained = InterpolatedModel.fit(
        documents(spark, ["a b", None]), lit(None).cast("boolean"), order=1
    )
    assert collect_sorted_rows(untrained.scores().drop("perplexity")) == [
        (0, True, 3, 0, 0.0, 0.0),
        (1, True, 1, 0, 0.0, 0.0),
    ]


def test_scoring_does_not_shuffle(model):
    assert "Exchange" not in get_query_plan(model.scores())


def test_fitting_leaves_no_table_in_the_catalog(spark, model):
    assert (
        spark.catalog.listTables(
            namespace_for(qualified_path(spark, get_shared_folder(spark)))
        )
        == []
    )


def fit_with_single_row_batches(spark, rows, is_training):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        return InterpolatedModel.fit(
            spark.createDataFrame(rows, "doc_id long, text string"), is_training
        )


def test_prunes_ngrams_with_a_sub_ngram_unique_to_one_block(spark):
    fitted = fit_with_single_row_batches(
        spark, [(0, "a b x c"), (1, "a b y c")], lit(True)
    )
    tables_by_order = (
        fitted.counts.answers.filter(col("order") == order).toArrow()
        for order in (1, 2, 3)
    )
    assert [
        len(from_varints(byte_view(table["counts"])[0])) for table in tables_by_order
    ] == [10, 6, 4]


def test_counts_are_correct_with_null_ids_duplicate_rows_and_blocks_without_lookups(
    spark,
):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, "u v w u v w"),
        (3, None),
        (4, ""),
        (5, "b c d"),
    ]
    rows += [
        (None, "a b c d"),
        (-1, "new words here"),
        (-2, "new words here"),
        (-3, "c a b alone"),
    ]
    fitted = fit_with_single_row_batches(spark, rows, col("doc_id") > 0)
    ngram_counts, context_counts = count(
        [text or "" for doc_id, text in rows if (doc_id or 0) > 0]
    )

    def reference_score(text):
        estimates = (
            reference_estimates(
                ngram, ngram_counts, context_counts, fitted.counts.n_types
            )
            for ngram in trigrams(text or "")
        )
        return sum(
            math.log10(fitted.weights[bucket] @ probs) for bucket, probs in estimates
        )

    assert_same_rows(
        collect_sorted_rows(fitted.scores(), "doc_id", "score"),
        [(doc_id, reference_score(text)) for doc_id, text in rows],
    )


def test_recounts_only_ngrams_that_can_repeat_within_a_training_document(spark):
    docs = spark.createDataFrame(
        [(0, "a b a c"), (1, "held out text")], "doc_id long, text string"
    ).coalesce(1)
    block = TokenBlock.from_row(
        InterpolatedModel.fit(
            docs, col("doc_id") == 0, order=1
        ).counts.blocks.toArrow(),
        0,
    )
    with patch.object(language_model, "ranked", side_effect=ranked) as ranked_spy:
        language_model._aggregate_held_out_cells(
            block, np.full((3, len(block.tokens)), 5), n_tokens=100, n_types=10
        )
    assert [len(call.args[0]) for call in ranked_spy.call_args_list] == [5, 2, 0]


def test_ranked_distinguishes_hashes_differing_only_in_low_bits():
    distinct, ranks = ranked(
        np.array([2**63 + 1, 2, 2**63, 1, 2, 2**63 + 1], np.uint64)
    )
    assert (distinct.tolist(), ranks.tolist()) == (
        [1, 2, 2**63, 2**63 + 1],
        [3, 1, 2, 0, 1, 3],
    )
