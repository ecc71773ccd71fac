"""Answer quality metrics based on token overlap. ``passages`` is always an array of ``(doc_id, text, ...)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    exists,
    flatten,
    lit,
    lower,
    sequence,
    split,
    transform,
    try_divide,
    when,
)

from careloom.functions.expressions import (
    ColumnOrName,
    as_column,
    bind,
    count_where,
    is_true,
    size_or_zero,
)
from careloom.functions.text import (
    SENTENCE_BREAK,
    containment_ratio,
    intersection_size,
    token_set,
    tokens,
)

SUPPORTED_PERCENT = 60
RELEVANT_PERCENT = 50

_SENTENCES_PER_BLOCK = 100


def _meets_overlap_threshold(
    passage: Column, query_tokens: Column, percent: int
) -> Column:
    return (
        intersection_size(passage, query_tokens).cast("long") * 100
        >= array_size(query_tokens).cast("long") * percent
    )


def relevance(question: ColumnOrName, answer: ColumnOrName) -> Column:
    """Return the fraction of the question's distinct tokens that appear in the answer."""
    return containment_ratio(token_set(question), tokens(answer))


def fact_precision(answer: ColumnOrName, facts: ColumnOrName) -> Column:
    """Return the fraction of the answer's distinct tokens found in any expected fact; null if there are no facts."""
    return when(
        array_size(facts) > 0,
        containment_ratio(token_set(answer), tokens(array_join(facts, " "))),
    )


def sentence_support(answer: ColumnOrName, passages: ColumnOrName) -> Column:
    """For each answer sentence, check whether a single passage contains at least 60% of its distinct tokens."""
    sentence_tokens = transform(
        split(answer, SENTENCE_BREAK), lambda sentence: token_set(sentence)
    )
    all_claims = F.filter(sentence_tokens, lambda claim: array_size(claim) > 0)
    all_sources = transform(as_column(passages)["text"], lambda text: token_set(text))
    return bind(
        all_claims,
        lambda claims: bind(
            all_sources, lambda sources: _check_claim_support_in_blocks(claims, sources)
        ),
    )


def _check_claim_support(claims: Column, sources: Column) -> Column:
    return transform(
        claims,
        lambda claim: is_true(
            exists(
                sources,
                lambda source: _meets_overlap_threshold(
                    source, claim, SUPPORTED_PERCENT
                ),
            )
        ),
    )


def _check_claim_support_in_blocks(claims: Column, sources: Column) -> Column:
    """Check long answers in blocks, pruning sources to each block's tokens to avoid a full scan per sentence."""

    def check_block(block: Column) -> Column:
        pruned_sources = transform(
            sources, lambda source: array_intersect(source, flatten(block))
        )
        return bind(pruned_sources, lambda bound: _check_claim_support(block, bound))

    starts = sequence(lit(1), array_size(claims), lit(_SENTENCES_PER_BLOCK))
    blocks = transform(
        starts, lambda start: F.slice(claims, start, _SENTENCES_PER_BLOCK)
    )
    is_long = array_size(claims) > _SENTENCES_PER_BLOCK
    return when(is_long, flatten(transform(blocks, check_block))).otherwise(
        _check_claim_support(claims, sources)
    )


def fraction_true(flags: ColumnOrName) -> Column:
    """Return the fraction of true values in a boolean array; null if the array is empty."""
    return bind(
        flags,
        lambda bound: try_divide(
            count_where(bound, lambda flag: flag), array_size(bound)
        ),
    )


def reciprocal_rank(flags: ColumnOrName) -> Column:
    """Return ``1 / rank`` of the first true flag, 0 if all are false, or null if there are no flags."""
    rank = array_position(flags, True)
    return when(array_size(flags) > 0, coalesce(try_divide(lit(1.0), rank), lit(0.0)))


def groundedness(answer: ColumnOrName, passages: ColumnOrName) -> Column:
    """Return the fraction of answer sentences supported by the passages; null if there are no sentences."""
    return fraction_true(sentence_support(answer, passages))


def passage_relevance(
    question: ColumnOrName, passages: ColumnOrName, expected_docs: ColumnOrName
) -> Column:
    """Return a relevance flag for each passage.

    If ``expected_docs`` is non-empty, a passage is relevant when it comes from one of those documents. Otherwise
    it is relevant when it contains at least half of the question's distinct tokens.
    """
    retrieved = as_column(passages)

    def check_overlap(query_tokens: Column) -> Column:
        return transform(
            retrieved["text"],
            lambda text: is_true(
                (array_size(query_tokens) > 0)
                & _meets_overlap_threshold(tokens(text), query_tokens, RELEVANT_PERCENT)
            ),
        )

    expected_flags = transform(
        retrieved["doc_id"],
        lambda doc_id: is_true(array_contains(expected_docs, doc_id)),
    )
    return when(size_or_zero(expected_docs) > 0, expected_flags).otherwise(
        bind(token_set(question), check_overlap)
    )


def cites_source(answer: ColumnOrName, passages: ColumnOrName) -> Column:
    """Check whether the answer contains any passage's ``doc_id``; null if the answer is null."""
    text = as_column(answer)
    has_citation = exists(
        as_column(passages)["doc_id"], lambda doc_id: text.contains(doc_id)
    )
    return when(text.isNotNull(), is_true(has_citation))


def guideline_adherence(answer: ColumnOrName, guidelines: ColumnOrName) -> Column:
    """Return the fraction of ``include`` and ``avoid`` phrase rules that the answer satisfies, ignoring case."""
    valid_rules = F.filter(
        guidelines,
        lambda rule: rule["kind"].isin("include", "avoid") & rule["phrase"].isNotNull(),
    )

    def compute_pass_rate(text: Column) -> Column:
        passed = transform(
            valid_rules,
            lambda rule: text.contains(lower(rule["phrase"]))
            == (rule["kind"] == "include"),
        )
        return when(text.isNotNull(), fraction_true(passed))

    return bind(lower(answer), compute_pass_rate)
