"""Answer-level judges: a classifier trained on human feedback, and an LLM judge."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    expr,
    floor,
    get,
    lit,
    log1p,
    nanvl,
    tanh,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from careloom.functions import scores
from careloom.functions.expressions import count_where, is_true
from careloom.functions.json_values import int_at, parse_json, string_at
from careloom.functions.text import has_text, containment_ratio, token_set
from careloom.operators.core.relational import compute_once
from careloom.operators.evaluation.scoring import score_traces
from careloom.operators.models.inference import Model
from careloom.operators.models.language import generate
from careloom.sources.storage import materialize
from careloom.sources.versioned import VersionedFolder

GENERAL_GUIDELINES = ("Answer the question that was asked.", "Be polite and brief.")
JUDGE_INSTRUCTION = (
    "Rate how well the answer keeps to the guidelines, from 1 (not at all) to 5 (fully). "
    'Reply with one JSON object: {"score": <whole number>, "rationale": "<one sentence>"}.'
)


def extract_answer_features(traces: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per trace with the ``keep`` columns and ``LearnedJudge`` features. Null features become 0."""
    support = col("support")
    prepared = compute_once(
        traces,
        support=scores.sentence_support("answer", "retrieved"),
        source_tokens=token_set(concat_ws(" ", "retrieved.text")),
        question_tokens=token_set("question"),
        answer_tokens=token_set("answer"),
    )
    features = {
        "groundedness": scores.fraction_true(support),
        "opens_supported": get(support, 0),
        "log_sentences": log1p(array_size(support)),
        "log_unsupported": log1p(count_where(support, lambda supported: ~supported)),
        "answer_in_sources": containment_ratio("answer_tokens", "source_tokens"),
        "question_in_sources": containment_ratio("question_tokens", "source_tokens"),
        "question_in_answer": containment_ratio("question_tokens", "answer_tokens"),
        "cites_source": scores.cites_source("answer", "retrieved"),
        "has_answer": has_text("answer"),
        "has_passages": array_size("retrieved") > 0,
        "log_passages": log1p(array_size("retrieved")),
        "best_passage_score": nanvl(tanh(array_max("retrieved.score")), lit(0.0)),
        "failed": col("error").isNotNull(),
    }
    return score_traces(
        prepared,
        {name: zeroifnull(value.cast("double")) for name, value in features.items()},
        keep,
    )


@dataclass(frozen=True)
class LearnedJudge:
    """A logistic regression model over the features from ``extract_answer_features``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], is_good: Column
    ) -> LearnedJudge:
        """Fit on the given feature columns. Return an all-zero model unless both classes are present."""
        vector = array_to_vector(array(*features))
        train_df = examples.select(
            vector.alias("features"), is_good.cast("double").alias("label")
        )
        if train_df.select("label").distinct().count() < 2:
            return cls(0.0, dict.fromkeys(features, 0.0))
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
        # Round for reproducibility: the least significant digits depend on task completion order.
        weights = {
            name: round(float(weight), 4)
            for name, weight in zip(features, model.coefficients, strict=True)
        }
        return cls(round(model.intercept, 4), weights)

    @classmethod
    def load(cls, folder: VersionedFolder) -> LearnedJudge:
        """Load the most recently saved judge from ``folder``."""
        return cls(**folder.current().properties)

    def save(self, folder: VersionedFolder) -> None:
        """Save the judge to ``folder``, replacing any previous version."""
        with folder.replace() as version:
            version.properties.update(intercept=self.intercept, weights=self.weights)

    def p_good(self) -> Column:
        """Return the predicted probability of a good rating, computed from the feature columns."""
        log_odds = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def judge_quality(predictions: DataFrame, bins: int = 10_000) -> DataFrame:
    """Return one row with the accuracy and ROC AUC of ``p_good`` against ``actual``.

    AUC is approximated from a histogram, so probabilities less than ``1 / bins`` apart may count as ties.
    """
    is_good = col("actual") == "good"
    histogram = predictions.groupBy(floor(col("p_good") * bins).alias("bin")).agg(
        count_if(is_good).cast("double").alias("good"),
        count_if(~is_good).cast("double").alias("bad"),
        count_if(is_good == (col("p_good") >= 0.5)).alias("right"),
    )
    negatives_below = expr("sum(bad) OVER (ORDER BY bin)") - col("bad") / 2
    n_rows = F.sum("good") + F.sum("bad")
    return histogram.withColumn("outranked", negatives_below).agg(
        zeroifnull(n_rows).cast("bigint").alias("n_rows"),
        try_divide(F.sum("right"), n_rows).alias("accuracy"),
        try_divide(
            F.sum(col("good") * col("outranked")), F.sum("good") * F.sum("bad")
        ).alias("auc"),
    )


def judge_with_model(
    traces: DataFrame,
    model: Model,
    general_guidelines: Sequence[str] = GENERAL_GUIDELINES,
) -> DataFrame:
    """Rate each answer from 1 to 5 with a model, returning ``(trace_id, score, rationale, error)``.

    The prompt includes ``general_guidelines`` and those in the trace's ``guidelines`` column.
    """
    valid_guidelines = F.filter("guidelines", lambda rule: rule["phrase"].isNotNull())
    trace_guidelines = transform(
        valid_guidelines, lambda rule: concat_ws(": ", rule["kind"], rule["phrase"])
    )
    prompt = concat(
        concat_ws(
            "\n- ",
            lit(f"{JUDGE_INSTRUCTION}\n\nGuidelines:"),
            *map(lit, general_guidelines),
            trace_guidelines,
        ),
        concat_ws("", lit("\n\nQuestion: "), "question", lit("\n\nAnswer: ")),
        "answer",
    )
    prompts = materialize(traces.select("trace_id", prompt.alias("prompt")).distinct())
    replies = compute_once(
        generate(prompts, col("prompt"), model, output="reply"),
        verdict=parse_json("reply"),
    )
    scored = replies.withColumn("score", int_at("verdict", "$.score"))
    is_valid = is_true(col("score").between(1, 5))
    return scored.select(
        "trace_id",
        when(is_valid, col("score")).alias("score"),
        when(is_valid, string_at("verdict", "$.rationale")).alias("rationale"),
        coalesce("error", when(~is_valid, "invalid_reply")).alias("error"),
    )
