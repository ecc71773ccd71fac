"""A naive Bayes text classifier, trained with a single aggregation and stored as a table of term weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    when,
)

from careloom.functions.clock import to_calendar_date
from careloom.functions.text import token_set
from careloom.operators.core.relational import lookup
from careloom.sources.versioned import Version, VersionedFolder

# Minimum document frequency for a term to be included in the model.
MIN_EXAMPLES = 2
# Additive smoothing: the pseudo-count for the prior that a term is independent of the label.
SMOOTHING = 4.0
# Log weights are stored as fixed-point integers in this unit, so sums do not depend on row order.
WEIGHT_UNIT = 1e-6


def assign_time_split(label_col: str, time_col: str, test_start: date) -> Column:
    """Assign labelled rows to ``train`` if before ``test_start``, else ``test``. Other rows are ``unlabelled``."""
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(to_calendar_date(time_col) < test_start, "train")
        .otherwise("test")
    )


@dataclass(frozen=True)
class TextClassifier:
    """A naive Bayes classifier backed by a saved model version."""

    version: Version

    @staticmethod
    def train(
        examples: DataFrame,
        text_col: str,
        label_col: str,
        labels: Sequence[str],
        folder: VersionedFolder,
        smoothing: float = SMOOTHING,
    ) -> None:
        """Train on the examples whose label is in ``labels`` and save the model, replacing any previous version."""
        labelled = examples.filter(col(label_col).isin(*labels))
        label_counts = dict(
            sorted(labelled.groupBy(label_col).count().collect())
        ) or dict.fromkeys(labels, 1)
        priors = {
            label: count / sum(label_counts.values())
            for label, count in label_counts.items()
        }

        def log_likelihood(label: str) -> Column:
            likelihood = (
                count_if(col(label_col) == label) + smoothing * priors[label]
            ) / label_counts[label]
            return (log(likelihood) / WEIGHT_UNIT).cast("bigint")

        weights = (
            labelled.select(label_col, explode(token_set(text_col)).alias("term"))
            .groupBy("term")
            .agg(
                F.count("*").alias("n_examples"),
                array(*map(log_likelihood, label_counts)).alias("weights"),
            )
            .filter(col("n_examples") >= MIN_EXAMPLES)
        )
        with folder.replace() as version:
            version.write("weights", weights)
            version.properties["priors"] = priors

    @classmethod
    def load(cls, folder: VersionedFolder) -> TextClassifier:
        """Load the latest model version from ``folder``."""
        return cls(folder.current())

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with ``predicted`` and ``confidence``. The other columns must form a unique key."""
        priors = self.version.properties["priors"]
        key_columns = df.drop(text_col).columns
        terms = df.select(
            *key_columns, explode_outer(token_set(text_col)).alias("term")
        )
        log_scores = [
            math.log(prior)
            + coalesce(F.sum(col("weights")[index]), lit(0)) * WEIGHT_UNIT
            for index, prior in enumerate(priors.values())
        ]
        weighted_terms = lookup(terms, self.version.read("weights"), "term")
        scored = weighted_terms.groupBy(*key_columns).agg(
            array(*log_scores).alias("odds")
        )

        max_score = array_max("odds")
        softmax_denominator = aggregate(
            "odds", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        predicted = element_at(
            lit(list(priors)), array_position("odds", max_score).cast("int")
        )
        return scored.select(
            *key_columns,
            predicted.alias("predicted"),
            (1 / softmax_denominator).alias("confidence"),
        )


def accuracy_per_label(predictions: DataFrame) -> DataFrame:
    """Return the row count and accuracy for each ``actual`` label in the test split."""
    is_correct = (col("predicted") == col("actual")).cast("double")
    test_predictions = predictions.filter(col("split") == "test")
    return test_predictions.groupBy("actual").agg(
        F.count("*").alias("n_rows"), avg(is_correct).alias("accuracy")
    )
