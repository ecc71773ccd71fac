"""Test the randomness checks used for secret detection. All credentials here are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from careloom.llm.randomness import (
    ENCODINGS,
    detect_encoding,
    p_values,
    compute_rejection_thresholds,
)
from tests.helpers import evaluate_column_function

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassNameOrNull2",
    "how-to-install-python-3-on-a-laptop",
    "Donaudampfschifffahrtsgesellschaft",
    "src/main/resources/templates/v2/index",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Xy1Xy1Xy1Xy1Xy1Xy1Xy1Xy1Xy1",
    "MAX_RETRIES_BEFORE_GIVING_UP_2",
    "31415926535897932384626",
]


def random_key(seed, encoding, length):
    return "".join(Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def test_randomness_checks_are_calibrated_and_detect_their_target_patterns(spark):
    non_random = [
        "0a" * 24,
        "01234567" * 3 + "89abcdef" * 3,
        "".join(sorted("0123456789abcdef" * 3)),
    ]
    keys = [random_key(seed, "base62", 64) for seed in range(1_000)]
    results = np.array(
        evaluate_column_function(
            spark,
            lambda value: p_values(value, detect_encoding(value)),
            non_random + keys,
        )
    )
    two_symbols, two_runs, ascending = results[:3]
    assert max(two_symbols[0], two_runs[2], ascending[3]) < 1e-8
    assert min(two_runs[0], ascending[0]) > 0.9
    assert (results[3:] < 0.05).mean(axis=0) == pytest.approx([0.05] * 4, abs=0.03)


def test_false_discovery_rate_is_controlled_per_stratum(spark):
    # Step 40 is a p-value of 1/32: significant alongside other rejections, but not among 99 non-significant strings.
    rows = (
        [("dense", 80)] * 9 + [("dense", 40)] + [("sparse", 0)] * 99 + [("sparse", 40)]
    )
    assert compute_rejection_thresholds(
        spark.createDataFrame(rows, "stratum string, step long"), 0.05
    ) == {"dense": 40}
