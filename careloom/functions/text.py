"""Text normalization, tokenization, sentence splitting and similarity measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    sqrt,
    struct,
    substr,
    substring,
    to_json,
    transform,
    trim,
    try_divide,
    unhex,
    upper,
    when,
)

from careloom.functions.expressions import ColumnOrName, bind

TOKEN = r"[\p{L}\p{N}]+"
SENTENCE_BREAK = r"\n| (?<=[.!?] )"
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
# Applied in order by ``tidy``: collapse whitespace, drop spaces at the ends or before punctuation, deduplicate ``,!?``.
CLEANUP_RULES = (
    (_IRREGULAR_WHITESPACE, " "),
    (r" (?:(?<=\A )|\z|(?=[,.!?;:]))", ""),
    (r"([,!?])\1++", "$1"),
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Trim and lowercase a label or question for comparison."""
    return lower(trim(text))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text is non-empty after trimming spaces."""
    return trim(text) != ""


def sha256(value: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 digest of binary data or UTF-8 text."""
    return sha2(value, 256)


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def tokens(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order."""
    return regexp_extract_all(lower(text), lit(TOKEN), 0)


def token_set(text: ColumnOrName) -> Column:
    """Return the distinct tokens in the text."""
    return array_distinct(tokens(text))


def terms_key(terms: ColumnOrName) -> Column:
    """Hash a token array into a compact deduplication key, so identical arrays are processed once."""
    return unhex(sha256(to_json(terms)))


def sentences(text: ColumnOrName) -> Column:
    """Split text into trimmed sentences at newlines and at spaces after ``.!?``, dropping those with no tokens."""
    segments = F.filter(
        split(text, SENTENCE_BREAK), lambda segment: segment.rlike(TOKEN)
    )
    return transform(segments, lambda segment: trim(segment))


def intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the distinct elements common to both arrays."""
    return array_size(array_intersect(left, right))


def containment_ratio(values: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the fraction of ``values`` (assumed distinct) found in ``reference``; null if ``values`` is empty."""
    return bind(
        values,
        lambda bound: try_divide(
            intersection_size(reference, bound), array_size(bound)
        ),
    )


def similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the cosine similarity of two texts' token sets as ``struct<n_shared, similarity>``.

    The similarity is 0 if either text has no tokens, and both fields are null if either text is null.
    """

    def compute_cosine(token_sets: Column) -> Column:
        norm_product = sqrt(
            array_size(token_sets[0]).cast("double") * array_size(token_sets[1])
        )
        return bind(
            intersection_size(token_sets[0], token_sets[1]),
            lambda n_shared: struct(
                n_shared.alias("n_shared"),
                when(n_shared == 0, 0.0)
                .otherwise(n_shared / norm_product)
                .alias("similarity"),
            ),
        )

    return bind(array(token_set(left), token_set(right)), compute_cosine)


def tidy(text: ColumnOrName) -> Column:
    """Normalize spacing, collapse repeated ``,!?`` and capitalise a leading ASCII letter. Wording is unchanged."""
    for pattern, replacement in CLEANUP_RULES:
        text = regexp_replace(text, pattern, replacement)

    def capitalise(cleaned: Column) -> Column:
        first_char = substring(cleaned, 1, 1)
        capitalised = concat(upper(first_char), substr(cleaned, lit(2)))
        return when(first_char.between("a", "z"), capitalised).otherwise(cleaned)

    return bind(text, capitalise)
