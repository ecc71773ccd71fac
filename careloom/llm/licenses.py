"""Detect license notices, including modified ones, in a single pass with no shuffle.

Each text is run through a suffix automaton built from all templates to find its long exact matches with each one.
Matches that are in order in both the text and a template are chained, and a chain that covers enough of the
template is a notice. Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.llm.arrays import iter_text_blocks
from careloom.llm.documents import id_and_text
from careloom.llm.license_texts import LICENSE_NAME_PHRASES, TEMPLATES
from careloom.llm.suffix_automaton import Match, SuffixAutomaton
from careloom.llm.words import Words

# Shorter matches are ignored as coincidental. The gap limit applies to each gap in a chain, in text and template.
MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 20
# Regardless of the coverage ratio, a chain must cover this many words, or the whole template if it is shorter.
MIN_COVERED_WORDS = 10
# Limit the total template size because the templates are serialized with every task.
MAX_TEMPLATE_CHARS = 4 * 2**20

_SCHEMA = """
    doc_id long, n_words long, mentions array<struct<label: string, start: long>>,
    notices array<struct<label: string, start: long, end: long, coverage: double>>"""


class _MatchChain(NamedTuple):
    covered: int
    start: int
    last: Match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each row, with zero-based word positions.

    A mention is an exact match of one of the ``phrases``, which need at least two words. A notice is a span that
    covers at least ``min_coverage`` of a template. Overlapping notices are resolved by most covered words, then
    highest ``coverage``, then template order. Both arrays are sorted by start position and are empty for null or
    empty text. Duplicate rows and rows with a null ID are scanned like any other.
    """
    sources = [*((label, phrase) for phrase, label in phrases.items()), *templates]
    if sum(len(text) for _, text in sources) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARS} characters in all."
        )
    n_phrases = len(phrases)
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(sources, n_phrases, min_coverage)
        for block in iter_text_blocks(batches):
            words = Words.between_signs(block["text"])
            matches = scanner.matches(words)
            mentions = list(map(scanner.mentions, matches))
            notices = list(map(scanner.notices, matches))
            yield pa.record_batch(
                [block["doc_id"], words.lengths, mentions, notices], schema=schema
            )

    return docs.select(*id_and_text(docs)).mapInArrow(scan_partition, _SCHEMA)


class _LicenseScanner:
    """Suffix automaton matcher for labeled ``sources``: ``n_phrases`` phrases followed by the templates."""

    def __init__(
        self, sources: Sequence[tuple[str, str]], n_phrases: int, min_coverage: float
    ) -> None:
        words = Words.between_signs(
            pa.array([text for _, text in sources], pa.string())
        )
        self._automaton = SuffixAutomaton(
            [codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])]
        )
        self._vocabulary, self._pairs = words.vocabulary, np.unique(
            self._pairs_of(words.codes)
        )
        self._labels = [label for label, _ in sources]
        self._lengths = words.lengths.tolist()
        self._n_phrases = n_phrases
        self._min_coverage = min_coverage
        self._phrase_openings = self._pairs_of(words.codes)[words.offsets[:n_phrases]]

    @staticmethod
    def _pairs_of(tokens: np.ndarray) -> np.ndarray:
        """Pack each token and its successor into a bigram key, which is negative if either token is."""
        return tokens.astype(np.int64) << 32 | np.roll(tokens, -1)

    def matches(self, words: Words) -> list[list[Match]]:
        """Return the maximal matches for each text, sorted by end position.

        A match cannot contain a bigram that appears in no source, so texts are split at those bigrams. A span is
        only run through the automaton if it is long enough for a match or starts with the first bigram of a phrase.
        """
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        bigrams = self._pairs_of(tokens)
        is_known = bigrams >= 0
        is_known[is_known] = np.isin(bigrams[is_known], self._pairs)
        is_known[words.offsets[words.offsets > 0] - 1] = False
        starts, ends = np.flatnonzero(np.diff(is_known, prepend=False)).reshape(-1, 2).T
        is_candidate = (ends - starts + 1 >= MIN_MATCH_WORDS) | np.isin(
            bigrams[starts], self._phrase_openings
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        doc_indices = words.offsets.searchsorted(starts, "right") - 1

        results: list[list[Match]] = [[] for _ in words.lengths]
        for doc_idx, start, end in zip(
            doc_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            span = tokens[start : end + 1].tolist()
            results[doc_idx] += self._automaton.maximal_matches(
                span, 2, start - int(words.offsets[doc_idx])
            )
        return [
            sorted(doc_matches, key=lambda match: (match.end, match))
            for doc_matches in results
        ]

    def mentions(self, matches: list[Match]) -> list[tuple[str, int]]:
        """Return the label and start position of each match that covers a whole phrase."""
        full_matches = (
            m
            for m in matches
            if m.source < self._n_phrases and m.length == self._lengths[m.source]
        )
        return sorted(
            ((self._labels[m.source], m.end - m.length) for m in full_matches),
            key=lambda item: item[1],
        )

    def notices(self, matches: list[Match]) -> list[tuple[str, int, int, float]]:
        """Greedily select the best non-overlapping chains as ``(label, start, end, coverage)`` tuples."""
        by_template = defaultdict(list)
        for match in matches:
            if match.source >= self._n_phrases and match.length >= MIN_MATCH_WORDS:
                by_template[match.source].append(match)
        chains = [
            c
            for group in by_template.values()
            for c in _find_best_chains(group)
            if self._is_notice(c)
        ]
        chains.sort(
            key=lambda chain: (
                -chain.covered,
                self._lengths[chain.last.source],
                chain.last,
            )
        )

        notices = []
        occupied = bytearray(matches[-1].end if chains else 0)
        for covered, start, last in chains:
            if occupied.find(1, start, last.end) < 0:
                occupied[start : last.end] = b"\1" * (last.end - start)
                notices.append(
                    (
                        self._labels[last.source],
                        start,
                        last.end,
                        covered / self._lengths[last.source],
                    )
                )
        return sorted(notices, key=lambda notice: notice[1])

    def _is_notice(self, chain: _MatchChain) -> bool:
        template_length = self._lengths[chain.last.source]
        return chain.covered >= max(
            self._min_coverage * template_length,
            min(MIN_COVERED_WORDS, template_length),
        )


def _find_best_chains(matches: Sequence[Match]) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. Expects one template's matches, sorted by end."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = _MatchChain(match.length, match.end - match.length, match)
        for covered, start, last in reversed(chains):
            text_delta = match.end - last.end
            template_delta = match.source_end - last.source_end
            if text_delta - match.length > MAX_GAP_WORDS:
                break
            if text_delta > 0 and 0 < template_delta <= match.length + MAX_GAP_WORDS:
                best = max(
                    best,
                    _MatchChain(
                        covered + min(match.length, text_delta, template_delta),
                        start,
                        match,
                    ),
                )
        chains.append(best)
    return chains
