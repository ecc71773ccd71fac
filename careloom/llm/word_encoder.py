"""Batch-encode texts with a ``tokenizers`` model, producing the same token IDs as encoding each text separately."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from careloom.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    lengths_to_offsets,
)
from careloom.llm.words import Words

# Maximum number of words whose token IDs are cached per worker.
MAX_CACHED_WORDS = 2_000_000

_IDS = pa.list_(pa.uint32())
# CLIP's pre-tokenizer regex; matches never contain whitespace.
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Punctuation that often follows a word and that the CLIP regex always splits from it.
_TRAILING_PUNCTUATION = b".,;:!?)*#$%&"


class WordEncoder:
    """A ``tokenizers`` wrapper that encodes each distinct word once if the model treats words independently."""

    def __init__(self, content: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self._by_word = _drops_white_space(config)
        self._by_stem = _ignores_case_and_punctuation(config)
        suffix = config["model"].get("end_of_word_suffix")
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, with ``eos_id`` appended to each text, and the token count per text."""
        if not self._by_word:
            id_lists = self._encode_each(texts)
        else:
            id_lists = _encode_by_word(
                texts, self._look_up_stems if self._by_stem else self._look_up
            )
        ids, offsets = list_view(id_lists)
        return np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches. Equivalent to ``_encode_each``, with far fewer tokenizer calls."""
        ids, lengths = [], []
        for start in range(0, len(words), 256):
            batch_ids, batch_lengths = self._encode_together(
                words[start : start + 256].to_pylist()
            )
            ids += batch_ids
            lengths += batch_lengths.tolist()
        return list_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))

    def _encode_together(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the flattened token IDs and the token count per word. End-of-word tokens enable a fast path."""
        if self._by_stem and "".join(words).isalpha():
            ids = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _look_up_stems(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words, normalised so that "Word", "word" and "word," share a cache entry."""

        def look_up_lowercased(parts: pa.Array) -> pa.Array:
            lowercased = pc.dictionary_encode(
                pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)
            )
            return self._look_up(lowercased.dictionary).take(lowercased.indices)

        content, offsets = byte_view(words)
        punctuation_indices = np.flatnonzero(
            np.isin(content, list(_TRAILING_PUNCTUATION))
        )
        split_points = punctuation_indices[
            np.isin(content[punctuation_indices - 1], list(ascii_letters.encode()))
        ]
        spaced = binary_array(
            np.insert(content, split_points, ord(" ")),
            offsets + split_points.searchsorted(offsets),
        )
        return _encode_by_word(spaced.view(pa.string()), look_up_lowercased)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words. The cache never evicts, since frequent words tend to appear early."""
        block_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices.drop_null().to_numpy()] = np.flatnonzero(
            block_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_misses = cache_misses[
            pc.sort_indices(pc.utf8_is_alpha(words.take(cache_misses))).to_numpy()
        ]
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses).cast(pa.string())
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if len(ids) <= MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each text by concatenating the token IDs of its words."""
    words = Words.between_spaces(texts)
    ids, word_offsets = list_view(encode_distinct(words.vocabulary).take(words.codes))
    return list_array(ids, word_offsets[words.offsets])


def _get_pipeline_steps(config: dict, component: str, steps_key: str) -> list[dict]:
    return (
        []
        if config[component] is None
        else config[component].get(steps_key, [config[component]])
    )


def _uses_clip_pre_tokenizer(config: dict) -> bool:
    clip_split = {
        "type": "Split",
        "pattern": {"Regex": _CLIP_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return _get_pipeline_steps(config, "pre_tokenizer", "pretokenizers")[:1] == [
        clip_split
    ]


def _drops_white_space(config: dict) -> bool:
    """Return whether the first pre-tokenizer splits on and drops whitespace, and nothing matches across words."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    per_word_normalizers = (
        "NFC",
        "NFD",
        "NFKC",
        "NFKD",
        "Lowercase",
        "StripAccents",
        "BertNormalizer",
    )
    whitespace_splitters = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
    first_step = _get_pipeline_steps(config, "pre_tokenizer", "pretokenizers")[:1]
    return (
        all(
            step == collapse_whitespace or step["type"] in per_word_normalizers
            for step in _get_pipeline_steps(config, "normalizer", "normalizers")
        )
        and (
            _uses_clip_pre_tokenizer(config)
            or any(step["type"] in whitespace_splitters for step in first_step)
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _ignores_case_and_punctuation(config: dict) -> bool:
    """Return whether a run of letters has the same token IDs regardless of case and ``_TRAILING_PUNCTUATION``."""
    return (
        _uses_clip_pre_tokenizer(config)
        and {"type": "Lowercase"}
        in _get_pipeline_steps(config, "normalizer", "normalizers")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
