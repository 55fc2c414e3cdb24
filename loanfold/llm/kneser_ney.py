"""Interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays.

The probability of a character given a context is ``own(ngram) + spare(context) * lower``, where
``own`` is the discounted probability, ``spare`` is the backoff weight and ``lower`` is the
probability given a context one character shorter. The highest order uses raw counts. Lower orders
use continuation counts: the number of distinct characters that precede the n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanfold.llm.arrays import lengths_to_offsets, mix64, concat_ranges, window_hashes
from loanfold.llm.characters import code_points, decode_utf8, in_categories, lower_case

SPACE = np.uint32(ord(" "))
UNSEEN_CHARACTER_PROBABILITY = 2.0**-17
DISCOUNT_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class HashArray:
    """Lookup table of weights, sorted by hash key."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> HashArray:
        keys, weights = map(np.concatenate, zip(*parts))
        sort_order = np.argsort(keys)
        return cls(keys[sort_order], weights[sort_order])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.weights[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``own``) and backoff weights (``spare``) for all orders."""

    own: HashArray
    spare: HashArray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct n-grams, one per row, and their counts."""
        probs, backoffs = [], []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), *DISCOUNT_RANGE)
            context_keys, context_idx = np.unique(
                _ngram_keys(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_idx, counts)
            probs.append(
                (_ngram_keys(ngrams), (counts - discount) / context_totals[context_idx])
            )
            backoffs.append(
                (context_keys, discount * np.bincount(context_idx) / context_totals)
            )
            _, first_idx, counts = np.unique(
                _ngram_keys(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(HashArray.of(probs), HashArray.of(backoffs))


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last character under each model."""
    probs = np.full((len(models), len(ngrams)), UNSEEN_CHARACTER_PROBABILITY)
    for order in range(1, ngrams.shape[1] + 1):
        suffix_keys, suffix_idx = np.unique(
            _ngram_keys(ngrams[:, -order:]), return_inverse=True
        )
        context_keys, context_idx = np.unique(
            _ngram_keys(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.spare.get(context_keys, 1.0)[context_idx]
            model_probs += model.own.get(suffix_keys, 0.0)[suffix_idx]
    return -np.log2(probs)


def extract_character_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the n-gram ending at each character, and text offsets.

    Each text is normalized to lowercase words, each followed by one space, and left-padded with
    spaces. A text with no letters is treated as empty.
    """
    codepoints, offsets = code_points(decode_utf8(texts))
    has_letter = np.logical_or.reduceat(
        in_categories("L").take(codepoints), offsets[:-1]
    )
    in_word = in_categories("L", "M").take(codepoints) & np.repeat(
        has_letter, np.diff(offsets)
    )
    keep_idx = np.flatnonzero(in_word | np.roll(in_word, 1))
    characters = np.where(in_word, lower_case().take(codepoints), SPACE).take(keep_idx)
    offsets = np.searchsorted(keep_idx, offsets)

    padded = np.insert(characters, np.repeat(offsets[:-1], order - 1), SPACE)
    starts = concat_ranges(
        lengths_to_offsets(np.diff(offsets) + order - 1)[:-1], np.diff(offsets)
    )
    encoded = pa.array(window_hashes(padded, order).take(starts)).dictionary_encode()
    ngram_idx = encoded.indices.to_numpy()
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[ngram_idx] = starts
    return padded[distinct_starts[:, None] + np.arange(order)], ngram_idx, offsets


def _ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    keys = np.ones(len(ngrams), np.uint64)
    for characters in ngrams.T:
        keys = mix64(keys + characters)
    return keys
