"""Tokenize texts and tag numbers, names and units as template slots that can be masked."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from loanfold.llm.arrays import mix64, span_hashes, window_hashes
from loanfold.llm.characters import (
    build_character_table,
    code_points,
    decode_utf8,
    lower_case,
)

WORD, NAME, NUMBER, UNIT = range(4)

# Windows are hashed three times, masking every kind >= the given one with a placeholder. Names are
# detected only by capitalization, so matching a copy with different casing needs them unmasked.
# A text that is nearly all slots can only be matched with no masking.
FIRST_PLACEHOLDER_KINDS = (NAME, NUMBER, UNIT + 1)

GAP, SIGN, IDEOGRAPH, DIGIT, CAPITAL, SMALL, OTHER_LETTER = range(7)

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
# Words treated as units when they follow a number.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    ft foot feet yard yards mile miles mph kph mg g kg gram grams kilogram kilograms oz ounce ounces
    lb lbs pound pounds ton tons ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees
"""
# Common sentence openers, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    after an and as at before but by calculate each every find for from given he her his how if in
    is it let of on she solve suppose the then there they this to we what when where which who why
"""


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: lowercased token hashes, token kinds and per-text offsets."""

    words: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def window_keys(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window hashes and the per-token slot mask for each masking level."""
        placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64)).take(self.kinds)
        for first_kind in FIRST_PLACEHOLDER_KINDS:
            is_slot = self.kinds >= first_kind
            yield window_hashes(
                np.where(is_slot, placeholders, self.words), width
            ), is_slot

    def window_words(self, starts: np.ndarray, width: int) -> pa.Array:
        hashes = self.words.view(np.int64)[starts[:, None] + np.arange(width)]
        return pa.ListArray.from_arrays(
            width * np.arange(len(starts) + 1), hashes.ravel()
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers, currency and percent signs and single ideographs.

    Case, punctuation and whitespace are dropped. A name is a word that starts with an uppercase
    letter followed by a lowercase one. Digits separated by periods or commas form one number.
    """
    hashes, classes, starts, offsets = _split_tokens(decode_utf8(texts))
    first_class = classes[starts]
    second_class = classes[starts + 1]
    kinds = np.full(len(hashes), WORD, np.uint8)
    capitalized = np.flatnonzero((first_class == CAPITAL) & (second_class == SMALL))
    kinds[capitalized[~_is_in_word_list(hashes[capitalized], SENTENCE_OPENERS)]] = NAME
    kinds[(first_class == DIGIT) | _is_in_word_list(hashes, NUMBER_WORDS)] = NUMBER
    after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, offsets)
    kinds[after_number[_is_in_word_list(hashes[after_number], UNIT_WORDS)]] = UNIT
    kinds[first_class == SIGN] = UNIT
    return Tokens(hashes, kinds, offsets)


def _split_tokens(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, character classes, token start positions and per-text offsets."""
    # Fold sharp s and final sigma, which do not survive an uppercase/lowercase round trip.
    normalized = [
        unicodedata.normalize("NFKC", t).replace("ß", "ss").replace("ς", "σ")
        for t in texts
    ]
    points, offsets = code_points(normalized)
    classes = _character_classes().take(points)
    between_digits = (
        np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
    )
    classes[between_digits[np.isin(points[between_digits], [ord("."), ord(",")])]] = (
        DIGIT
    )

    run_classes = np.minimum(classes, CAPITAL)
    edges = np.flatnonzero(
        (np.diff(run_classes, prepend=np.uint8(GAP)) != 0) | (run_classes < DIGIT)
    )
    is_token = run_classes[edges[:-1]] != GAP
    starts = edges[:-1][is_token]
    ends = edges[1:][is_token]
    hashes = span_hashes(lower_case().take(points), starts, ends)
    return hashes, classes, starts, np.searchsorted(starts, offsets)


def _is_in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    list_hashes = _sorted_hashes(word_list)
    return list_hashes.take(np.searchsorted(list_hashes, hashes), mode="clip") == hashes


@cache
def _sorted_hashes(word_list: str) -> np.ndarray:
    return np.sort(_split_tokens([word_list])[0])


@cache
def _character_classes() -> np.ndarray:
    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Lo" and unicodedata.east_asian_width(character) == "W":
            return IDEOGRAPH
        if category == "Sc" or character in "%°":
            return SIGN
        default_class = OTHER_LETTER if category[0] in "LM" else GAP
        return {"Nd": DIGIT, "Lu": CAPITAL, "Ll": SMALL}.get(category, default_class)

    return build_character_table(classify_character, np.uint8)
