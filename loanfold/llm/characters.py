"""Conversion of text to code point arrays, and Unicode property lookup tables."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from loanfold.llm.arrays import lengths_to_offsets

# Unicode planes 0 to 3 contain every letter, digit and symbol.
CODE_POINT_LIMIT = 0x40000


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting the replacement character for invalid bytes."""
    return [raw.decode(errors="replace") for raw in texts.cast(pa.binary()).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of the texts, with a space after each text."""
    encoded = " ".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        np.array([len(text) + 1 for text in texts])
    )


def build_character_table(property_fn: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table of ``property_fn`` by code point; zero from ``CODE_POINT_LIMIT`` on."""
    table = np.zeros(sys.maxunicode + 1, dtype)
    table[:CODE_POINT_LIMIT] = [
        property_fn(chr(code_point)) for code_point in range(CODE_POINT_LIMIT)
    ]
    return table


@cache
def lower_case() -> np.ndarray:
    return build_character_table(lambda character: ord(character.lower()[0]), np.uint32)


@cache
def in_categories(*categories: str) -> np.ndarray:
    """Return a code point mask for general categories such as ``L`` (letter) or ``Lu`` (uppercase)."""
    return build_character_table(
        lambda c: unicodedata.category(c).startswith(categories), bool
    )
