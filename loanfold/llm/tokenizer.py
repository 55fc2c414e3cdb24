"""Load tokenizers from ``.json`` files and run them once per distinct pre-token, not per text.

A byte-level tokenizer first splits text with a regex and never merges across those boundaries.
This module splits only where that regex is guaranteed to split in any Unicode version. A few
segments therefore contain several pre-tokens. This does not affect the token ids, because the
``tokenizers`` library splits those segments further.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from loanfold.files import FileSystem
from loanfold.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)
from loanfold.llm.characters import decode_utf8
from loanfold.llm.workers import ship_library

SLICE_BYTES = 4 * MEGABYTE
PRE_TOKENS_PER_CALL = 500
PRE_TOKEN_CACHE_SIZE = 600_000
SHORT_PRE_TOKEN_BYTES = 64

# Characters beyond standard ASCII whitespace that some Unicode or regex versions treat as spaces.
RARE_SPACES = (
    "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
)
RARE_SPACE_PATTERN = re.compile("|".join(RARE_SPACES).encode())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


class BroadcastTokenizer:
    """Reads a tokenizer file once and broadcasts it, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ship_library(spark)
        if urlparse(path).scheme:
            definition = FileSystem(spark, path).read_text(path)
        else:
            definition = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._largest_id = _get_cached_encoder(definition).largest_id

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype (16 or 32 bits) that fits every token id."""
        return np.dtype("<u2" if max(self._largest_id, end_id) < 2**16 else "<u4")

    def open(self) -> Encoder:
        return _get_cached_encoder(self._definition.value)


class Encoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.largest_id = max(self._library.get_vocab().values())
        self._cuts_between = _build_safe_split_table(json.loads(definition))
        self._recent = pa.record_batch(
            [pa.array([], pa.binary())] * 2, ["pre_token", "ids"]
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return dictionary-encoded pre-tokens: distinct values, indices and per-text offsets."""
        # Arrow would otherwise retain the hash table memory from previous batches.
        pa.default_memory_pool().release_unused()
        data, offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cuts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        rare_space_edges = [
            edge for match in RARE_SPACE_PATTERN.finditer(data) for edge in match.span()
        ]
        is_split[rare_space_edges] = False
        after_newline = np.flatnonzero(is_split[:-2] & (data[:-1] == ord("\n"))) + 1
        is_split[after_newline] = data[after_newline] > ord(" ")
        is_split[rare_space_edges] = False
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        encoded = to_binary_array(data, split_offsets).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, offsets),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        return np.concatenate([counts for _, counts in self._encodings(pre_tokens)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        distinct, indices, offsets = self.pre_tokens(texts)
        end_token = pa.array([end_id.to_bytes(4, "little")])
        id_bytes, byte_offsets = flatten_bytes(
            pa.concat_arrays([self._ids(distinct), end_token])
        )
        indices = np.insert(indices, offsets[1:], len(distinct))
        starts = (byte_offsets // 4).take(indices)
        lengths = (np.diff(byte_offsets) // 4).take(indices)
        tokens_per_text = segment_sums(lengths, offsets + np.arange(len(offsets)))
        return id_bytes.view("<u4").take(
            concat_ranges(starts, lengths)
        ), lengths_to_offsets(tokens_per_text)

    def _ids(self, distinct: pa.Array) -> pa.Array:
        """Return each pre-token's 32-bit token ids, using an LRU cache to avoid re-encoding."""
        matches = pc.index_in(self._recent["pre_token"], distinct)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct)), cache_hits)
        chunks = [self._recent["ids"].filter(matches.is_valid())]
        for encoding, counts in self._encodings(distinct.take(cache_misses)):
            chunks.append(
                to_binary_array(
                    np.array(encoding.ids, "<u4"), lengths_to_offsets(counts)
                )
            )
        ids = pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

        used_entries = pa.record_batch({"pre_token": distinct, "ids": ids})
        used_entries = used_entries.filter(
            pc.binary_length(distinct).to_numpy() <= SHORT_PRE_TOKEN_BYTES
        )
        unused_entries = self._recent.filter(matches.is_null())
        self._recent = pa.concat_batches([used_entries, unused_entries])[
            :PRE_TOKEN_CACHE_SIZE
        ]
        return ids

    def _encodings(self, pre_tokens: pa.Array) -> Iterator[tuple[Encoding, np.ndarray]]:
        """Encode pre-tokens in batches, yielding each encoding and the piece count per pre-token."""
        for start in range(0, len(pre_tokens), PRE_TOKENS_PER_CALL):
            batch = decode_utf8(pre_tokens.slice(start, PRE_TOKENS_PER_CALL))
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield encoding, np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that the tokenizer always splits between.

    Unsupported tokenizer configurations have no known safe splits, so they receive whole texts.
    """
    safe_splits = np.zeros((256, 256), bool)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
    ):
        return safe_splits
    space, letter, digit, punctuation, apostrophe = (
        np.isin(np.arange(256), list(characters.encode()))
        for characters in (
            string.whitespace,
            string.ascii_letters,
            string.digits,
            string.punctuation,
            "'",
        )
    )
    safe_splits |= np.outer(~space, space)
    safe_splits |= np.outer(letter, digit | punctuation) | np.outer(
        digit, letter | punctuation
    )
    safe_splits |= np.outer(punctuation & ~apostrophe, letter | digit)
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            safe_splits[pair] = False
    return safe_splits
