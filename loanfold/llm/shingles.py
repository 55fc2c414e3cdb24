"""Build word shingle sets for documents and order the shingles by ascending document frequency.

Each shingle is identified by a 64-bit hash. Computing document frequencies is the only step of a
similarity join that touches every shingle in the corpus, so it shuffles packed arrays, not rows.
Documents are hash-partitioned into blocks. Each block sends every distinct shingle once, with its
partial count, to the hash partition that aggregates it, and receives a one-byte frequency band.
This limits skew: even a shingle found in every document adds only one entry per block.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.llm import arrays
from loanfold.llm.corpus import count_partitions

BLOCKS_PER_PARTITION = 3

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))

SHINGLE_COUNT_SCHEMA = "part bigint, block bigint, counters binary, counts binary"
FREQUENCY_BAND_SCHEMA = "part bigint, block bigint, bands binary"
RANKED_SCHEMA = "doc_id bigint, size bigint, copies bigint, kin bigint, shared binary"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Texts are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    data, offsets = arrays.flatten_bytes(texts)
    delimited = np.insert(ASCII_LOWER.take(data), offsets, ord(" "))
    edges = np.flatnonzero(np.diff(IS_WORD_BYTE.take(delimited))) + 1
    starts, ends = edges[::2].copy(), edges[1::2]
    word_hashes = arrays.span_hashes(delimited, starts, ends)
    offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))

    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_starts = arrays.lengths_to_offsets(n_words + width - 1)[:-1]
    shingles = arrays.window_hashes(padded, width).take(
        arrays.concat_ranges(text_starts, counts)
    )

    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles.take(distinct_indices), np.searchsorted(distinct_indices, offsets)


def compute_set_digests(documents: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_bytes`` and its shingle set's ``size`` and 128-bit ``digest``."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            shingle_sets = (
                shingles[start:end] for start, end in pairwise(offsets.tolist())
            )
            digests = [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ]
            n_bytes = pc.binary_length(batch["text"])
            columns = [batch["doc_id"], n_bytes, np.diff(offsets), digests]
            yield pa.record_batch(
                columns, names=["doc_id", "n_bytes", "size", "digest"]
            )

    return documents.mapInArrow(
        digest_batches, "doc_id bigint, n_bytes int, size bigint, digest binary"
    )


def ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return ``ceil(fraction * size)`` for each size, using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def ranked_sets(
    documents: DataFrame,
    selected_docs: DataFrame,
    width: int,
    threshold: Fraction,
    n_blocks: int,
) -> DataFrame:
    """Return the selected documents with enough shared shingles to reach the similarity threshold.

    ``selected_docs`` has columns ``doc_id``, ``size`` and ``copies``. In the result, ``shared``
    holds the shingles that may also occur in another selected document, rarest first, in a globally
    consistent order. The rest cannot be in any intersection, so they only count toward ``size``.
    ``kin`` is a MinHash of the most frequent shingles that the candidate search has to probe.
    """
    n_partitions = count_partitions(n_blocks, BLOCKS_PER_PARTITION)

    def shingle_block(
        block: pa.Table,
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's selected documents with their shingles, offsets and counter keys.

        A counter key is a partition id plus 32 hash bits. Collisions only overestimate frequency.
        """
        markers = block.filter(pc.is_valid(block["copies"])).sort_by("copies")
        copies = markers["copies"].take(pc.index_in(block["doc_id"], markers["doc_id"]))
        rows = (
            block.select(["doc_id", "text"]).append_column("copies", copies).drop_null()
        )
        if len(rows["doc_id"].unique()) < len(rows):
            rows = rows.group_by(rows.column_names, use_threads=False).aggregate([])
        sets = [
            build_shingle_sets(batch["text"], width)
            for batch in arrays.split_batches(rows.to_batches())
        ]
        shingles = np.concatenate(
            [np.empty(0, np.uint64), *(hashes for hashes, _ in sets)]
        )
        sizes = np.concatenate(
            [np.empty(0, np.int64), *(np.diff(offsets) for _, offsets in sets)]
        )
        counter_keys = (shingles >> 32) % n_partitions << 32 | shingles & 0xFFFFFFFF
        return (
            rows,
            shingles,
            arrays.lengths_to_offsets(sizes),
            counter_keys.view(np.int64),
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        counter_keys, counts = np.unique(shingle_block(block)[-1], return_counts=True)
        offsets = arrays.run_offsets(counter_keys >> 32)
        return pa.table(
            {
                "part": counter_keys[offsets[:-1]] >> 32,
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "counters": arrays.to_binary_array(
                    counter_keys.astype(np.uint32), offsets
                ),
                "counts": arrays.to_binary_array(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ),
            }
        )

    def compute_frequency_bands(partition: pa.Table) -> pa.Table:
        """Map each partial count to floor(log2(total)), which is 0 for an unshared shingle."""
        counter_keys = arrays.flatten_bytes(partition["counters"].combine_chunks())[
            0
        ].view(np.uint32)
        counts, offsets = arrays.flatten_bytes(partition["counts"].combine_chunks())
        _, key_indices = np.unique(counter_keys, return_inverse=True)
        bands = (
            np.log2(np.bincount(key_indices, counts)).astype(np.uint8).take(key_indices)
        )
        return partition.select(["part", "block"]).append_column(
            "bands", arrays.to_binary_array(bands, offsets)
        )

    def rank_shingles(block: pa.Table, block_bands: pa.Table) -> pa.Table:
        rows, shingles, offsets, counter_keys = shingle_block(block)
        band_bytes = b"".join(block_bands.sort_by("part")["bands"].to_pylist())
        bands = np.frombuffer(band_bytes, np.uint8).take(
            np.unique(counter_keys, return_inverse=True)[1]
        )
        sizes = np.diff(offsets)
        row_indices = arrays.parent_indices(offsets)
        n_shared = np.bincount(row_indices[bands > 0], minlength=len(rows))
        slack = n_shared - ceil_fraction(threshold, sizes)
        is_candidate = (slack >= 0) & (sizes > 0)

        shared_indices = np.flatnonzero(is_candidate[row_indices] & (bands > 0))
        sort_keys = row_indices[shared_indices] << 8 | bands[shared_indices]
        order = np.argsort(sort_keys, kind="stable")
        shared = shingles[shared_indices[order]]
        sort_keys = sort_keys[order]
        offsets = arrays.lengths_to_offsets(n_shared[is_candidate])
        last_in_prefix = offsets[:-1] + slack[is_candidate]
        return pa.table(
            {
                "doc_id": rows["doc_id"].filter(is_candidate),
                "size": sizes[is_candidate],
                "copies": rows["copies"].filter(is_candidate),
                "kin": shared[
                    np.searchsorted(sort_keys, sort_keys[last_in_prefix])
                ].view(np.int64),
                "shared": arrays.to_binary_array(shared, offsets),
            }
        )

    # Union the selected ids in as marker rows with null text to avoid a join against the texts.
    combined = documents.unionByName(
        selected_docs.select("doc_id", "copies"), allowMissingColumns=True
    )
    blocks = combined.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), n_blocks)
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(count_shingles, SHINGLE_COUNT_SCHEMA)
    frequency_bands = partial_counts.groupBy("part").applyInArrow(
        compute_frequency_bands, FREQUENCY_BAND_SCHEMA
    )
    return blocks.cogroup(frequency_bands.groupBy("block")).applyInArrow(
        rank_shingles, RANKED_SCHEMA
    )
