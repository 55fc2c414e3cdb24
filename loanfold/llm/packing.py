"""Pack documents into training sequences using sum-of-squares bin packing.

An array tracks the number of open windows at each fill level. Each document is assigned to the
level that minimizes the sum of squared counts, or opens a new window. This keeps a few windows open
at many levels, so most documents find an exact fit (Csirik et al., "On the sum-of-squares algorithm
for bin packing", 2006).

The algorithm is online, so documents are partitioned by a seeded hash into streams that are packed
in parallel. The result is independent of input partitioning and order, and is deterministic across
task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    split_batches,
)
from loanfold.llm.corpus import count_partitions, select_texts
from loanfold.llm.tokenizer import SLICE_BYTES, BroadcastTokenizer

CONTEXT_LENGTH = 2048
DOCS_PER_STREAM = 32_768

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to windows, numbered in the order they are opened."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows_at: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window id and the piece's offset in it."""
        level = self._best_level(length) if length < self._capacity else 0
        if level:
            window_id = self._windows_at[level].pop()
            self._counts[level] -= 1
        else:
            window_id = self._opened
            self._opened += 1
        if level + length < self._capacity:
            self._windows_at[level + length].append(window_id)
            self._counts[level + length] += 1
        return window_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares, or 0 to open a new window.

        Empty and full windows are not counted. Ties go to the higher fill level.
        """
        source_counts = self._counts[: self._capacity - length + 1]
        cost_delta = 2 * (self._counts[length:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = CONTEXT_LENGTH,
    seed: int = 0,
    docs_per_stream: int = DOCS_PER_STREAM,
) -> DataFrame:
    """Pack documents and return one row per piece with its ``sequence_id`` and ``offset``.

    Each document is tokenized and ``end_id`` is appended, giving ``doc_tokens`` tokens. Only
    documents longer than the window are split, into full windows and one remainder. A piece covers
    ``length`` tokens from ``start``, stored in ``ids`` as little-endian unsigned 32-bit integers.
    The high 32 bits of a sequence id identify its stream. Longer streams need less padding.

    Null or empty text produces only ``end_id``. Rows with a null id are dropped, and duplicate rows
    are packed once per occurrence. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    id_type = tokenizer.id_type(end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            ids, offsets = tokenizer.open().encode(batch["text"], end_id)
            compact_ids = to_binary_array(ids.astype(id_type), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": compact_ids})

    def pack_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window)
        for batch in split_batches(batches, column="ids"):
            id_bytes, byte_offsets = flatten_bytes(batch["ids"])
            doc_tokens = np.diff(byte_offsets) // id_type.itemsize
            n_pieces = -(-doc_tokens // window)
            row_idx = parent_indices(lengths_to_offsets(n_pieces))
            start = window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
            length = np.minimum(doc_tokens[row_idx] - start, window)
            window_id, offset = np.array(
                [packer.place(size) for size in length.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_idx],
                    "sequence_id": batch["stream"][0].as_py() << 32 | window_id,
                    "offset": offset,
                    "ids": to_binary_array(
                        id_bytes.view(id_type).astype("<u4"), lengths_to_offsets(length)
                    ),
                }
            )

    documents = select_texts(docs)
    n_streams = count_partitions(documents.count(), docs_per_stream)
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id")
    return (
        documents.mapInArrow(encode, "doc_id bigint, ids binary")
        .withColumn("stream", F.pmod(shuffle_key, n_streams).cast("int"))
        .repartitionById(n_streams, "stream")
        .sortWithinPartitions(shuffle_key, "ids")
        .mapInArrow(pack_stream, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assemble pieces into one row per training sequence.

    ``ids`` is padded to the window length, and ``n_tokens`` counts the non-padding tokens.
    ``doc_ids`` and ``offsets`` mark where each piece starts, for cross-document attention masking.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.call_function(
        "rpad", ids, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
