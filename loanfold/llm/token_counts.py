"""Compute exact token counts without materializing token ids.

Subword pieces are counted once per distinct pre-token in the corpus. A document's token count is
then the sum of frequency times piece count over its pre-tokens. Word frequencies are heavily
skewed, so the join is split in two: a bounded number of the most frequent pre-tokens are broadcast
for a map-side join, and only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.llm.arrays import MEGABYTE, parent_indices, split_batches
from loanfold.llm.corpus import select_texts
from loanfold.llm.tokenizer import SHORT_PRE_TOKEN_BYTES, BroadcastTokenizer
from loanfold.session import materialize

SLICE_BYTES = 8 * MEGABYTE
MAX_BROADCAST_PRE_TOKENS = 1_000_000

TERM_SCHEMA = "doc_id bigint, n_bytes bigint, pre_token binary, amount bigint"


def piece_counts(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with ``occurrences`` and ``n_pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            distinct, indices, _ = tokenizer.open().pre_tokens(batch["text"])
            yield pa.record_batch(
                {"pre_token": distinct, "occurrences": np.bincount(indices)}
            )

    @F.arrow_udf("bigint")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.open().count_pieces(pre_tokens))

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_pre_tokens, "pre_token binary, occurrences bigint")
    )
    vocabulary = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return vocabulary.withColumn("n_pieces", count_pieces("pre_token"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_broadcast: int = MAX_BROADCAST_PRE_TOKENS
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` per document, matching tokenization of the full text.

    No special tokens are added; one that appears literally in a text counts as one token. Null and
    empty texts count as zero. Rows with a null id are dropped, and rows that share an id, including
    exact duplicates, are summed as one document. Empty input produces an empty result.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    vocabulary = materialize(piece_counts(docs, tokenizer), "piece-counts")
    frequent = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_pre_tokens(vocabulary, max_broadcast)
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-document piece totals for frequent pre-tokens and frequencies for rare ones."""
        for batch in split_batches(batches, SLICE_BYTES):
            distinct, indices, offsets = tokenizer.open().pre_tokens(batch["text"])
            pairs, frequency = np.unique(
                parent_indices(offsets) << 32 | indices, return_counts=True
            )
            row_indices = pairs >> 32
            term_indices = pairs.astype(np.int32)
            lookup_indices = pc.index_in(distinct, frequent.value["pre_token"])
            n_pieces = (
                frequent.value["n_pieces"]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()
                .take(term_indices)
            )
            subtotals = np.bincount(
                row_indices, frequency * n_pieces, len(batch)
            ).astype(np.int64)
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield _build_term_batch(
                batch["doc_id"], n_bytes, pa.nulls(len(batch), pa.binary()), subtotals
            )
            is_rare = n_pieces == 0
            doc_ids = batch["doc_id"].take(row_indices[is_rare])
            yield _build_term_batch(
                doc_ids,
                n_pieces[is_rare],
                distinct.take(term_indices[is_rare]),
                frequency[is_rare],
            )

    # Subtotal rows have a null pre_token and need no match. Key them by doc_id to avoid join skew.
    join_key = F.coalesce("pre_token", F.col("doc_id").cast("string").cast("binary"))
    piece_lookup = vocabulary.selectExpr("pre_token AS counted", "n_pieces")
    term_counts = select_texts(docs).mapInArrow(count_terms, TERM_SCHEMA)
    joined = term_counts.join(piece_lookup, join_key == F.col("counted"), "left")
    return joined.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.expr("amount * if(pre_token IS NULL, 1, n_pieces)")).alias("n_tokens"),
    )


def _build_term_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["doc_id", "n_bytes", "pre_token", "amount"]
    )


def _collect_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` frequent short pre-tokens, using a histogram of up to 256 bands."""
    short_pre_tokens = vocabulary.where(F.length("pre_token") <= SHORT_PRE_TOKEN_BYTES)
    banded = short_pre_tokens.withColumn("band", F.floor(4 * F.log2("occurrences")))
    histogram = sorted(banded.groupBy("band").count().collect(), reverse=True)
    within_limit = np.cumsum([count for _, count in histogram]) <= limit
    selected_bands = [band for (band, _), fits in zip(histogram, within_limit) if fits]
    return (
        banded.where(F.col("band").isin(selected_bands))
        .select("pre_token", "n_pieces")
        .toArrow()
    )
