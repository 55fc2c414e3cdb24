"""Checksums for verifying that conversation formatting neither drops nor adds content."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.llm.chat import (
    TURNS_PER_SEGMENT,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from loanfold.llm.corpus import bind_once

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
COLUMNS = [field.split()[0] for field in DIGEST_SCHEMA.split(",")]
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_SOURCES = {"turns_sha256": "transcript", "loss_sha256": "loss"}


def compute_conversation_digests(
    turns: DataFrame, segment_turns: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Format conversations, parse them back, and return one row of checksums per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the text covered by the loss mask. Single-segment conversations are
    hashed without an extra shuffle. SHA-256 must be computed sequentially, so the segments of a
    longer conversation are streamed through a single task, which holds one batch at a time.
    """

    def build_transcript(parsed_turns: Column) -> Column:
        lines = F.transform(
            parsed_turns, lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
        )
        return F.struct(
            F.size(parsed_turns).alias("n_turns"),
            F.array_join(lines, "").alias("transcript"),
        )

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                if segment["segment"] == 0:
                    counts = dict.fromkeys(COUNT_COLUMNS, 0)
                    digests = {name: hashlib.sha256() for name in DIGEST_SOURCES}
                counts = {name: count + segment[name] for name, count in counts.items()}
                for name, digest in digests.items():
                    digest.update(segment[DIGEST_SOURCES[name]].encode())
                if segment["is_last"]:
                    checksums = {
                        name: digest.hexdigest() for name, digest in digests.items()
                    }
                    yield pa.RecordBatch.from_pylist(
                        [segment | counts | checksums]
                    ).select(COLUMNS)

    text = F.col("text")
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"))
    segments = format_conversations(turns, segment_turns=segment_turns).select(
        F.col("conv_id").cast("long"),
        "segment",
        "is_last",
        F.inline(
            F.array(
                bind_once(parse_turns(text, F.col("role_before")), build_transcript)
            )
        ),
        loss_text.alias("loss"),
        F.length("loss").alias("loss_chars"),
        F.length(text).alias("formatted_chars"),
    )
    is_single_segment = F.expr("segment = 0 AND is_last")
    short_df = segments.where(is_single_segment).withColumns(
        {name: F.sha2(source, 256) for name, source in DIGEST_SOURCES.items()}
    )
    long_df = segments.where(~is_single_segment).repartition("conv_id")
    long_df = long_df.sortWithinPartitions("conv_id", "segment").mapInArrow(
        hash_segments, DIGEST_SCHEMA
    )
    return short_df.select(COLUMNS).union(long_df)
