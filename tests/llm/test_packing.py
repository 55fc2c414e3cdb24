"""Tests for sum-of-squares sequence packing."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np

from loanfold.llm.jobs import packed_pieces
from loanfold.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ROWS_WITH_IDS,
    documents,
    generate_documents,
)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(loads):
        return sum(
            count**2 for level, count in Counter(loads).items() if 0 < level < 12
        )

    def simulate_placement(window, length):
        return [
            load + length * (index == window) for index, load in enumerate([*loads, 0])
        ]

    rng, packer, loads = Random(2), SumOfSquaresPacker(12), []
    for length in rng.choices(range(1, 13), k=300):
        candidates = (
            simulate_placement(window, length) for window in range(len(loads) + 1)
        )
        best = min(
            sum_of_squares(candidate)
            for candidate in candidates
            if max(candidate) <= 12
        )
        window, offset = packer.place(length)
        loads = [load for load in simulate_placement(window, length) if load]
        assert offset + length == loads[window] <= 12 and sum_of_squares(loads) == best


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, library_ids
):
    extra_rows = [(doc_id + 1000, text) for doc_id, text in generate_documents(80)]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    pieces = pack_documents(
        docs, tokenizer_file, end_id=70_000, window=256, docs_per_stream=30
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 9, 256).collect()
    }

    actual = []
    for piece in pieces.collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (256 - sequence.n_tokens)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        actual.append((piece.doc_id, piece.start, ids[piece.offset :][: piece.length]))
    encoded = [
        (doc_id, [*library_ids(text), 70_000])
        for doc_id, text in ROWS_WITH_IDS + extra_rows
    ]
    assert sorted(actual) == sorted(
        (doc_id, start, ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    )


def test_packing_is_independent_of_partitioning(spark, tokenizer_file):
    docs = documents(spark, generate_documents(200))
    inputs = docs.coalesce(1), docs.repartition(5)
    assert_same_rows(
        *(pack_documents(df, tokenizer_file, 1, docs_per_stream=70) for df in inputs)
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 1).isEmpty()


def test_job_packs_sample_with_little_padding(spark, sample, sample_sql, library_ids):
    rows = sample_sql("SELECT doc_id, text FROM documents").to_pylist()
    ids = {
        row["doc_id"]: np.array([*library_ids(row["text"]), 1], "<u4") for row in rows
    }
    seq_lengths = defaultdict(int)
    for piece in packed_pieces(spark, sample).orderBy("offset").collect():
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids.values()))
        > 0.95 * 2048 * len(seq_lengths)
    )
    assert max(seq_lengths.values()) == 2048
