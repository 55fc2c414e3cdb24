"""Tests for line-chunk deduplication against a sequential reference implementation."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from loanfold.llm.jobs import texts_without_repeated_lines
from loanfold.llm.line_dedup import remove_repeated_chunks
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ROWS_WITH_IDS,
    documents,
    words,
)


def iter_chunk_bounds(lines):
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) for prev, curr in pairwise([0, *hashes])
    ]
    signed = [(value + 2**63) % 2**64 for value in rolling_hashes]
    bounds = {
        n + 1
        for n in range(1, len(lines) - 2)
        if signed[n - 1] > signed[n] < signed[n + 1]
    }
    bounds |= {
        n + side
        for n, line in enumerate(lines)
        if is_paragraph(line)
        for side in (0, 1)
    }
    for start, end in pairwise(sorted({0, *bounds, len(lines)})):
        yield from pairwise([start, *range(start + 4, end - 1, 4), end])


def is_paragraph(line):
    return len(line.split()) > 50


def get_dedup_candidates(text):
    """Yield the line numbers and lines of each span eligible for removal, in order."""
    lines = text.split("\n")
    for start, end in iter_chunk_bounds(lines):
        spans = {span for n in range(start, end) for span in ((start, n + 1), (n, end))}
        for span in sorted(spans):
            body = tuple(lines[slice(*span)])
            if sum(bool(line.strip()) for line in body) > 1 or is_paragraph(body[0]):
                yield range(*span), body


def reference_line_dedup(rows, keep_first):
    candidates = {row: list(get_dedup_candidates(row[1])) for row in sorted(rows)}
    counts = Counter(body for spans in candidates.values() for _, body in spans)
    seen = set() if keep_first else {body for body in counts if counts[body] > 1}
    results = {}
    for (doc_id, text), spans in candidates.items():
        removed = set()
        for line_numbers, body in spans:
            if body in seen:
                removed.update(line_numbers)
            seen.add(body)
        cleaned = "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        )
        results[doc_id, text] = (
            doc_id,
            cleaned,
            text.count("\n") + 1,
            len(removed),
            sorted(removed),
        )
    return sorted(results[row] for row in rows)


def lines(rng, count):
    return [" ".join(words(rng, 4)) for _ in range(count)]


def make_overlapping_documents():
    rng = Random(8)
    passages = [lines(rng, count) for count in (1, 2, 5, 12, 30)] + [
        ["", " ", "", "x"],
        ["y"] * 9,
    ]
    passages += [[" ".join(words(rng, count))] for count in (50, 51)]
    texts = [
        sum(
            (rng.choice([*passages, lines(rng, 3)]) for _ in range(rng.randint(1, 4))),
            [],
        )
        for _ in range(90)
    ]
    return [
        *enumerate(map("\n".join, texts), start=100),
        (99, f"moved down\n{VERY_LONG_TEXT}"),
    ]


@pytest.mark.parametrize(
    ("keep_first", "chunk_hash"),
    [(True, F.xxhash64), (False, F.xxhash64), (False, lambda body: F.length(body) % 2)],
)
def test_removed_lines_match_sequential_reference(spark, keep_first, chunk_hash):
    docs = documents(spark, EDGE_CASE_ROWS + make_overlapping_documents())
    cleaned = remove_repeated_chunks(docs, keep_first, chunk_hash)
    assert sorted(cleaned.collect()) == reference_line_dedup(
        ROWS_WITH_IDS + make_overlapping_documents(), keep_first
    )


def test_removes_duplicate_passage_at_any_offset_and_keeps_other_lines(spark):
    rng = Random(9)
    passage = lines(rng, 60)
    contexts = {offset: (lines(rng, offset), lines(rng, 3)) for offset in range(12)}
    rows = [
        (offset, "\n".join(before + passage + after))
        for offset, (before, after) in contexts.items()
    ]
    first, *others = (
        remove_repeated_chunks(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed) == (rows[0][1], [])
    for row in others:
        assert row.n_removed_lines >= 57
        before, after = contexts[row.doc_id]
        assert [
            line for line in row.text.split("\n") if line not in passage
        ] == before + after


def test_detects_short_duplicate_passages_between_other_lines(spark):
    rng = Random(10)
    passages = [lines(rng, 7) for _ in range(100)]
    texts = [
        lines(rng, rng.randint(1, 6)) + passage + lines(rng, 3)
        for passage in passages * 2
    ]
    cleaned = remove_repeated_chunks(
        documents(spark, list(enumerate(map("\n".join, texts))))
    )
    removed = [row.n_removed_lines for row in cleaned.orderBy("doc_id").collect()]
    assert not any(removed[:100])
    assert all(removed[100:]) and sum(removed) > 500


def test_single_duplicate_line_is_removed_only_above_fifty_words(spark):
    line, paragraph = (" ".join(words(Random(count), count)) for count in (50, 51))
    rows = [(n, f"top {n}\n{line}\nmiddle {n}\n{paragraph}\nend {n}") for n in (1, 2)]
    cleaned = remove_repeated_chunks(documents(spark, rows))
    assert dict(cleaned.select("doc_id", "removed").collect()) == {1: [], 2: [3]}


def test_run_of_identical_lines_collapses_to_one(spark):
    (row,) = remove_repeated_chunks(
        documents(spark, [(1, "\n".join(["again"] * 1001))])
    ).collect()
    assert row.text == "again"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()


def test_job_deduplicates_sample_without_python_udfs(
    spark, sample, sample_sql, plan_of
):
    rows = list(
        zip(*sample_sql("SELECT doc_id, text FROM documents").to_pydict().values())
    )
    cleaned = texts_without_repeated_lines(spark, sample)
    plan = plan_of(cleaned)
    assert "Python" not in plan and "Arrow" not in plan
    assert sorted(cleaned.collect()) == reference_line_dedup(rows, keep_first=True)
