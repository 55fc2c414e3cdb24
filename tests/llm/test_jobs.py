"""Tests for the corpus jobs on input with nulls, a duplicate row and extra columns."""

import pytest

from loanfold.llm import jobs
from tests.llm.made_up import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents

ROWS = [row for row in EDGE_CASE_ROWS if row[1] != VERY_LONG_TEXT]
EVERY_ROW = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
EVERY_ID = sorted(set(EVERY_ROW))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, ROWS).selectExpr("*", "'en' AS lang")
    docs.write.parquet(f"{path}/documents.parquet")
    documents(spark, ROWS, "item_id").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.benchmark_contamination, EVERY_ROW),
        (jobs.exact_duplicates, EVERY_ROW),
        (jobs.document_token_counts, EVERY_ID),
        (jobs.shuffled_shards, EVERY_ROW),
        (jobs.packed_pieces, EVERY_ROW),
        (jobs.stored_token_ids, EVERY_ID),
        (jobs.near_duplicate_classes, EVERY_ROW),
        (jobs.texts_without_repeated_lines, EVERY_ROW),
        (jobs.document_languages, EVERY_ROW),
    ],
)
def test_documents_with_ids_are_not_dropped_or_duplicated(spark, folder, job, expected):
    rows = job(spark, folder).collect()
    assert sorted(row.doc_id for row in rows if row.doc_id is not None) == expected
