"""Tests for exact deduplication, including with a weak hash that forces collisions."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanfold.llm.exact_dedup import drop_exact_duplicates, duplicate_groups, md5_bytes
from loanfold.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, VERY_LONG_TEXT, ROWS_WITH_IDS, documents

EXTRA_ROWS = [
    (10 + n, text)
    for n, text in enumerate(["ab", "ba", "ab", "Ab", "ab ", *["hot"] * 30])
]
EXTRA_ROWS += [(90, VERY_LONG_TEXT), (91, VERY_LONG_TEXT[:-1] + "!")]

PARAMETRIZE_HASHES = pytest.mark.parametrize("content_hash", [md5_bytes, F.length])


def get_ids_with_text(text):
    return [
        doc_id for doc_id, doc_text in ROWS_WITH_IDS + EXTRA_ROWS if doc_text == text
    ]


@PARAMETRIZE_HASHES
@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_byte_identical_texts(spark, content_hash, keep, pick):
    groups_df = duplicate_groups(
        documents(spark, EDGE_CASE_ROWS + EXTRA_ROWS), keep, content_hash
    )
    assert sorted(groups_df.collect()) == sorted(
        (doc_id, pick(get_ids_with_text(text)), len(get_ids_with_text(text)))
        for doc_id, text in ROWS_WITH_IDS + EXTRA_ROWS
    )


@PARAMETRIZE_HASHES
@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_keeps_one_full_row_per_distinct_text(
    spark, monkeypatch, content_hash, broadcast_limit
):
    monkeypatch.setattr("loanfold.llm.corpus.MAX_BROADCAST_IDS", broadcast_limit)
    docs_df = documents(spark, EDGE_CASE_ROWS + EXTRA_ROWS)
    canonical_ids = {
        min(get_ids_with_text(text)) for _, text in ROWS_WITH_IDS + EXTRA_ROWS
    }
    deduplicated_df = drop_exact_duplicates(docs_df, content_hash=content_hash)
    assert_same_rows(
        deduplicated_df, docs_df.where(F.col("doc_id").isin(canonical_ids)).distinct()
    )


@PARAMETRIZE_HASHES
def test_computes_checksum_from_each_rows_text(spark, content_hash):
    rows = [(1, "ab"), (1, "ba"), (2, "ab"), (2, "ab"), (3, "other")]
    groups_df = duplicate_groups(
        documents(spark, rows), content_hash=content_hash, checksum=F.upper
    )
    actual = groups_df.select("doc_id", "checksum").collect()
    assert sorted(actual) == [(doc_id, text.upper()) for doc_id, text in rows]


def test_job_does_not_fan_out_on_duplicate_rows_or_ids(spark, tmp_path):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (4, "another text under a used id")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = pa.table(connection.sql(EXACT_DUPLICATES_SQL))
    assert len(expected) == len(ROWS_WITH_IDS) + 1
    assert_same_rows(exact_duplicates(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        duplicate_groups(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )


def test_job_matches_reference_sql(spark, sample, sample_sql):
    assert_same_rows(exact_duplicates(spark, sample), sample_sql(EXACT_DUPLICATES_SQL))
