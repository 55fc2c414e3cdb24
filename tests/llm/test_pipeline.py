"""Tests for each pipeline stage on a synthetic corpus with bad rows injected for each filter."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from loanfold.session import materialize
from tests.llm.made_up import EDGE_CASE_ROWS, documents, words

QUESTION = " ".join(words(Random(-1), 20))
CLEAN_ROWS = [
    (doc_id, " ".join(words(Random(doc_id), 80))) for doc_id in range(100, 160)
]
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (1, None),
        (2, "12 34"),
        (3, " ".join(words(Random(0), 80, "αβ γε δο"))),
    ],
    "exact_dedup": [(200, CLEAN_ROWS[0][1])],
    "near_dedup": [(201, f"{CLEAN_ROWS[1][1]} kalo")],
    "decontamination": [(202, " ".join([*words(Random(202), 80), QUESTION.upper()]))],
    "packing": [],
}


def write_benchmark(folder):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return str(folder)


def make_labelled_documents(spark, rows):
    return documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") >= 100, "aa")
    )


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_only_its_bad_rows(spark, tmp_path):
    docs = make_labelled_documents(
        spark, sum(BAD_ROWS_BY_STAGE.values(), CLEAN_ROWS + CLEAN_ROWS[:2])
    )
    assert [name for name, _ in STAGES] == list(BAD_ROWS_BY_STAGE)
    for name, stage in STAGES:
        output = materialize(stage(spark, docs, write_benchmark(tmp_path)), name)
        assert ids(docs) - ids(output) == {
            doc_id for doc_id, _ in BAD_ROWS_BY_STAGE[name]
        }
        assert output.dtypes == docs.dtypes or name == "packing"
        docs = output
    assert docs.count() == len(CLEAN_ROWS)


@pytest.mark.parametrize(
    ("rows", "packed"), [([], set()), (EDGE_CASE_ROWS, {4, 6, -7, 2**62})]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, packed):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert ids(run(spark, write_benchmark(tmp_path))) == packed


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [4, 5, 6, 6, None, -7]),
        ("exact_dedup", [1, 3, 4, 6, -7]),
        ("near_dedup", [1, 2, 3, 4, 6, 6, -7]),
        ("decontamination", [1, 2, 3, 4, 5, 6, 6, -7]),
        ("packing", [1, 2, 3, 4, 5, 6, 6, -7]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    docs = documents(spark, EDGE_CASE_ROWS[:-1]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    rows = dict(STAGES)[name](spark, docs, write_benchmark(tmp_path)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)
