"""Tests for the global shuffle into shards."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loanfold.llm.jobs import shuffled_shards
from loanfold.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_documents


def draw(step):
    return F.pmod(F.xxhash64("id", step), step + 1)


def test_fisher_yates_matches_sequential_swaps(spark):
    size = (F.col("id") ** 2).cast("int")
    draws = F.transform(F.sequence(F.lit(0), size - 1), draw)
    for targets, positions in (
        spark.range(1, 40).select(draws, fisher_yates(size, draw)).collect()
    ):
        items = list(range(len(targets)))
        for step, target in enumerate(targets):
            items[step], items[target] = items[target], items[step]
        assert np.argsort(items).tolist() == positions


def test_fisher_yates_resolves_longest_swap_chain(spark):
    positions = fisher_yates(F.lit(1000), lambda step: F.greatest(step - 1, F.lit(0)))
    assert spark.range(1).select(positions).first()[0] == [999, *range(999)]


def test_permutations_are_uniformly_distributed(spark):
    permutations = (
        spark.range(24_000).groupBy(fisher_yates(F.lit(4), draw).alias("order")).count()
    )
    counts = [row["count"] for row in permutations.collect()]
    assert len(counts) == 24 and 870 < min(counts) and max(counts) < 1130


def test_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, generate_documents(500, longest=5))

    def get_order(df, seed):
        shuffled = shuffle_into_shards(df, 7, seed, bucket_bytes=3000).orderBy(
            "shard", "slot"
        )
        return [row.doc_id for row in shuffled.collect()]

    baseline = get_order(docs, seed=1)
    assert baseline == get_order(docs.repartition(9), seed=1) != get_order(docs, seed=2)
    assert abs(np.corrcoef(baseline, range(500))[0, 1]) < 0.15


def test_writes_balanced_shards_in_slot_order(spark, tmp_path):
    docs = documents(spark, generate_documents(500, longest=5))
    write_shards(docs, str(tmp_path / "shards"), 7, bucket_bytes=1500)
    slots = [
        sum(
            (
                pq.read_table(file)["slot"].to_pylist()
                for file in sorted(shard.glob("part-*"))
            ),
            [],
        )
        for shard in tmp_path.glob("shards/shard=*")
    ]
    assert sorted(slots) == [list(range(71))] * 4 + [list(range(72))] * 3
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path / "shards"), 7)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_all_rows_round_trip_unchanged(spark, tmp_path, rows):
    docs = documents(spark, rows)
    stored = write_shards(docs, str(tmp_path / "shards"), 40)
    assert_same_rows(stored.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert stored.where("slot = 0").select("shard").distinct().count() == len(rows)


def test_texts_are_shuffled_once_without_python_udfs(spark, sample, plan_of):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    plan = plan_of(shuffle_into_shards(docs, 4, bucket_bytes=100_000))
    assert plan.partition("FileScan")[0].count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_job_lists_sample_documents_from_shards(spark, sample, sample_sql):
    actual = shuffled_shards(spark, sample).collect()
    assert Counter(row.shard for row in actual) == dict.fromkeys(range(40), 25)
    texts = sample_sql("SELECT doc_id, encode(text) AS raw FROM documents").to_pylist()
    expected = [
        (row["doc_id"], len(row["raw"]) + 16, zlib.crc32(row["raw"])) for row in texts
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
