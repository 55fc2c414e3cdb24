"""Tests for decontamination when benchmark items share phrases. All texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from loanfold.llm.decontamination import (
    MatchRules,
    find_benchmark_matches,
    find_common_windows,
)
from tests.llm.made_up import documents, words


def table(spark, word_lists, id_column="doc_id"):
    return documents(spark, list(enumerate(map(" ".join, word_lists))), id_column)


def disable_stock_phrase_filter(monkeypatch):
    monkeypatch.setattr(
        "loanfold.llm.decontamination._with_stock_phrases",
        lambda windows, rules: windows.withColumn("stock", F.lit(False)),
    )


def test_stock_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    rng = Random(1)
    phrase = words(rng, 12)
    items = [
        phrase + words(rng, 20, "pa qui ro zen du fel gor ix hu wy") for _ in range(100)
    ]
    clean = [phrase + words(rng, 20) for _ in range(200)]
    docs = table(spark, [items[7], *clean])
    benchmark = table(spark, items, "item_id")

    hits = find_common_windows(docs, benchmark, MatchRules()).collect()
    assert {hit.doc_id for hit in hits} == {0}
    assert sorted(hit.place for hit in hits if hit.item_id == 7) == list(range(25))

    disable_stock_phrase_filter(monkeypatch)
    assert find_common_windows(docs, benchmark, MatchRules()).count() > 1000 * len(hits)


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(window=4, min_share=0.5)])
def test_stock_phrase_filter_does_not_change_matches(spark, monkeypatch, rules):
    rng = Random(2)
    phrases = [words(rng, count) for count in (5, 8, 11, 12, 13, 14, 20)]

    def generate_text():
        parts = [*phrases, words(rng, 3), [str(rng.randrange(9))]]
        return sum(rng.choices(parts, k=rng.randint(1, 3)), [])

    items = [generate_text() for _ in range(40)]
    docs = table(spark, [*items[:10], *phrases, *(generate_text() for _ in range(60))])
    benchmark = table(spark, items, "item_id")

    matches = sorted(find_benchmark_matches(docs, benchmark, rules).collect())
    disable_stock_phrase_filter(monkeypatch)
    assert matches and matches == sorted(
        find_benchmark_matches(docs, benchmark, rules).collect()
    )
