"""Tests for the Jaccard join and connected components against a brute-force reference."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from loanfold.llm import jaccard_join
from loanfold.llm.components import find_connected_components
from loanfold.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from loanfold.llm.jobs import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ROWS_WITH_IDS,
    documents,
    words,
)


def brute_force_clusters(rows, width, threshold):
    def get_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(tokens) - width, 0) + 1)
        return {tuple(tokens[start : start + width]) for start in starts} - {()}

    ids = [doc_id for doc_id, _ in rows]
    sets = [get_shingles(text) for _, text in rows]
    roots, degrees = {doc_id: doc_id for doc_id in ids}, [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if (
            overlap
            and Fraction(overlap, len(sets[i]) + len(sets[j]) - overlap) >= threshold
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((roots[ids[i]], roots[ids[j]]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(zip(ids, map(len, sets), map(roots.get, ids), degrees))


def make_similar_documents():
    """Generate near duplicates, a chain of edits, prefixes of one text, and shared boilerplate."""
    rng = Random(5)

    def mutate(text, n_edits):
        changes = {rng.randrange(len(text)): rng.choice("xyz") for _ in range(n_edits)}
        return [changes.get(position, word) for position, word in enumerate(text)]

    base, boilerplate, prefix_source = (words(rng, count) for count in (90, 60, 26))
    chain = [words(rng, 70)]
    for _ in range(40):
        chain.append(mutate(chain[-1], 1))
    texts = chain + [mutate(base, rng.randint(0, 4)) for _ in range(120)]
    texts += [boilerplate + words(rng, rng.randint(0, 25)) for _ in range(60)]
    texts += [prefix_source[:length] for length in (1, 2, 2, 3, 4, 5, 20, 23, 24)]
    texts += [
        ["É", "A\tb"],
        ["É", "a", "B"],
        ["é", "a", "b"],
        ["É", "a\xa0b"],
        [VERY_LONG_TEXT, "end"],
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(4, 0.85, group_docs=24, block_bytes=200_000),
        JoinSettings(1, 0.5, group_docs=24),
        JoinSettings(2, 1.0),
    ],
    ids=str,
)
def test_clusters_and_link_counts_match_brute_force(spark, settings):
    clusters = cluster_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + make_similar_documents()), settings
    )
    threshold = Fraction(str(settings.threshold))
    assert sorted(clusters.collect()) == brute_force_clusters(
        ROWS_WITH_IDS + make_similar_documents(), settings.width, threshold
    )


def crowd(base_words, first_id, count):
    return [
        (n, " ".join([*base_words, f"own{n}"]))
        for n in range(first_id, first_id + count)
    ]


def test_clusters_without_link_counts_match_brute_force(spark):
    """A single bridging document merges the first two of three overlapping clusters."""
    text = words(Random(6), 140)
    clusters = [crowd(text[n : n + 100], 20_000 + 100 * n, 40) for n in (0, 16, 32)]
    rows = sum(clusters, make_similar_documents()) + crowd(text[8:108], 30_000, 1)
    docs = documents(spark, EDGE_CASE_ROWS + rows)
    actual = sorted(
        cluster_near_duplicates(docs, JoinSettings(group_docs=16), False).collect()
    )
    assert actual == [
        row[:3] for row in brute_force_clusters(ROWS_WITH_IDS + rows, 5, Fraction(4, 5))
    ]
    assert {row.component_id for row in actual if 20_000 <= row.doc_id <= 30_000} == {
        20_000,
        23_200,
    }


def test_large_cluster_is_deduplicated_without_pairing_all_groups(spark, monkeypatch):
    sizes, original_links = [], jaccard_join._links

    def links_spy(matrix, pairs, threshold):
        sizes.append((matrix.count(), pairs.count()))
        return original_links(matrix, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    docs = documents(spark, crowd(words(Random(7), 40), 1, 1000))
    deduplicated = drop_near_duplicates(docs, JoinSettings(group_docs=24))
    assert [row.doc_id for row in deduplicated.collect()] == [1]
    assert sizes and all(n_groups > max(n_pairs, 50) for n_groups, n_pairs in sizes)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(Random(1), 60))
    docs = documents(
        spark, [(3, text), (1, f"{text} more"), (2, "other"), (4, None), (5, "")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(deduplicated, docs.where("doc_id != 3"))


def test_empty_or_blank_input_has_no_links(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert cluster_near_duplicates(documents(spark, [(1, " ")])).collect() == [
        (1, 0, 1, 0)
    ]


def test_connected_components_handles_long_chains_and_stars(spark):
    shuffled = Random(3).sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(5000, n) for n in range(4000, 4100)] + [(7000, 7000)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(n, 0) for n in range(1, 201)] + [(n, 1000) for n in range(1001, 1200)]
    assert sorted(roots.collect()) == expected + [
        (n, 4000) for n in [*range(4001, 4100), 5000]
    ]


def test_job_matches_reference_sql(spark, sample, sample_sql):
    expected = sample_sql(NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(near_duplicate_classes(spark, sample), expected)
