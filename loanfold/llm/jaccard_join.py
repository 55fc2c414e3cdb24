"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents with identical shingle sets are collapsed to one representative.
2. Candidate documents are partitioned by MinHash into groups of similar documents. Oversized groups
   are split to fit in a task.
3. The matrix stores the union of each group's shingles.
4. Prefix filtering on a document's rarest shingles selects candidate groups. Its overlap with a
   group's union is an upper bound on its overlap with any member, so members are compared only if
   that bound meets the threshold.
5. Comparisons emit per-document link counts and a spanning forest instead of all matching pairs.

Every filter uses an exact bound, so there are no false negatives. When only the clusters are
needed, comparisons between groups already known to be in the same cluster are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.llm.arrays import MEGABYTE, lengths_to_offsets, parent_indices
from loanfold.llm.components import find_local_roots, find_connected_components
from loanfold.llm.corpus import count_partitions, split_by_ids, select_texts
from loanfold.llm.shingles import ceil_fraction, ranked_sets, compute_set_digests
from loanfold.llm.workers import ship_library
from loanfold.operators.joins import skew_aware_join
from loanfold.session import materialize

ROW_OVERHEAD = 32
ROWS_PER_BATCH = 64
SHINGLES_PER_BATCH = 8192

MATRIX_SCHEMA = (
    "group bigint, shingles binary, holds binary, doc_ids array<bigint>, sizes array<bigint>, "
    "copies array<bigint>, seeks array<bigint>, offers array<bigint>"
)
LINK_SCHEMA = "doc_id bigint, root bigint, n_links bigint"
GROUP_PAYLOAD_COLUMNS = ["shingles", "holds", "doc_ids", "sizes", "copies"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    ``width`` is the number of words per shingle. The other two settings affect performance only.
    ``group_docs`` is the approximate maximum group size; groups of long documents are smaller.
    Shingles are counted in blocks of ``block_bytes`` of text. A task needs about 40 times that much
    memory, and larger blocks reduce shuffle volume on very large corpora.
    """

    width: int = 5
    threshold: float = 0.8
    group_docs: int = 256
    block_bytes: int = 4 * MEGABYTE

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``n_links`` to other documents.

    ``component_id`` is the smallest id in the connected component. Texts are compared in full. Null
    texts and texts without words have an empty shingle set and never match. Rows with a null id are
    dropped, and duplicate rows count as separate copies. Different texts that share an id each get
    a row, but their links may be combined. Empty input produces empty output.

    If ``count_links`` is false, ``n_links`` is omitted. The components are unchanged, but the cost
    of a large near-duplicate cluster scales with its size rather than its number of links.
    """
    ship_library(docs.sparkSession)
    texts = select_texts(docs)
    set_digests = materialize(
        compute_set_digests(texts, settings.width), "shingle-digests"
    )
    distinct_sets = set_digests.where("size > 0").groupBy("digest", "size")
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    (n_bytes,) = set_digests.agg(F.sum(F.col("n_bytes") + ROW_OVERHEAD)).first()
    n_blocks = count_partitions(n_bytes, settings.block_bytes)
    ranked = ranked_sets(texts, distinct_sets, settings.width, settings.ratio, n_blocks)
    find_links = _find_all_links if count_links else _find_spanning_links
    links = find_links(materialize(ranked, "ranked-sets"), settings)
    roots = find_connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))

    set_clusters = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .selectExpr(
            "digest",
            "nvl(root, doc_id) AS root",
            "nvl(n_links, 0) + copies - 1 AS links",
        )
    )
    clusters = set_digests.join(set_clusters, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(root, doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`cluster_near_duplicates` cluster.

    All columns are preserved. Texts without words are all kept, identical rows are kept or dropped
    together, and rows with a null id are dropped.
    """
    clusters = cluster_near_duplicates(docs, settings, count_links=False)
    _, representatives = split_by_ids(
        docs, clusters.where("doc_id != component_id").select("doc_id")
    )
    return representatives


def build_token_group_matrix(
    ranked: DataFrame, settings: JoinSettings, split_only: bool = False
) -> DataFrame:
    """Build one row per group with its union of ``shingles`` and a membership bitmap (``holds``).

    ``seeks`` and ``offers`` contain the members' probe and index prefixes. If two documents match,
    the larger one's probe prefix shares a shingle with the smaller one's index prefix. A prefix
    consists of a member's rarest shingles: one more than a match of that size can be missing.
    ``split_only`` restricts the output to groups that were large enough to be split.
    """
    probe_ratio = settings.ratio
    index_ratio = 2 * settings.ratio / (1 + settings.ratio)

    def build_group_row(group: int, members: list[dict]) -> dict:
        shingle_sets = [np.frombuffer(member["shared"], np.int64) for member in members]
        sizes, n_shared = np.array(
            [[m["size"], len(shingles)] for m, shingles in zip(members, shingle_sets)]
        ).T
        union, col_idx = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        membership = np.zeros((len(members), len(union)), bool)
        membership[parent_indices(lengths_to_offsets(n_shared)), col_idx] = True

        def get_prefix_shingles(overlap_ratio: Fraction) -> np.ndarray:
            lengths = np.maximum(n_shared - ceil_fraction(overlap_ratio, sizes) + 1, 0)
            return np.unique(
                np.concatenate(
                    [shingles[:n] for shingles, n in zip(shingle_sets, lengths)]
                )
            )

        return {
            "group": group,
            "shingles": union.tobytes(),
            "holds": np.packbits(membership).tobytes(),
            "doc_ids": [member["doc_id"] for member in members],
            "sizes": sizes,
            "copies": [member["copies"] for member in members],
            "seeks": get_prefix_shingles(probe_ratio),
            "offers": get_prefix_shingles(index_ratio),
        }

    def build_matrix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_row_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [build_group_row(**group) for group in groups]
            )

    load_factor = (
        F.sum(F.greatest("size", F.lit(settings.group_docs))) / settings.group_docs**2
    )
    oversized = (
        ranked.groupBy("kin")
        .agg(F.ceil(load_factor).alias("splits"))
        .where("splits > 1")
    )
    with_splits = skew_aware_join(
        ranked, oversized, ["kin"], "inner" if split_only else "left"
    )
    salted_key = F.expr(
        "xxhash64(kin, pmod(xxhash64(doc_id), nvl(splits, 1))) AS group"
    )
    members = F.collect_list(F.struct("doc_id", "size", "copies", "shared")).alias(
        "members"
    )
    return (
        with_splits.groupBy(salted_key)
        .agg(members)
        .mapInArrow(build_matrix_batches, MATRIX_SCHEMA)
    )


def _find_all_links(ranked: DataFrame, settings: JoinSettings) -> DataFrame:
    matrix = materialize(build_token_group_matrix(ranked, settings), "token-groups")
    pairs = _find_candidate_group_pairs(
        _build_postings(matrix, "seeks"),
        _build_postings(matrix, "offers"),
        settings.ratio,
    )
    return _links(matrix, pairs, settings.ratio)


def _find_spanning_links(ranked: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find enough links to recover the components, using star edges within known large clusters.

    Each large cluster (``crowd``) gets its own groups, whose index postings are keyed by shingle
    and cluster id. Only groups outside the cluster probe those keys, so no candidate pairs are
    generated within the cluster.
    """
    large_clusters = _find_large_clusters(ranked, settings)
    rekeyed = ranked.join(large_clusters, "doc_id", "left").withColumn(
        "kin", F.xxhash64("kin", "crowd")
    )
    matrix = materialize(build_token_group_matrix(rekeyed, settings), "token-groups")
    labelled = matrix.join(large_clusters, F.expr("doc_ids[0] = doc_id"), "left")
    seeks, offers = (
        _build_postings(labelled, column, "crowd") for column in ("seeks", "offers")
    )

    scoped_key = F.expr("if(crowd IS NULL, shingle, xxhash64(shingle, crowd))")
    cluster_shingles = (
        offers.selectExpr("shingle", "crowd AS offering").dropna().distinct()
    )
    external_probes = (
        seeks.join(materialize(cluster_shingles, "crowd-shingles"), "shingle")
        .where("crowd IS DISTINCT FROM offering")
        .withColumn("crowd", F.col("offering"))
        .withColumn("shingle", scoped_key)
    )
    seeks = seeks.unionByName(external_probes.drop("offering"))
    pairs = _find_candidate_group_pairs(
        seeks, offers.withColumn("shingle", scoped_key), settings.ratio
    )
    star_edges = large_clusters.toDF("doc_id", "root")
    return _links(matrix, pairs, settings.ratio).unionByName(
        star_edges, allowMissingColumns=True
    )


def _find_large_clusters(ranked: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``doc_id`` and cluster id (``crowd``) for confirmed clusters larger than one group.

    Each part of a split group is compared only with its largest candidate group. Documents missed
    by this pass are still covered by the regular search.
    """
    matrix = materialize(
        build_token_group_matrix(ranked, settings, split_only=True), "split-groups"
    )
    offers = _build_postings(
        matrix, "offers", "struct(size(doc_ids), group) AS partner"
    )
    largest_groups = offers.groupBy("shingle").agg(F.max("partner").alias("partner"))
    pairs = (
        skew_aware_join(_build_postings(matrix, "seeks"), largest_groups, ["shingle"])
        .groupBy(F.col("group").alias("one_id"))
        .agg(F.max("partner")["group"].alias("other_id"))
        .where("one_id != other_id")
    )
    roots = find_connected_components(
        _links(matrix, pairs, settings.ratio).select("doc_id", "root")
    )
    large_clusters = (
        roots.groupBy("root").count().where(F.col("count") >= settings.group_docs)
    )
    non_root_members = skew_aware_join(
        roots, large_clusters, ["root"], "left_semi"
    ).select("node", "root")
    members = non_root_members.union(large_clusters.select("root", "root"))
    return materialize(members.toDF("doc_id", "crowd"), "crowds")


@dataclass(frozen=True)
class _GroupMembers:
    """Documents in one group, each with a row in the shingle membership matrix ``holds``."""

    holds: np.ndarray
    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray

    @classmethod
    def qualifying(cls, group: dict, other: dict, threshold: Fraction) -> _GroupMembers:
        """Select the members whose overlap with the other group's union can meet the threshold.

        ``holds`` is restricted to the shingles present in both groups.
        """
        shingles, other_shingles = (
            np.frombuffer(side["shingles"], np.int64) for side in (group, other)
        )
        doc_ids, sizes, copies = (
            np.array(group[name]) for name in ("doc_ids", "sizes", "copies")
        )
        bits = np.unpackbits(
            np.frombuffer(group["holds"], np.uint8), count=len(sizes) * len(shingles)
        )
        in_both = (
            other_shingles.take(np.searchsorted(other_shingles, shingles), mode="clip")
            == shingles
        )
        membership = bits.reshape(len(sizes), -1).compress(in_both, axis=1)
        is_candidate = membership.sum(axis=1) >= ceil_fraction(threshold, sizes)
        return cls(
            membership[is_candidate],
            doc_ids[is_candidate],
            sizes[is_candidate],
            copies[is_candidate],
        )

    def linked_with(self, other: _GroupMembers, threshold: Fraction) -> np.ndarray:
        overlap = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for offset in range(0, self.holds.shape[1], SHINGLES_PER_BATCH):
            left, right = (
                side.holds[:, offset : offset + SHINGLES_PER_BATCH].astype(np.float32)
                for side in (self, other)
            )
            overlap += (left @ right.T).astype(np.int64)
        union = self.sizes[:, None] + other.sizes - overlap
        return overlap * threshold.denominator >= union * threshold.numerator


def _compare_groups(group: dict, other: dict | None, threshold: Fraction) -> np.ndarray:
    """Return (id, root, link count) rows between two groups, or within one if ``other`` is None."""
    left = _GroupMembers.qualifying(group, other or group, threshold)
    if not len(left.doc_ids):
        return np.empty((0, 3), np.int64)
    right = _GroupMembers.qualifying(other, group, threshold) if other else left
    adjacency = left.linked_with(right, threshold)
    if other is None:
        adjacency = np.triu(adjacency, 1)
    doc_ids, node_idx = np.unique(
        np.append(left.doc_ids, right.doc_ids), return_inverse=True
    )
    n_links = np.bincount(
        node_idx, np.append(adjacency @ right.copies, left.copies @ adjacency)
    )
    roots = doc_ids[_find_roots(adjacency, *np.split(node_idx, [len(adjacency)]))]
    return np.column_stack([doc_ids, roots, n_links.astype(np.int64)])[n_links > 0]


def _find_roots(
    adjacency: np.ndarray, row_nodes: np.ndarray, col_nodes: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each row or column node of an adjacency matrix.

    Each iteration merges every row and column with one neighbour from a different component. A
    fully connected cluster converges in one or two iterations without enumerating its pairs.
    """
    roots = np.arange(max(row_nodes.max(), col_nodes.max(initial=0)) + 1)
    while (unmerged := adjacency & (roots[row_nodes, None] != roots[col_nodes])).any():
        row_idx = np.flatnonzero(unmerged.any(axis=1))
        col_idx = np.flatnonzero(unmerged.any(axis=0))
        src = row_nodes[np.append(row_idx, unmerged.argmax(axis=0)[col_idx])]
        dst = col_nodes[np.append(unmerged.argmax(axis=1)[row_idx], col_idx)]
        roots = find_local_roots(len(roots), roots[src], roots[dst])[roots]
    return roots


def _build_postings(matrix: DataFrame, column: str, *extra_exprs: str) -> DataFrame:
    size_range = "array_min(sizes) AS smallest", "array_max(sizes) AS largest"
    return matrix.selectExpr(
        "group", *size_range, *extra_exprs, f"explode({column}) AS shingle"
    )


def _find_candidate_group_pairs(
    seeks: DataFrame, offers: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find group pairs whose probe and index prefixes overlap and that pass the size filter."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        seeks.alias("seeks")
        .join(offers.alias("offers"), "shingle")
        .where("seeks.group != offers.group AND offers.smallest <= seeks.largest")
        .where(f"offers.largest * {denominator} >= seeks.smallest * {numerator}")
        .selectExpr(
            "least(seeks.group, offers.group) AS one_id",
            "greatest(seeks.group, offers.group) AS other_id",
        )
        .distinct()
    )


def _links(matrix: DataFrame, group_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare documents within each group and between the given group pairs.

    Each comparison emits one row per linked ``doc_id`` with its local ``root`` and ``n_links``.
    """

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _iter_row_batches(batches):
            links = np.concatenate(
                [_compare_groups(p["one"], p["other"], threshold) for p in pairs]
            )
            yield pa.record_batch(
                list(links.T.copy()), names=["doc_id", "root", "n_links"]
            )

    def select_payload(side: str) -> DataFrame:
        return matrix.select(
            F.col("group").alias(f"{side}_id"),
            F.struct(*GROUP_PAYLOAD_COLUMNS).alias(side),
        )

    inter_group = group_pairs.join(select_payload("one"), "one_id").join(
        select_payload("other"), "other_id"
    )
    intra_group = select_payload("one").where("size(one.doc_ids) > 1").select("one")
    pairs = inter_group.select("one", "other").unionByName(
        intra_group, allowMissingColumns=True
    )
    return materialize(pairs.mapInArrow(compare_pairs, LINK_SCHEMA), "links")


def _iter_row_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(offset, ROWS_PER_BATCH).to_pylist()
