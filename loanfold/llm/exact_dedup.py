"""Exact deduplication using a 128-bit content hash, verified by byte-for-byte comparison.

Only ids and hashes are shuffled for the full corpus. Documents that share a hash are then grouped
by text, and partial aggregation means each task shuffles only one copy of each distinct text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.llm.corpus import coalesce_empty, split_by_ids, select_texts
from loanfold.operators.joins import skew_aware_join
from loanfold.session import materialize

ContentHash = Callable[[Column], Column]

KEEP_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}
KEEP_ROW_AGGREGATES = {"smallest": F.min_by, "largest": F.max_by}


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_groups(
    docs: DataFrame,
    keep: str = "smallest",
    content_hash: ContentHash = md5_bytes,
    checksum: ContentHash | None = None,
) -> DataFrame:
    """Return the ``keep_id`` and ``group_size`` of each document's exact-duplicate group.

    ``keep`` selects whether the ``smallest`` or ``largest`` id in a group is retained. Texts are
    compared in full, with null treated as an empty string. Rows with a null id are dropped.
    Duplicate input rows are each returned and counted. Empty input produces empty output.

    If ``checksum`` is given, it is applied to each text in the same scan and returned as the last
    column.
    """
    group_aggs = [
        KEEP_ID_AGGREGATES[keep]("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    ]
    extra_cols = {"checksum": checksum(F.col("text"))} if checksum else {}
    hashed_docs = _hash_texts(docs, content_hash).withColumns(extra_cols)
    hashes = materialize(hashed_docs.drop("text"), "content-hashes")
    candidates, _ = split_by_ids(hashed_docs, _find_candidate_duplicate_ids(hashes))
    text_groups = candidates.groupBy("hash", "text").agg(*group_aggs)
    hash_groups = text_groups.groupBy("hash").agg(
        (F.count("*") > 1).alias("collided"),
        *(F.min(name).alias(name) for name in ("keep_id", "group_size")),
    )
    hash_groups = materialize(hash_groups, "duplicate-groups")

    resolved_by_hash = hashes.join(hash_groups, "hash", "left").where(
        "collided IS NOT TRUE"
    )
    resolved_by_hash = resolved_by_hash.selectExpr(
        "doc_id",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1) AS group_size",
        *extra_cols,
    )
    collisions = hash_groups.where("collided").select("hash")
    if collisions.isEmpty():
        return resolved_by_hash
    colliding_docs = candidates.join(collisions, "hash", "left_semi")
    resolved_by_text = skew_aware_join(
        colliding_docs, colliding_docs.groupBy("text").agg(*group_aggs), ["text"]
    )
    return resolved_by_hash.unionByName(
        resolved_by_text.select(resolved_by_hash.columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Deduplicate by text, keeping the full row that :func:`duplicate_groups` would select.

    Ties on id and text are broken by the remaining columns, and identical rows are kept only once.
    """
    hashes = materialize(_hash_texts(docs, content_hash).drop("text"), "content-hashes")
    candidates, unique_docs = split_by_ids(docs, _find_candidate_duplicate_ids(hashes))
    sort_key = F.struct("doc_id", F.to_json(F.struct("*").dropFields("text")))
    rows = candidates.select(
        F.struct("*").alias("row"), sort_key.alias("rank"), coalesce_empty("text")
    )
    groups = rows.groupBy(content_hash(F.col("text")), "text")
    return unique_docs.union(
        groups.agg(KEEP_ROW_AGGREGATES[keep]("row", "rank").alias("row")).select(
            "row.*"
        )
    )


def _hash_texts(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    return select_texts(docs).withColumn("hash", content_hash(F.col("text")))


def _find_candidate_duplicate_ids(hashes: DataFrame) -> DataFrame:
    duplicate_hashes = hashes.groupBy("hash").count().where("count > 1").select("hash")
    return skew_aware_join(hashes, duplicate_hashes, ["hash"], "left_semi").select(
        "doc_id"
    )
