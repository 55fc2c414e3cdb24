"""A reproducible global shuffle into equal-length shards, using only native Spark expressions.

The first pass partitions records by a seeded hash into buckets that fit in task memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a
uniformly random permutation of all records, and each shard is a contiguous range of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanfold.files import literally
from loanfold.llm.corpus import (
    bind_once,
    coalesce_empty,
    count_partitions,
    exclusive_running_sum,
)

RECORD_OVERHEAD = 16
BUCKET_BYTES = 64 * 2**20


def record_size() -> Column:
    return F.octet_length(coalesce_empty("text")).cast("long") + RECORD_OVERHEAD


def fisher_yates(size: Column, draw_index: Callable[[Column], Column]) -> Column:
    """Return the position of each of ``size`` items after an inside-out Fisher-Yates shuffle.

    Step ``i`` inserts item ``i`` at position ``draw_index(i)``, in ``[0, i]``, and moves the
    displaced item to position ``i``. Spark arrays are immutable, so applying the steps sequentially
    would copy the array each time. Instead, all moves are sorted by position and step to find the
    step that next displaces each item, and the displacement chains are resolved by pointer
    doubling. This gives the same result in O(n log n) time.
    """

    def build_move(position: Column, step: Column, is_new: bool) -> Column:
        return F.struct(
            position.alias("place"), step.alias("step"), F.lit(is_new).alias("is_new")
        )

    def with_displacements(moves: Column) -> Column:
        def with_displacement(move: Column, index: Column) -> Column:
            next_move = F.get(moves, index + 1)
            return move.withField(
                "pushed_to", F.when(next_move.place == move.place, next_move.step)
            )

        return F.transform(moves, with_displacement)

    def resolve_positions(moves: Column) -> Column:
        tail_moves = F.filter(moves, lambda move: move.place == move.step)
        new_item_moves = F.filter(moves, lambda move: move.is_new)

        def get_item_positions(final_positions: Column) -> Column:
            def resolve_item(move: Column) -> Column:
                position = F.coalesce(
                    F.get(final_positions, move.pushed_to), move.place
                )
                return F.struct(move.step.alias("item"), position.alias("place"))

            return F.sort_array(F.transform(new_item_moves, resolve_item)).place

        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(size))),
            F.transform(
                tail_moves, lambda move: F.coalesce(move.pushed_to, move.place)
            ).cast("array<int>"),
            lambda pointers, _: F.transform(
                pointers, lambda position: F.get(pointers, position)
            ),
            get_item_positions,
        )

    steps = F.sequence(F.lit(0), size.cast("int") - 1)
    insertions = F.transform(
        steps, lambda i: build_move(draw_index(i).cast("int"), i, True)
    )
    displacements = F.transform(
        F.filter(steps, lambda i: draw_index(i) != i), lambda i: build_move(i, i, False)
    )
    return bind_once(
        bind_once(
            F.sort_array(F.concat(insertions, displacements)), with_displacements
        ),
        resolve_positions,
    )


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both 0-based and contiguous.

    Shard sizes differ by at most one row. The order depends on the rows, the seed and the bucket
    size, not on input partitioning or order. Rows are shuffled once, with one bucket per task.

    All rows are preserved, including duplicates and rows with a null id or text; rows with the same
    id go to the same bucket. Existing ``shard`` and ``slot`` columns are overwritten. If there are
    fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(record_size())).first()
    n_buckets = count_partitions(n_bytes, bucket_bytes)
    bucket_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n_buckets).cast("int")
    records = docs.select(bucket_id.alias("bucket"), F.struct("*").alias("record"))

    def draw_index(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1)

    buckets = (
        records.groupBy("bucket")
        .count()
        .withColumn("first", exclusive_running_sum("count", "bucket"))
        .repartitionById(n_buckets, "bucket")
        .select(
            "bucket", "first", fisher_yates(F.col("count"), draw_index).alias("places")
        )
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        "record.doc_id", F.xxhash64("record.text")
    )
    total_rows = max(n_rows, 1)
    shard_start = F.expr(f"(shard * {total_rows}L + {n_shards - 1}) div {n_shards}")
    sharded = (
        records.repartitionById(n_buckets, "bucket")
        .withColumn("item", F.row_number().over(bucket_window) - 1)
        .join(buckets.hint("merge"), "bucket")
        .selectExpr("record", "first + places[item] AS position")
        .withColumn("shard", F.expr(f"int(position * {n_shards} div {total_rows})"))
        .withColumn("slot", F.col("position") - shard_start)
    )
    record = F.col("record").dropFields("shard", "slot").alias("record")
    return sharded.select(record, "slot", "shard").select("record.*", "slot", "shard")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and read it back.

    Each shard is a partition directory. Reading its files in name order yields rows in slot order.
    """
    sharded = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(literally(output_dir))
