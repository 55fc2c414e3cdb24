"""Finding benchmark items in a corpus, also when their numbers, names or units were changed.

Items and documents are both reduced to templates, in which those tokens are typed placeholders.
Windows of the templates are joined by hash. Windows that line up are one occurrence of an item. It
counts if enough of it is there word for word, or if enough of its template is there and its slots
are filled consistently: a value of the item always became the same value, and no two became one.

A Bloom filter of bounded size stands before the join, so only windows that may match are shuffled.
A stock phrase that many items share is joined last, and only where more of an item was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanfold.llm.arrays import lengths_to_offsets, concat_ranges, split_batches
from loanfold.llm.corpus import split_by_ids, select_texts
from loanfold.llm.templates import tokenize
from loanfold.llm.workers import ship_library
from loanfold.operators.joins import skew_aware_join
from loanfold.session import materialize

FILTER_BITS_PER_WINDOW = 128
MAX_FILTER_BITS = 2**28
PROBE_SHIFTS = (0, 18, 36)

# Windows still line up if up to this many tokens were inserted or deleted between them.
MAX_DRIFT = 3


@dataclass(frozen=True)
class MatchRules:
    """When a document counts as holding an item. All lengths are in tokens.

    An item shorter than the ``window`` is one window. A window needs ``min_fixed`` tokens that are
    no placeholders, so an item shorter than that identifies nothing. An occurrence must cover
    ``min_share`` of the item, or else ``min_verbatim`` tokens of it word for word. If slots differ,
    ``min_consistency`` of the replacements must be one to one.
    """

    window: int = 8
    min_fixed: int = 4
    min_share: float = 0.7
    min_verbatim: int = 13
    min_consistency: float = 0.9

    def fewest_tokens(self, item_tokens: Column) -> Column:
        """How much of an item any occurrence must cover, even one that is word for word."""
        return F.least(item_tokens * self.min_share, F.lit(self.min_verbatim))


def find_common_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """The template windows that a document and an item have in common, if they may be enough.

    A join on a stock phrase would pair every document that has it with every item that has it. So
    each item sets aside its most widely shared stretch, kept too short to be an occurrence by
    itself. That stretch is looked up only in documents that hold another window of the item, which
    loses no match and changes none.
    """
    ship_library(docs.sparkSession)
    sought = _with_stock_phrases(_extract_item_windows(benchmark, rules), rules)
    sought = materialize(sought, "benchmark-windows")
    seen = materialize(_extract_candidate_windows(docs, sought), "document-windows")
    leads = seen.join(sought.where("NOT stock"), "key")
    asked = (
        leads.select("doc_id", "item_id")
        .distinct()
        .join(sought.where("stock"), "item_id")
    )
    # Repeated windows compress so well that their size on disk could pass for one to broadcast.
    return leads.unionByName(asked.join(seen.hint("merge"), ["doc_id", "key"])).drop(
        "stock"
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """One row per ``doc_id`` and ``item_id`` found in it, anywhere in its whole text.

    ``matched_tokens`` of the item's ``item_tokens`` are covered by its best occurrence, which is
    ``reparameterised`` if any slot there has another value.

    Null and empty texts match nothing, and neither do rows without an id. Rows that share an id
    are searched as one document, or sought as one item. If either table is empty, so is the result.
    """
    hits = find_common_windows(docs, benchmark, rules)
    shift = F.col("doc_place") - F.col("place")
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    jumps = F.col("shift") - F.lag("shift").over(by_shift) > MAX_DRIFT
    hits = hits.withColumn("shift", shift).withColumn("jumps", jumps)
    hits = hits.withColumn("occurrence", F.count_if("jumps").over(by_shift))

    covered = F.expr("sequence(place, place + size(words) - 1)")
    occurrences = hits.groupBy("doc_id", "item_id", "item_tokens", "occurrence").agg(
        _count_distinct(covered).alias("matched_tokens"),
        _count_distinct(F.when(F.expr("words = doc_words"), covered)).alias(
            "verbatim_tokens"
        ),
        _count_distinct_in_slots("words[slot]").alias("old_values"),
        _count_distinct_in_slots("doc_words[slot]").alias("new_values"),
        _count_distinct_in_slots("xxhash64(words[slot], doc_words[slot])").alias(
            "swaps"
        ),
    )
    share = F.col("item_tokens") * rules.min_share
    verbatim = F.col("verbatim_tokens") >= rules.fewest_tokens(F.col("item_tokens"))
    consistent = (
        F.least("old_values", "new_values") >= F.col("swaps") * rules.min_consistency
    )
    found = occurrences.where(
        verbatim | (consistent & (F.col("matched_tokens") >= share))
    )
    best = F.max(F.struct("matched_tokens", "verbatim_tokens", "item_tokens")).alias(
        "best"
    )
    return (
        found.groupBy("doc_id", "item_id")
        .agg(best)
        .selectExpr(
            "doc_id",
            "item_id",
            "best.item_tokens",
            "best.matched_tokens",
            "best.verbatim_tokens < best.matched_tokens AS reparameterised",
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """For every row with an id: whether it is ``contaminated``, by ``n_items`` how many items.

    The other columns are those of its longest match, of which the smallest item id wins a tie.
    """
    match = F.struct("item_id", "matched_tokens", "reparameterised")
    per_document = (
        find_benchmark_matches(docs, benchmark, rules)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(match, F.struct(-F.col("matched_tokens"), "item_id")).alias(
                "longest"
            ),
        )
    )
    return (
        select_texts(docs)
        .join(per_document, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "longest.item_id",
            "nvl(longest.matched_tokens, 0) AS matched_tokens",
            "nvl(longest.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """The rows, with all their columns, that have an id and hold no benchmark item."""
    _, clean = split_by_ids(
        docs, find_benchmark_matches(docs, benchmark, rules).select("doc_id")
    )
    return clean


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(F.flatten(F.collect_set(values)))).cast("long")


def _count_distinct_in_slots(value: str) -> Column:
    return _count_distinct(F.expr(f"transform(slots, slot -> {value})"))


def _extract_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Every telling window of every item, with its ``words`` and which of them are ``slots``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = tokenize(batch["text"])
            lengths = np.diff(tokens.bounds)
            widths = np.minimum(lengths, rules.window)
            for width in set(widths.tolist()) - {0}:
                counts = np.where(widths == width, lengths - width + 1, 0)
                every_start = concat_ranges(tokens.bounds[:-1], counts)
                for keys, is_slot in tokens.window_keys(width):
                    slots = is_slot[every_start[:, None] + np.arange(width)]
                    telling = width - slots.sum(axis=1) >= rules.min_fixed
                    starts = every_start[telling]
                    slots = slots[telling]
                    row = np.searchsorted(tokens.bounds, starts, side="right") - 1
                    yield pa.record_batch(
                        {
                            "key": keys[starts].view(np.int64),
                            "item_id": batch["item_id"].take(row),
                            "item_tokens": lengths[row],
                            "place": starts - tokens.bounds[row],
                            "words": tokens.window_words(starts, width),
                            "slots": pa.ListArray.from_arrays(
                                lengths_to_offsets(slots.sum(axis=1)),
                                slots.nonzero()[1],
                            ),
                        }
                    )

    schema = (
        "key bigint, item_id bigint, item_tokens bigint, place bigint, "
        "words array<bigint>, slots array<bigint>"
    )
    return select_texts(benchmark, "item_id").mapInArrow(windows, schema).distinct()


def _with_stock_phrases(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Mark as ``stock`` each item's most repeated window and those after it, short of a match."""
    item = ["item_id", "item_tokens"]
    repeated = windows.groupBy("key").count().where("count > 1")
    start = F.min_by("place", F.struct(-F.col("count"), "place")).alias("start")
    phrases = skew_aware_join(windows, repeated, ["key"]).groupBy(*item).agg(start)
    too_little = F.expr("place + size(words) - start") < rules.fewest_tokens(
        F.col("item_tokens")
    )
    stock = F.coalesce(F.expr("place >= start") & too_little, F.lit(False))
    return windows.join(phrases, item, "left").withColumn("stock", stock).drop("start")


def _extract_candidate_windows(docs: DataFrame, sought: DataFrame) -> DataFrame:
    """The windows of the documents that the Bloom filter of the sought ones lets through."""
    per_width = dict(sought.groupBy(F.size("words")).count().collect())
    wanted_bits = FILTER_BITS_PER_WINDOW * max(sum(per_width.values()), 1)
    n_bits = min(1 << wanted_bits.bit_length(), MAX_FILTER_BITS)
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(sought, n_bits)
    )

    def passing(keys: np.ndarray) -> np.ndarray:
        places = np.arange(len(keys))
        for shift in PROBE_SHIFTS:
            bit = keys.view(np.int64).take(places) >> shift & n_bits - 1
            places = places[bloom.value.take(bit >> 6) >> (bit & 63) & 1 == 1]
        return places

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = tokenize(batch["text"])
            for width in per_width:
                earlier = None
                for keys, _ in tokens.window_keys(width):
                    starts = passing(keys)
                    row = np.searchsorted(tokens.bounds, starts, side="right") - 1
                    wanted = starts + width <= tokens.bounds[row + 1]
                    if earlier is not None:
                        wanted &= keys[starts] != earlier[starts]
                    starts = starts[wanted]
                    row = row[wanted]
                    earlier = keys
                    yield pa.record_batch(
                        {
                            "key": keys[starts].view(np.int64),
                            "doc_id": batch["doc_id"].take(row),
                            "doc_place": starts - tokens.bounds[row],
                            "doc_words": tokens.window_words(starts, width),
                        }
                    )

    schema = "key bigint, doc_id bigint, doc_place bigint, doc_words array<bigint>"
    return select_texts(docs).mapInArrow(windows, schema)


def _build_bloom_filter(sought: DataFrame, n_bits: int) -> np.ndarray:
    probes = [
        F.shiftright("key", shift).bitwiseAND(n_bits - 1) for shift in PROBE_SHIFTS
    ]
    bits = sought.select(F.explode(F.array(*probes).cast("array<int>")).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word"))
    filled = words.agg(F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits")).toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return bloom
