"""Deduplicate chunks of lines across a corpus using only native Spark expressions.

Texts are split by content-defined chunking: a rolling hash is computed over the line hashes, and a
chunk ends at each local minimum. A boundary depends only on the four surrounding lines, so a
passage is split the same way wherever it appears. Chunks average three lines.

Two rules bound the chunk size. A run with no boundary, such as one line repeated many times, is
split every few lines. A paragraph, defined as a line of more than fifty words, is its own chunk.

Duplicate passages rarely align with chunk boundaries, so chunk prefixes and suffixes also match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.llm.corpus import bind_once, select_texts
from loanfold.operators.joins import skew_aware_join
from loanfold.session import materialize

# The text hash (version) distinguishes rows that share an id.
DOCUMENT_KEY = ["doc_id", "version"]

LINES_PER_FORCED_CUT = 4
PARAGRAPH_PATTERN = r"^\s*+(?:\S++\s++){50}\S"
TWO_NONBLANK_LINES_PATTERN = r"^\s*+\S[^\n]*+\n\s*+\S"


def chunk_spans(lines: Column) -> Column:
    """Split lines into chunks and return the 0-based ``first`` and ``last`` line of each."""
    last_line = F.size(lines) - 1

    def compute_rolling_hashes(hashes: Column) -> Column:
        def combine_with_previous(current: Column, i: Column) -> Column:
            previous = F.get(hashes, i - 1)
            rotated = F.shiftleft(previous, 1).bitwiseOR(
                F.shiftrightunsigned(previous, 63)
            )
            return F.coalesce(current.bitwiseXOR(rotated), current)

        return F.transform(hashes, combine_with_previous)

    def find_starts(rolling_hashes: Column, is_paragraph: Column) -> Column:
        def is_start(i: Column) -> Column:
            prev_hash, end_hash, next_hash = (
                F.get(rolling_hashes, i + offset) for offset in (-2, -1, 0)
            )
            follows_local_min = (
                (end_hash < prev_hash) & (end_hash < next_hash) & (i < last_line)
            )
            at_paragraph = F.get(is_paragraph, i - 1) | F.get(is_paragraph, i)
            return (i == 0) | follows_local_min | at_paragraph

        return F.filter(F.sequence(F.lit(0), last_line), is_start)

    def starts_to_spans(starts: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            return _span(start, F.coalesce(F.get(starts, i + 1) - 1, last_line))

        return F.transform(starts, build_span)

    def find_forced_starts(span: Column) -> Column:
        max_start = F.greatest(span["first"], span["last"] - 1)
        return F.sequence(span["first"], max_start, F.lit(LINES_PER_FORCED_CUT))

    rolling_hashes = bind_once(
        F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes
    )
    is_paragraph = F.transform(lines, lambda line: line.rlike(PARAGRAPH_PATTERN))
    content_starts = bind_once(
        rolling_hashes,
        lambda hashes: bind_once(
            is_paragraph, lambda flags: find_starts(hashes, flags)
        ),
    )
    return bind_once(
        F.flatten(
            F.transform(bind_once(content_starts, starts_to_spans), find_forced_starts)
        ),
        starts_to_spans,
    )


def remove_repeated_chunks(
    docs: DataFrame,
    keep_first: bool = True,
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Remove chunks of lines that occur more than once in the corpus from each document's ``text``.

    The first occurrence, ordered by id and line, is kept unless ``keep_first`` is false.
    ``removed`` lists the removed line numbers, and ``n_lines`` and ``n_removed_lines`` count lines
    of the original text. Chunks are matched by hash and then compared byte by byte; chunk text is
    shuffled only for duplicate hashes.

    Lines are split on line feeds. Chunks with fewer than two non-blank lines are always kept unless
    they are paragraphs, so a text with one very long line is kept or removed as a whole. Null text
    becomes an empty string. Rows with a null id are dropped. Duplicate rows are treated as one
    document: they produce identical output and do not count as duplicates of each other. Other
    columns are ignored. Empty input produces empty output.
    """
    lines = F.split("text", "\n")
    documents = select_texts(docs).withColumn("version", F.xxhash64("text"))

    def extract_chunks(doc_lines: Column) -> Column:
        return _with_chunk_text(
            doc_lines,
            F.flatten(F.transform(chunk_spans(doc_lines), _with_prefixes_and_suffixes)),
        )

    chunks = documents.select(*DOCUMENT_KEY, F.inline(bind_once(lines, extract_chunks)))
    chunks = chunks.where(
        F.col("body").rlike(TWO_NONBLANK_LINES_PATTERN)
        | F.col("body").rlike(PARAGRAPH_PATTERN)
    )
    chunks = chunks.select(
        *DOCUMENT_KEY, "span", chunk_hash(F.col("body")).alias("hash")
    )
    chunks = materialize(chunks, "line-chunks")
    duplicate_hashes = chunks.groupBy("hash").count().where("count > 1").select("hash")
    candidate_spans = _collect_spans_by_document(
        skew_aware_join(chunks, duplicate_hashes, ["hash"], "left_semi")
    )

    candidate_chunks = documents.join(candidate_spans, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        F.inline(
            bind_once(
                lines, lambda doc_lines: _with_chunk_text(doc_lines, F.col("spans"))
            )
        ),
    )
    location = F.struct(*DOCUMENT_KEY, "span")
    location_bounds = candidate_chunks.groupBy("body").agg(
        F.min(location).alias("earliest"), F.max(location).alias("latest")
    )
    duplicates = skew_aware_join(
        candidate_chunks, location_bounds.where("earliest != latest"), ["body"]
    )
    spans_to_remove = _collect_spans_by_document(
        duplicates.where(location != F.col("earliest")) if keep_first else duplicates
    )

    removed_line_numbers = F.array_distinct(
        F.flatten(F.transform("spans", _line_numbers))
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    cleaned_text = bind_once(
        lines, lambda doc_lines: _joined(doc_lines, kept_line_numbers)
    )
    docs_with_spans = documents.join(spans_to_remove, DOCUMENT_KEY, "left")
    return docs_with_spans.withColumn(
        "removed", F.coalesce(removed_line_numbers, F.array())
    ).select(
        "doc_id",
        F.when(F.size("removed") == 0, F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed_lines"),
        "removed",
    )


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _line_numbers(span: Column) -> Column:
    return F.sequence(span["first"], span["last"])


def _with_prefixes_and_suffixes(span: Column) -> Column:
    """Return the span along with its prefixes and suffixes of at least two lines."""
    first, last = span["first"], span["last"]
    interior_lines = F.filter(_line_numbers(span), lambda i: (first < i) & (i < last))
    prefixes = F.transform(interior_lines, lambda i: _span(first, i))
    suffixes = F.transform(interior_lines, lambda i: _span(i, last))
    return F.concat(F.array(span), prefixes, suffixes)


def _with_chunk_text(lines: Column, spans: Column) -> Column:
    def build_chunk(span: Column) -> Column:
        return F.struct(
            span.alias("span"), _joined(lines, _line_numbers(span)).alias("body")
        )

    return F.transform(spans, build_chunk)


def _joined(lines: Column, line_numbers: Column) -> Column:
    return F.array_join(F.transform(line_numbers, lambda i: F.get(lines, i)), "\n")


def _collect_spans_by_document(chunks: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per document, hinting a shuffle hash join to avoid sorting text."""
    spans = F.sort_array(F.collect_set("span")).alias("spans")
    return chunks.groupBy(*DOCUMENT_KEY).agg(spans).hint("shuffle_hash")
