"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage output is materialized as Parquet in
the shared directory, so losing an executor never recomputes an earlier stage. The four filter
stages preserve all input columns. Every stage processes texts without truncation and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanfold.llm.corpus import read_table
from loanfold.llm.decontamination import drop_contaminated
from loanfold.llm.exact_dedup import drop_exact_duplicates
from loanfold.llm.jaccard_join import drop_near_duplicates
from loanfold.llm.jobs import PACKED_END_ID, TOKENIZER_FILE
from loanfold.llm.language_id import fit_language_identifier
from loanfold.llm.packing import pack_documents
from loanfold.llm.tokenizer import tokenizer_path
from loanfold.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled rows and drop texts that match no known language.

    Null texts and texts without letters are dropped. Duplicates and rows with a null label or id
    are classified like any other row. If no row is labelled, every text with a letter is kept.
    """
    return fit_language_identifier(docs).drop_rejected(docs)


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping a single row with the smallest id.

    Null text is treated as empty. Rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 Jaccard threshold, five-word shingles).

    Null and empty texts match nothing and are kept. Copies of a row are kept or dropped together,
    and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, even with changed values.

    Null and empty texts never match. Copies of a row are kept or dropped together, and rows with a
    null id are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's segments with their token ids and positions in the packed sequences.

    Null or empty text yields only the end-of-document token. Duplicate rows are packed once per
    copy, and rows with a null id are skipped.
    """
    return pack_documents(docs, tokenizer_path(TOKENIZER_FILE), PACKED_END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_per_text),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
