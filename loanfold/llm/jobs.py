"""Corpus jobs that run each operator with production settings on the tables in a data directory.

Jobs summarize the operator's actual output with sizes and checksums, so runs can be compared
without transferring text or token ids. Where the expected result can be expressed in SQL, a DuckDB
reference query is defined next to the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.llm.corpus import coalesce_empty, read_table
from loanfold.llm.decontamination import contamination_report
from loanfold.llm.exact_dedup import duplicate_groups
from loanfold.llm.jaccard_join import JoinSettings, cluster_near_duplicates
from loanfold.llm.language_id import fit_language_identifier
from loanfold.llm.line_dedup import remove_repeated_chunks
from loanfold.llm.packing import pack_documents
from loanfold.llm.sharding import record_size, write_shards
from loanfold.llm.token_counts import count_tokens
from loanfold.llm.token_store import write_token_store
from loanfold.llm.tokenizer import tokenizer_path
from loanfold.session import resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
N_SHARDS = 40
PACKED_END_ID = 1
STORED_END_ID = 0


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different template values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WHERE doc_id IS NOT NULL
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept.

    Returns one row per input row with a non-null id, including duplicate rows and ids.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = duplicate_groups(
        docs, keep="largest", checksum=lambda text: F.sha2(text, 256)
    )
    return groups.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "checksum AS text_sha256",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle documents into shard files and read back each document's shard and slot.

    ``law`` names the metric the shards are balanced on. Balancing by row count reassigns documents
    when a shard is added, so ``grown_shard`` cannot be guaranteed and is null.
    """
    docs = read_table(spark, data_dir, "documents")
    return write_shards(
        docs, resolve_output_dir(spark, output_dir, "shards"), N_SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(coalesce_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path(TOKENIZER_FILE), PACKED_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to a token store and read every document back through the index."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = resolve_output_dir(spark, output_dir, "tokens")
    store = write_token_store(
        docs, store_dir, tokenizer_path(TOKENIZER_FILE), STORED_END_ID
    )
    return store.fetch(store.keys()).selectExpr(
        "doc_id", "start", "bigint(n_tokens) AS n_tokens", "crc32(ids) AS ids_crc32"
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, n AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
LEFT JOIN (SELECT one AS doc_id, count(*) AS n_links FROM links GROUP BY ALL) USING (doc_id)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by Jaccard similarity of at least 0.85 on four-word shingles."""
    settings = JoinSettings(width=4, threshold=0.85)
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"), settings)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    identifier = fit_language_identifier(docs.where("NOT held_out"))
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop(
        "text", "n_scored"
    )
