"""Builders for small test corpora. All texts and turns are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operators' internal and output column names, plus one name that needs quoting.
CLASHING_NAMES = (
    "block bucket copies count digest hash ids item key n_tokens offset rank record row score "
    "shard size slot start stream verdict version a.b"
).split()

VERY_LONG_TEXT = " ".join(f"w{i}" + "\n" * (i % 9 == 0) for i in range(200_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "the same short text"),
    (5, "the same short text"),
    (6, "a row that comes twice"),
    (6, "a row that comes twice"),
    (None, "a row without an id"),
    (-7, "naïve 日本語 😀 <|endoftext|> \x00"),
    (2**62, VERY_LONG_TEXT),
]
ROWS_WITH_IDS = [
    (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
]


def documents(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    ids, texts = (list(column) for column in zip(*rows)) if rows else ([], [])
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def words(
    rng: Random, count: int, syllables: str = "ka lo mi ter sun bra vel ot"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_documents(
    count: int, seed: int = 0, longest: int = 200
) -> list[tuple[int, str]]:
    """Generate independent random documents with unique, non-sequential IDs."""
    rng = Random(seed)
    ids = rng.sample(range(-count, 50 * count), count)
    return [(doc_id, " ".join(words(rng, rng.randint(1, longest)))) for doc_id in ids]
