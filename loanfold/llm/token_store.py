"""Store token ids in binary shards, with an index for constant-time document lookup.

Folder layout::

    shards/00000000.bin  raw little-endian token ids, ordered by document id across shards
    index/00000000.mph   key count, minimal perfect hash pilots and index entries
    keys/                document ids, as Parquet
    manifest.json        token id dtype, end-of-document id and number of index partitions

A key's fingerprint is its XXH64 hash, which is collision-free for 64-bit keys. The fingerprint
selects an index partition, whose perfect hash maps it to an entry. Comparing it with the stored
fingerprint confirms that the key exists. The manifest is written last as a commit marker, so a
store without one is incomplete.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.files import FileSystem, literally
from loanfold.llm import perfect_hash
from loanfold.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    slice_by_size,
    split_batches,
)
from loanfold.llm.corpus import count_partitions, select_texts, exclusive_running_sum
from loanfold.llm.tokenizer import SLICE_BYTES, BroadcastTokenizer
from loanfold.llm.workers import ship_library
from loanfold.session import materialize

DOCS_PER_SHARD = 16_384
KEYS_PER_INDEX_PARTITION = 250_000
SPARK_HASH_SEED = 42

HEADER_DTYPE = np.dtype("<i8")
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i4"),
        ("shard", "<i4"),
    ]
)
LOCATION_SCHEMA = "doc_id bigint, start bigint, offset bigint, n_tokens int, shard int"


@dataclass(frozen=True)
class StoreFiles:
    """Reads and writes token store files. Does not require Spark, so data loaders can use it."""

    uri: str
    id_type: str
    end_id: int
    n_index_parts: int

    @classmethod
    def open(cls, uri: str) -> StoreFiles:
        with _open_input(f"{uri}/manifest.json") as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four small reads at any scale."""
        key_hash = xxhash.xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), SPARK_HASH_SEED
        )
        fingerprint = np.array([key_hash], np.uint64)
        partition = int(fingerprint.view(np.int64)[0]) % self.n_index_parts
        _, entries = self.look_up(partition, fingerprint)
        if not len(entries):
            return None
        return self.read_ids(
            entries["shard"][0], entries["offset"], entries["n_tokens"]
        )

    def shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shards/{shard:08}.bin"

    def index_uri(self, partition: int) -> str:
        return f"{self.uri}/index/{partition:08}.mph"

    def write_index(self, partition: int, entries: np.ndarray) -> None:
        keys = entries["fingerprint"]
        n_keys = len(entries)
        pilots = perfect_hash.find_pilots(np.sort(keys))
        table = np.empty_like(entries)
        key_pilots = pilots[perfect_hash.assign_buckets(keys, n_keys)]
        table[perfect_hash.slots(keys, key_pilots, n_keys)] = entries
        with _open_atomic_output(self.index_uri(partition)) as file:
            for section in (np.array([n_keys], HEADER_DTYPE), pilots, table):
                file.write(section.tobytes())

    def look_up(
        self, partition: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints found in an index partition, and their entries."""
        with _open_input(self.index_uri(partition)) as file:
            n_keys = int(
                np.frombuffer(file.read(HEADER_DTYPE.itemsize), HEADER_DTYPE)[0]
            )
            if not n_keys:
                return np.zeros(len(fingerprints), bool), np.empty(0, INDEX_ENTRY_DTYPE)
            buckets = perfect_hash.assign_buckets(fingerprints, n_keys)
            pilots = _read_array_items(
                file, HEADER_DTYPE.itemsize, perfect_hash.PILOT_DTYPE, buckets
            )
            table_offset = (
                HEADER_DTYPE.itemsize
                + perfect_hash.PILOT_DTYPE.itemsize * perfect_hash.n_pilots(n_keys)
            )
            slots = perfect_hash.slots(fingerprints, pilots, n_keys)
            entries = _read_array_items(file, table_offset, INDEX_ENTRY_DTYPE, slots)
        found = entries["fingerprint"] == fingerprints
        return found, entries[found]

    def read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate documents' token ids from one shard, coalescing adjacent reads."""
        output_offsets = lengths_to_offsets(lengths)
        itemsize = np.dtype(self.id_type).itemsize
        with _open_input(self.shard_uri(shard)) as file:
            chunks = [
                file.read_at(
                    itemsize * (output_offsets[end] - output_offsets[start]),
                    itemsize * offsets[start],
                )
                for start, end in pairwise(run_offsets(offsets - output_offsets[:-1]))
            ]
        ids = np.frombuffer(b"".join(chunks), self.id_type)
        if len(ids) != output_offsets[-1]:
            raise OSError(f"{self.shard_uri(shard)} is shorter than its index says")
        return ids


class TokenStore:
    """Spark reader for a completed token store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ship_library(spark)
        self.spark, self.folder = spark, folder
        self.files = StoreFiles.open(FileSystem(spark, folder).uri(folder))

    def keys(self) -> DataFrame:
        return self.spark.read.schema("doc_id bigint").parquet(
            literally(f"{self.folder}/keys")
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the storage location of each ``doc_id``. Unknown and null keys are dropped."""
        files = self.files

        def look_up_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition, rows in _iter_runs("part", batches):
                found, entries = files.look_up(
                    partition, rows["fingerprint"].to_numpy().view(np.uint64)
                )
                location_columns = {
                    name: entries[name].copy() for name in INDEX_ENTRY_DTYPE.names[1:]
                }
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"].filter(found), **location_columns}
                )

        lookup_keys = _with_index_partition(
            keys.select(F.col("doc_id").cast("long")).dropna(), files
        )
        clustered_keys = lookup_keys.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        return clustered_keys.mapInArrow(look_up_locations, LOCATION_SCHEMA)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the documents for the given keys using the index.

        ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token
        ids as little-endian unsigned 32-bit integers.
        """
        files = self.files

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_locations in _iter_runs("shard", batches):
                for row_slice in slice_by_size(
                    shard_locations["n_tokens"].to_numpy(), MEGABYTE
                ):
                    rows = shard_locations[row_slice]
                    lengths = rows["n_tokens"].to_numpy()
                    ids = files.read_ids(
                        shard, rows["offset"].to_numpy(), lengths
                    ).astype("<u4")
                    metadata = rows.select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column(
                        "ids", to_binary_array(ids, lengths_to_offsets(lengths))
                    )

        # Each small location row expands to a full document, so don't let AQE size the partitions.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        locations = self.locate(keys).repartition(n_partitions, "shard")
        return locations.sortWithinPartitions("shard", "offset").mapInArrow(
            read_documents, "doc_id bigint, start bigint, n_tokens int, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    docs_per_shard: int = DOCS_PER_SHARD,
    keys_per_index_part: int = KEYS_PER_INDEX_PARTITION,
) -> TokenStore:
    """Encode each full text, append ``end_id`` and write a token store to a new folder.

    Texts are range-partitioned by id in a single shuffle, and each task encodes and writes one
    shard. File writes are atomic and idempotent: a retried task writes the same bytes.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped. Keys must be
    unique, so rows are deduplicated by id, keeping the text that sorts first. Empty input produces
    an empty store.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(folder)
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    n_docs = select_texts(docs).count()
    manifest = {
        "id_type": tokenizer.id_type(end_id).str,
        "end_id": end_id,
        "n_index_parts": count_partitions(n_docs, keys_per_index_part),
    }
    files = StoreFiles(fs.uri(folder), **manifest)

    locations = _write_shards(
        select_texts(docs), files, tokenizer, count_partitions(n_docs, docs_per_shard)
    )
    _write_index(locations, files)
    locations.select("doc_id").write.parquet(f"{folder}/keys")
    fs.publish_text(f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore(spark, folder)


def _write_shards(
    documents: DataFrame,
    files: StoreFiles,
    tokenizer: BroadcastTokenizer,
    n_shards: int,
) -> DataFrame:
    """Write the shards and return each document's ``shard``, ``offset`` and ``n_tokens``."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches(batches, SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        shard, offset = TaskContext.get().partitionId(), 0
        with _open_atomic_output(files.shard_uri(shard)) as file:
            for batch in chain([first_slice], slices):
                ids, doc_offsets = tokenizer.open().encode(batch["text"], files.end_id)
                file.write(ids.astype(files.id_type).tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": offset + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                    }
                )
                offset += len(ids)

    sorted_docs = (
        documents.repartitionByRange(n_shards, "doc_id")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .where("rank = 1")
        .drop("rank")
        .sortWithinPartitions("doc_id")
    )
    schema = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
    return materialize(sorted_docs.mapInArrow(write_shard, schema), "token-locations")


def _write_index(locations: DataFrame, files: StoreFiles) -> None:
    def write_partition(key: tuple[pa.Scalar], _: pa.Table, rows: pa.Table) -> pa.Table:
        entries = np.empty(len(rows), INDEX_ENTRY_DTYPE)
        for name in INDEX_ENTRY_DTYPE.names:
            entries[name] = rows[name].to_numpy()
        files.write_index(key[0].as_py(), entries)
        return pa.table({"n_keys": [len(entries)]})

    shards = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards = shards.select(
        "shard", exclusive_running_sum("size", "shard").alias("before")
    )
    index_rows = locations.join(shards, "shard").withColumn(
        "start", F.expr("before + offset")
    )
    all_partitions = locations.sparkSession.range(files.n_index_parts).groupBy("id")
    cogrouped = all_partitions.cogroup(
        _with_index_partition(index_rows, files).groupBy("part")
    )
    cogrouped.applyInArrow(write_partition, "n_keys bigint").write.format("noop").mode(
        "append"
    ).save()


def _with_index_partition(keys: DataFrame, files: StoreFiles) -> DataFrame:
    fingerprint = F.xxhash64("doc_id")
    partition = F.pmod(fingerprint, files.n_index_parts)
    return keys.withColumns({"fingerprint": fingerprint, "part": partition})


def _iter_runs(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch[column].to_numpy()).tolist()):
            yield batch[column][start].as_py(), batch[start:end]


def _read_array_items(
    file: pa.NativeFile, array_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the items at ``indices`` from an on-disk array with a single range read."""
    start = int(indices.min())
    end = int(indices.max()) + 1
    buffer = file.read_at(
        (end - start) * dtype.itemsize, array_offset + start * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - start]


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    fs, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
