"""Tests for the token store and its minimal perfect hash."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from loanfold.llm import perfect_hash
from loanfold.llm.jobs import stored_token_ids
from loanfold.llm.token_store import StoreFiles, TokenStore, write_token_store
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ROWS_WITH_IDS,
    documents,
    generate_documents,
)

EXTRA_ROWS = [(doc_id + 1000, text) for doc_id, text in generate_documents(150)]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 4, 7, 64, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    for step in (1, 2**40):
        keys = np.arange(n_keys, dtype=np.uint64) * step
        pilots = perfect_hash.find_pilots(keys)[
            perfect_hash.assign_buckets(keys, n_keys)
        ]
        assert sorted(perfect_hash.slots(keys, pilots, n_keys)) == list(range(n_keys))


def test_duplicate_keys_are_rejected():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 6, 5], np.uint64))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("store") / "my tokens [1]"


@pytest.fixture(scope="module")
def store(spark, folder, tokenizer_file):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *EXTRA_ROWS, (4, "zz, a second text under one id")]
    )
    return write_token_store(
        docs, str(folder), tokenizer_file, 0, 40, keys_per_index_part=60
    )


@pytest.fixture(scope="module")
def encoded(library_ids):
    return {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in sorted(ROWS_WITH_IDS + EXTRA_ROWS)
    }


def test_shards_contain_raw_token_ids_in_order(store, folder, encoded):
    shards = [
        np.fromfile(shard, "<u2") for shard in sorted((folder / "shards").iterdir())
    ]
    assert len(shards) == 4 and np.array_equal(
        np.hstack(shards), np.hstack(list(encoded.values()))
    )


def test_point_lookups_work_without_spark(store, folder, encoded):
    files = StoreFiles.open(folder.as_uri())
    assert {doc_id: files.get(doc_id).tolist() for doc_id in encoded} == encoded
    assert all(files.get(doc_id) is None for doc_id in range(-500, -300))


def test_fetch_returns_requested_documents(spark, store, encoded):
    offsets = dict(zip(encoded, accumulate(map(len, encoded.values()), initial=0)))
    requested_ids = sorted([*list(encoded)[::3], 6, 6])
    fetched = store.fetch(
        documents(spark, [(doc_id, "") for doc_id in [*requested_ids, None, -99]])
    )
    rows = [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in fetched.collect()
    ]
    assert sorted(rows) == [
        (doc_id, offsets[doc_id], len(encoded[doc_id]), encoded[doc_id])
        for doc_id in requested_ids
    ]


def test_existing_store_is_not_overwritten(spark, store, folder, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, EXTRA_ROWS), str(folder), tokenizer_file, 0)


def test_incomplete_or_truncated_store_raises(spark, tmp_path, tokenizer_file):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, [(1, "a b c")]), str(tmp_path), tokenizer_file, 0
    )
    # Simulate corruption by truncating the shard to a single token ID.
    next(tmp_path.glob("shards/*.bin")).write_bytes(b"\0\0")
    with pytest.raises(OSError, match="shorter"):
        store.files.get(1)


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer_file):
    store = write_token_store(documents(spark, []), str(tmp_path), tokenizer_file, 0)
    assert store.fetch(store.keys()).isEmpty() and store.files.get(1) is None


def test_job_round_trips_sample_token_ids(spark, sample, sample_sql, library_ids):
    expected, offset = [], 0
    for row in sample_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist():
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(stored_token_ids(spark, sample).collect()) == expected
