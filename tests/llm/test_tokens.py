"""Tests that encoding and counting by pre-token match the tokenizer library on full texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanfold.llm.jobs import TOKENIZER_FILE, document_token_counts
from loanfold.llm.token_counts import count_tokens
from loanfold.llm.tokenizer import RARE_SPACES, Encoder, tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ROWS_WITH_IDS,
    documents,
    generate_documents,
)

FRAGMENTS = [
    *" \n\t\r\x0b'.<|>_1aé",
    "  ",
    "\n\n",
    *"'s 'll the 42 <|endoftext|> ...".split(),
]
COMMON = st.sampled_from(FRAGMENTS)
RARE = st.sampled_from([*FRAGMENTS, *RARE_SPACES])
TEXTS = st.lists(COMMON | RARE | st.text(max_size=2), max_size=30).map("".join)


@cache
def both(name):
    definition = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, reference = both(name)
    ids, bounds = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_plain_text_is_split_into_tokenizer_pre_tokens():
    distinct, indices, _ = both(TOKENIZER_FILE)[0].pre_tokens(
        pa.array(["It's 3rd, it's\nnew."])
    )
    assert (
        b"|".join(distinct.take(indices).to_pylist())
        == b"It|'s| 3|rd|,| it|'s|\n|new|."
    )


@pytest.mark.parametrize("max_broadcast", [0, 300, 10**6])
def test_counts_are_independent_of_broadcast_limit(
    spark, tokenizer_file, library_ids, max_broadcast
):
    extra_rows = [(doc_id + 1000, text) for doc_id, text in generate_documents(60)]
    expected = {}
    for doc_id, text in ROWS_WITH_IDS + extra_rows:
        n_bytes, n_tokens = expected.get(doc_id, (0, 0))
        expected[doc_id] = (
            n_bytes + len(text.encode()),
            n_tokens + len(library_ids(text)),
        )
    counts = count_tokens(
        documents(spark, EDGE_CASE_ROWS + extra_rows), tokenizer_file, max_broadcast
    )
    assert sorted(counts.collect()) == sorted(
        (key, *sums) for key, sums in expected.items()
    )


def test_count_tokens_handles_empty_input_and_null_text(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []
    assert count_tokens(documents(spark, [(1, None)]), tokenizer_file).collect() == [
        (1, 0, 0)
    ]


def test_job_counts_sample_tokens(spark, sample, sample_sql, library_ids):
    rows = sample_sql("SELECT doc_id, text FROM documents ORDER BY doc_id").to_pylist()
    counts = [
        (r["doc_id"], len(r["text"].encode()), len(library_ids(r["text"])))
        for r in rows
    ]
    expected = [(*count, count[2] > 1024) for count in counts]
    assert sorted(document_token_counts(spark, sample).collect()) == expected
