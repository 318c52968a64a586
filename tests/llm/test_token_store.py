"""Token stores round-trip the tokenizer's output exactly, using a near-minimal index."""

from __future__ import annotations

import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sonolake.llm import queries, tokenizing
from sonolake.llm.elias_fano import EliasFano
from sonolake.llm.token_store import ShardReader, read_token_store, write_token_store
from tests.llm.support import (
    NO_COALESCE_CONF,
    make_df,
    make_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, fail_first_task_attempts

deterministic_settings = settings(database=None, deadline=None, derandomize=True)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's <|endoftext|> J̌ ΟΔΟΣ İ 1234 ́a\xa0b\x1c語😀",
    "x" * 500,
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_rows(
    rows, end_id: int, name: str = queries.TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids_per_doc = [[*encoding.ids, end_id] for encoding in encodings]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=400))
def test_elias_fano_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    reversed_indices = np.arange(len(values))[::-1]
    np.testing.assert_array_equal(
        encoded.take(reversed_indices), values[reversed_indices]
    )
    with pytest.raises(IndexError):
        encoded[len(values)]


def test_elias_fano_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = EliasFano.encode(boundaries)
    min_bits_per_value = math.log2(math.e * boundaries[-1] / len(boundaries))
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < min_bits_per_value + 1
    np.testing.assert_array_equal(encoded.take(np.arange(len(boundaries))), boundaries)


def test_encoder_matches_tokenizer_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 16)
    encoder = tokenizing.Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    fragments = st.text(max_size=5) | st.sampled_from(
        [" ", "\n", "'s", "The", *EDGE_CASE_TEXTS[1:]]
    )

    @deterministic_settings
    @given(st.lists(st.lists(fragments, max_size=12).map("".join), max_size=4))
    def assert_matches_tokenizer(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert (
                actual[i].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert encoder.by_word
    assert_matches_tokenizer()


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order_after_task_retries(
    spark, tmp_path, monkeypatch, name, end_id
):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [(10 + n, make_text(n, 40)) for n in range(60)] + [
        (2**63 - 1, make_text("long", 30_000))
    ]
    fail_first_task_attempts(monkeypatch)
    with configured(spark, NO_COALESCE_CONF):
        docs = with_clashing_columns(make_df(spark, rows[::-1]))
        store_dir = str(tmp_path)
        manifest = write_token_store(
            docs, store_dir, tokenizer_file(name), end_id, shard_tokens=500
        )
    monkeypatch.undo()
    expected = expected_token_rows(rows, end_id, name)
    assert manifest.count() == len(list(tmp_path.glob("*.bin"))) > 8
    assert_same_rows(read_token_store(spark, store_dir), expected)
    assert_same_rows(
        read_token_store(spark, store_dir, between=(4, 31)), expected[6:31]
    )


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(make_df(spark, []), str(tmp_path), tokenizer_file(), 1)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(make_df(spark, []), str(tmp_path), tokenizer_file(), 1)


def test_rejects_truncated_shard(spark, tmp_path):
    write_token_store(
        make_df(spark, [(1, "a b c")]), str(tmp_path), tokenizer_file(), 1
    )
    content = next(tmp_path.glob("*.bin")).read_bytes()
    assert len(ShardReader(pa.BufferReader(content))) == 1
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_token_offsets_query_returns_token_id_checksums(spark, corpus):
    token_rows = expected_token_rows(
        sorted(read_table_rows(corpus, "documents", "doc_id", "text")), 1
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in token_rows]
    assert_same_rows(queries.token_offsets(spark, corpus), expected)
