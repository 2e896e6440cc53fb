"""Tests for tokenizers, chunked token counts, the wavelet matrix and the token store."""

import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelftally.llm import queries, tokenizer
from shelftally.llm.token_counts import count_tokens
from shelftally.llm.token_store import Shard, TokenStore
from shelftally.llm.tokenizer import JsonEncoder, TokenizerFile
from shelftally.llm.wavelet import WaveletMatrix
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import configured, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [*" \n\t\r,.'s1Éİß字😀\u0301\u00a0\u2003\u3000\x85\x1c\u180e"]
FRAGMENTS += [" the", "re", "<|endoftext|>"]
ANY_FRAGMENT = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(ANY_FRAGMENT, max_size=30).map("".join)


@cache
def library(name):
    content = TokenizerFile.read(name).content
    if name == PIECES:
        return lambda text, sp=SentencePieceProcessor(model_proto=content): sp.encode(
            text or ""
        )
    hf_tokenizer = Tokenizer.from_buffer(content)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(tokenizer_file, texts):
    ids, offsets = tokenizer_file.encoder().encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer_file = TokenizerFile.read(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=5))
    @example(["İ,", "a\u00a0  b", "a  <|endoftext|>"])
    def assert_ids_match(texts):
        assert encode_texts(tokenizer_file, texts) == [
            library(name)(text) for text in texts
        ]

    assert_ids_match()


def test_word_cache_overflow_and_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_WORDS", 100)
    monkeypatch.setattr(tokenizer, "_CACHE_SLOTS", 64)
    encoder = JsonEncoder(TokenizerFile.read(BYTES).content)
    for text in map(prose, [1, 2, 3, 1, 2, 3]):
        assert encoder.encode(pa.array([text]))[0].tolist() == library(BYTES)(text)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(TokenizerFile.read(BYTES).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree."
    content = json.dumps(config).encode()
    expected = Tokenizer.from_buffer(content).encode(text).ids
    assert encode_texts(TokenizerFile(".json", content), [text]) == [expected]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = np.random.default_rng(0)
    long_word = f"{prose(1, 400)} {'ab' * 150} {prose(2, 400)}"
    texts = [
        prose(3, 900),
        long_word,
        "a" * 5000,
        " " * 900 + "x",
        "7" * 700,
        "<|endoftext|>" * 60,
    ]
    texts += (
        ["".join(rng.choice(FRAGMENTS, 400)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + texts[:1]
    )
    counts = collect_by_id(
        count_tokens(documents(spark, texts), TokenizerFile.read(name), 200, 96)
    )
    for doc_id, text in enumerate(texts):
        assert counts[doc_id]["n_tokens"] == len(library(name)(text))
        assert counts[doc_id]["n_bytes"] == len((text or "").encode())
    assert (
        counts[0]["n_chunks"]
        > 10 * counts[1]["n_chunks"]
        > 10 * counts[2]["n_chunks"]
        == 10
    )


def test_token_counts_on_sample_data(spark, sample_dir, sample_texts):
    counts = collect_by_id(queries.token_counts(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        n_tokens = len(library(BYTES)(text))
        assert counts[doc_id]["n_tokens"] == n_tokens
        assert counts[doc_id]["over_limit"] == (n_tokens > 1024)
    assert any(row["n_chunks"] > 1 for row in counts.values())


@pytest.mark.parametrize(
    ("length", "n_symbols"),
    [(1, 1), (512, 1), (512, 2), (1000, 5), (5000, 256), (150_000, 90_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, n_symbols):
    rng = np.random.default_rng(length)
    tokens = 3 * rng.integers(n_symbols, size=length)
    matrix = WaveletMatrix.build(tokens)
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)), tokens)
    for token in [1, *tokens[:10].tolist()]:
        start, stop = sorted(rng.integers(length + 1, size=2))
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.count(token, start, stop) == np.count_nonzero(
            tokens[start:stop] == token
        )


def test_token_store_reads_counts_and_searches_across_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(i, 150) for i in range(20)),
        prose("long", 20_000),
    ]
    rows = [(100 - i, text) for i, text in enumerate(texts)] + [
        (None, "no id"),
        (7, "x"),
        (7, "x"),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        path = str(tmp_path / "shards")
        store = TokenStore.write(
            documents(spark, rows), path, TokenizerFile.read(WORDS), 2, 500
        )

    stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        ids = [*library(WORDS)(text), 2]
        expected.append((len(stream), doc_id, len(ids), np.array(ids, "<u4").tobytes()))
        stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    assert (
        collect_sorted_rows(store.documents(), "start", "doc_id", "n_tokens", "ids")
        == expected
    )

    tokens = [token for token, _, _ in stream]
    target = tokens[900]
    matches = [
        (i, doc_id, offset)
        for i, (t, doc_id, offset) in enumerate(stream)
        if t == target
    ]
    assert collect_sorted_rows(store.occurrences(target)) == matches
    assert collect_sorted_rows(store.count([target, 60_000])) == [
        (target, len(matches)),
        (60_000, 0),
    ]
    start = len(tokens) - 3000
    assert (
        collect_sorted_rows(store.tokens_between(start, 10**9))
        == list(enumerate(tokens))[start:]
    )

    shard_rows = [
        pq.read_table(file).to_pylist() for file in Path(path).glob("*.parquet")
    ]
    assert len(shard_rows) > 8
    assert sum(Shard.from_row(row).tokens.length for [row] in shard_rows) == len(tokens)


def test_token_shards_on_sample_data(spark, sample_dir, sample_texts):
    start, expected = 0, []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*library(WORDS)(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_rows(queries.token_shards(spark, sample_dir)) == expected
