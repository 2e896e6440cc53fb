"""Exact token counts, with large texts encoded in overlapping chunks across the cluster.

Adjacent chunks both encode their overlap. They are merged at the first shared boundary in the
overlap that the tokenizer guarantees no token can cross. If an overlap has no such boundary, the
text is re-chunked with wider overlaps until, in the worst case, it fits in a single chunk.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    sha2,
    try_element_at,
    when,
)

from shelftally.llm.documents import sanitize_text
from shelftally.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_bytes
from shelftally.llm.tokenizer import TokenizerFile
from shelftally.operators.merge import union_all
from shelftally.session import materialize

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = "digest string, start long, is_last boolean, text string"
_ENCODED_CHUNK_SCHEMA = (
    "digest string, start long, is_last boolean, n_tokens long,"
    " head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (chunks merged).

    ``n_tokens`` matches the result of tokenizing the whole text, regardless of ``chunk_chars`` and
    ``overlap`` (both in code points). Null and empty texts have zero bytes and tokens. Duplicate
    rows are preserved, but identical large texts are encoded only once.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    needs_chunking = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)

    count_udf = make_text_udf(
        partial(_count_tokens_unchunked, tokenizer=tokenizer), "bigint"
    )
    unchunked_counts = texts.filter(~needs_chunking).select(
        "doc_id",
        "n_bytes",
        count_udf("text").alias("n_tokens"),
        lit(1).cast("long").alias("n_chunks"),
    )

    large_texts = materialize(
        texts.filter(needs_chunking).withColumn("digest", sha2("text", 256))
    )
    pending, aligned_counts = large_texts, []
    while not pending.isEmpty():
        counts = materialize(
            _merge_chunk_counts(
                _chunk_and_encode(pending, tokenizer, chunk_chars, overlap)
            )
        )
        aligned_counts.append(counts.filter("aligned"))
        pending = large_texts.join(
            counts.filter(~col("aligned")), "digest", "left_semi"
        )
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap)
    if not aligned_counts:
        return unchunked_counts
    return unchunked_counts.union(
        large_texts.join(union_all(aligned_counts), "digest").select(
            unchunked_counts.columns
        )
    )


def _chunk_and_encode(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    split = partial(_split_into_chunks, chunk_chars=chunk_chars, overlap=overlap)
    # This shuffle distributes a text's chunks across tasks and deduplicates identical texts.
    chunks = map_batches(
        texts.select("digest", "text"), split, _CHUNK_SCHEMA
    ).distinct()
    encode = partial(_encode_chunks, tokenizer=tokenizer, overlap=overlap)
    return map_batches(chunks, encode, _ENCODED_CHUNK_SCHEMA)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate counts by ``digest``. ``n_tokens`` is valid only if all chunks are ``aligned``."""
    window_spec = Window.partitionBy("digest").orderBy("start")
    chunks = chunks.withColumn("next_head", lead("head").over(window_spec))
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Count this chunk's tokens before the boundary, minus the next one's, to avoid double counting.
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    chunk_tokens = when(col("is_last"), col("n_tokens")).otherwise(net_tokens)
    return chunks.groupBy("digest").agg(
        every(chunk_tokens.isNotNull()).alias("aligned"),
        F.sum(chunk_tokens).alias("n_tokens"),
        count("*").alias("n_chunks"),
    )


def _count_tokens_unchunked(texts: pa.Array, tokenizer: TokenizerFile) -> pa.Array:
    _, offsets = tokenizer.encoder().encode(texts)
    return pa.array(np.diff(offsets))


def _split_into_chunks(batches: Batches, chunk_chars: int, overlap: int) -> Batches:
    for batch in rebatch_by_bytes(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "digest": row["digest"],
                    "start": start,
                    "is_last": start + chunk_chars >= len(row["text"]),
                    "text": row["text"][start : start + chunk_chars],
                }
                for row in batch.to_pylist()
                for start in range(
                    0, max(len(row["text"]) - overlap, 1), chunk_chars - overlap
                )
            ]
        )


def _encode_chunks(batches: Batches, tokenizer: TokenizerFile, overlap: int) -> Batches:
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    for batch in rebatch_by_bytes(batches):
        counts, heads, tails = [], [], []
        for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
            overlap_ranges = range(overlap), range(len(text) - overlap, len(text))
            n_tokens, (head, tail) = tokenizer.encoder().encode_chunk(
                text, overlap_ranges
            )
            counts.append(n_tokens)
            heads.append(
                [
                    (start + offset, tokens_before)
                    for offset, tokens_before in head.items()
                ]
            )
            tails.append(
                [
                    (start + offset, tokens_before)
                    for offset, tokens_before in tail.items()
                ]
            )
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(counts, pa.int64()))
            .append_column("head", pa.array(heads, boundary_map_type))
            .append_column("tail", pa.array(tails, boundary_map_type))
        )
