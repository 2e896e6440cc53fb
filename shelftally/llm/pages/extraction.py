"""Spark jobs that infer a wrapper per host and apply it to the host's pages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
)

from shelftally.llm.documents import sanitize_text
from shelftally.llm.pages.content import extract_article_text
from shelftally.llm.pages.markup import parse
from shelftally.llm.pages.wrappers import Node, merge, prune
from shelftally.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_bytes
from shelftally.session import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_LANES_PER_HOST = 256
_MAX_WRAPPER_SLOTS = 2000
_EXPRESSION_SCHEMA = "host string, shape long, wrapper string"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``wrappers`` can come from an earlier crawl; by default they are inferred from
    ``pages``. If a host has only one page or no wrapper, extraction uses only the page's own
    markup. Null or empty HTML produces empty text, and duplicate rows produce identical text.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages))
    html_df = pages.select(
        "page_id", "url", extract_host(col("url")), sanitize_text("html").alias("html")
    )
    text = make_text_udf(_extract_texts, "string")("html", "wrapper").alias("text")
    extracted_df = html_df.join(wrappers, "host", "left").select("page_id", "url", text)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` (serialized by ``Node.to_json``) per ``host`` by aligning its pages.

    Pages with the same shape are combined map-side. To handle skew, each host's distinct shapes
    are merged in two stages: within hash buckets (the ``lane`` column), then across buckets. Each
    task therefore processes only a fraction of a large host's shapes. The merge order is fixed, so
    the result is deterministic. Pages without a host are unrelated and get no wrapper.
    """
    html_df = pages.select(
        extract_host(col("url")), sanitize_text("html").alias("html")
    )
    shapes_df = map_batches(
        html_df.filter(col("host") != ""), _combine_by_shape, _EXPRESSION_SCHEMA
    )
    partial_wrappers_df = _merge_by(shapes_df, pmod("shape", lit(_LANES_PER_HOST)))
    return _merge_by(partial_wrappers_df, lit(0)).select("host", "wrapper")


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname, or an empty string if the URL is null or has no host."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1)).alias("host")


def _combine_by_shape(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "html"):
        trees: dict[tuple[str, int], Node] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            tree = parse(html).tree
            key = host, xxhash.xxh3_64_intdigest(str(tree).encode()) >> 1
            trees[key] = _merge_same_shape(trees[key], tree) if key in trees else tree
        yield _to_expression_batch((*key, tree) for key, tree in trees.items())


def _merge_by(expressions: DataFrame, bucket: Column) -> DataFrame:
    partitioned_df = expressions.withColumn("lane", bucket.cast("long")).repartition(
        "host", "lane"
    )
    sorted_df = partitioned_df.sortWithinPartitions("host", "lane", "shape")
    return map_batches(sorted_df, _merge_lanes, _EXPRESSION_SCHEMA)


def _merge_lanes(batches: Batches) -> Batches:
    """Incrementally merge the sorted expressions for each host and bucket.

    The bucket ID (``lane``) becomes the output's ``shape``.
    """
    rows = (
        row
        for batch in rebatch_by_bytes(batches, "wrapper")
        for row in batch.to_pylist()
    )
    for (host, bucket), bucket_rows in groupby(rows, itemgetter("host", "lane")):
        shapes = (
            reduce(
                _merge_same_shape,
                (Node.from_json(row["wrapper"]) for row in shape_rows),
            )
            for _, shape_rows in groupby(bucket_rows, itemgetter("shape"))
        )
        wrapper = reduce(
            lambda acc, tree: prune(merge(acc, tree), _MAX_WRAPPER_SLOTS), shapes
        )
        yield _to_expression_batch([(host, bucket, prune(wrapper, _MAX_WRAPPER_SLOTS))])


def _merge_same_shape(ours: Node, theirs: Node) -> Node:
    """Merge two expressions with the same shape. Order-independent and needs no alignment."""
    for node, other in zip(ours.walk(), theirs.walk()):
        if node.slot:
            node.slot = node.slot.plus(other.slot)
    return ours


def _to_expression_batch(rows: Iterable[tuple[str, int, Node]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {"host": host, "shape": shape, "wrapper": tree.to_json()}
            for host, shape, tree in rows
        ]
    )


_load_wrapper = lru_cache(maxsize=256)(Node.from_json)


def _extract_texts(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    texts = [
        extract_article_text(
            parse(html), _load_wrapper(wrapper) if wrapper else Node("html")
        )
        for html, wrapper in zip(htmls.to_pylist(), wrappers.to_pylist())
    ]
    return pa.array(texts, htmls.type)
