"""Near-duplicate clustering of documents by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from shelftally.llm.byte_index import find_spanning_edges
from shelftally.llm.documents import (
    document_key,
    drop_documents,
    select_one_per_key,
    sanitize_text,
)
from shelftally.llm.simhash import text_fingerprint
from shelftally.operators.graph import connected_components
from shelftally.operators.joins import lookup_join
from shelftally.session import materialize


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) per row.

    Clusters are the connected components of the graph linking fingerprints that differ by at most
    ``max_distance`` bits. Null, empty and blank texts have fingerprint 0, so they share a cluster.
    Duplicate rows also share a cluster. ``component_id`` is null only if all ids in the cluster
    are null.
    """
    clusters = _with_cluster_representatives(docs, shingle_words, max_distance)
    return clusters.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns.

    Ties on id are broken by row content, so the result is deterministic.
    """
    clusters = _with_cluster_representatives(docs, shingle_words, max_distance)
    is_representative = (col("key") == col("leader")).alias("leads")
    key_counts = clusters.groupBy("key", is_representative).agg(
        count("*").alias("n_rows")
    )
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("n_rows") > 1)))
    unique_docs = drop_documents(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("leads")
    return (
        unique_docs
        if tied_keys.isEmpty()
        else unique_docs.union(select_one_per_key(docs, tied_keys))
    )


def _with_cluster_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and cluster representative's key (``leader``)."""
    fingerprint = text_fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select(document_key(), fingerprint))
    # Identical fingerprints are combined map-side, so exact duplicates add no indexing cost.
    sort_key = struct(col("key.doc_id").isNull().alias("no_id"), "key")
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(find_spanning_edges(nodes, max_distance))
    connected_nodes = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_mins = connected_nodes.groupBy("component").agg(
        F.min("first").alias("first_of_class")
    )
    assignments = lookup_join(
        connected_nodes.drop("first"), component_mins, "component"
    )
    representatives = nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("first_of_class", "first")["key"].alias("leader")
    )
    return lookup_join(doc_fingerprints, representatives, "fingerprint")
