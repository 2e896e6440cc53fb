"""Daily category tree snapshots, which may contain cycles and nodes with multiple parents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    when,
)

from shelftally.functions.dates import next_date_in
from shelftally.operators.days import collect_distinct_days
from shelftally.operators.graph import shortest_paths
from shelftally.operators.joins import lookup_join
from shelftally.sources.inputs import Crawl

_DAY_NODE_KEYS = ["crawl_day", "node"]


def get_valid_edges(edges: DataFrame) -> DataFrame:
    """Return edges from ``node`` to ``next_node``, excluding null and 0 child ids."""
    return edges.filter(col("id") != 0).select(
        "crawl_day", col("parent_id").alias("node"), col("id").alias("next_node")
    )


def find_leaf_categories(crawl: Crawl, days: list[date] | None = None) -> DataFrame:
    """Return the leaf categories, whose listings are counted, for each of ``days``.

    A category reachable from a root is a leaf if its lookup failed, in which case its children are
    not traversed, or if the lookup returned no children. ``days`` defaults to those with responses.
    """
    days = crawl.days if days is None else days
    crawl = crawl.on(*days)
    crawl_day = explode(lit(days).cast("array<date>")).alias("crawl_day")
    # Search per root so that the frontier isn't already partitioned by node. Spark can then split
    # the children of a skewed category across several tasks.
    seeds = crawl.roots.select(crawl_day, "root_id", col("root_id").alias("node"))
    failed = crawl.failed.select("crawl_day", col("id").alias("node"))
    parents = crawl.edges.select("crawl_day", col("parent_id").alias("node"))
    traversable_edges = get_valid_edges(crawl.edges).join(
        failed, _DAY_NODE_KEYS, "left_anti"
    )
    by_category = (
        shortest_paths(seeds, traversable_edges, scope=["crawl_day"])
        .unionByName(failed.withColumn("failed", lit(True)), allowMissingColumns=True)
        .unionByName(parents.withColumn("parent", lit(True)), allowMissingColumns=True)
        .groupBy("crawl_day", col("node").alias("category_id"))
    )
    reason = when(count("failed") > 0, "failed").when(count("parent") == 0, "childless")
    return by_category.agg(
        F.min("distance").alias("depth"), reason.alias("reason")
    ).dropna()


def build_category_closure(edges: DataFrame) -> DataFrame:
    """Build a daily closure table pairing each category with itself and all its descendants."""
    edges = get_valid_edges(edges)
    nodes = edges.select("crawl_day", explode(array("node", "next_node")).alias("node"))
    seeds = nodes.distinct().withColumn("ancestor_id", col("node"))
    return shortest_paths(seeds, edges, scope=["crawl_day"]).select(
        "crawl_day", "ancestor_id", col("node").alias("descendant_id"), "distance"
    )


def detect_parent_changes(edges: DataFrame) -> DataFrame:
    """Return the categories whose parents changed since the previous crawl."""
    day = col("crawl_day")
    days = collect_distinct_days(edges, "crawl_day")
    # An edge is on the old side of the next crawl's diff and on the new side of its own crawl's
    # diff. The first crawl has no diff.
    comparison_days = array(next_date_in(day, days), when(day.isin(*days[1:]), day))
    category_keys = ["crawl_day", "category_id"]
    edge_diff = (
        get_valid_edges(edges)
        .select(
            "node", "next_node", posexplode(comparison_days).alias("side", "crawl_day")
        )
        .filter(day.isNotNull())
        .groupBy("crawl_day", col("next_node").alias("category_id"), "node")
        .agg((F.min("side") == 0).alias("old"), (F.max("side") == 1).alias("new"))
    )
    changed = (
        edge_diff.filter(col("old") != col("new")).select(*category_keys).distinct()
    )

    def concat_parent_ids(side: str) -> Column:
        ids = sort_array(collect_list(when(col(side), col("node"))))
        return when(bool_or(side), array_join(ids.cast("array<string>"), ","))

    kind = (
        when(~bool_or("old"), "added")
        .when(~bool_or("new"), "removed")
        .otherwise("moved")
    )
    # Filter first so that parent ids are collected only for changed categories.
    return (
        lookup_join(edge_diff, changed, category_keys, "left_semi")
        .groupBy(*category_keys)
        .agg(
            kind.alias("change_kind"),
            concat_parent_ids("old").alias("old_parents"),
            concat_parent_ids("new").alias("new_parents"),
        )
    )
