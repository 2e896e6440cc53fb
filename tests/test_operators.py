"""Test the generic DataFrame operators against brute-force reference results."""

import random
from collections import Counter
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.types import StructType

from shelftally.operators.days import fill_missing_days
from shelftally.operators.dedup import deduplicate_by_key, repeat_rows
from shelftally.operators.graph import connected_components, shortest_paths
from shelftally.operators.merge import (
    SchemaChanges,
    diff_schemas,
    conform_to_schema,
    union_all,
    upsert,
)
from shelftally.operators.ranking import with_running_totals, top_k, top_k_per_group
from shelftally.operators.series import asof_join, rolling_sum_by_day, with_previous_row
from tests.support import configured, day, make_df, collect_sorted_rows


def compute_shortest_distances(start, edges):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier
        } - distances.keys(), depth + 1
    return distances


def test_deduplicate_by_key_treats_null_as_a_key(spark):
    df = make_df(spark, [(1, 2), (1, 1), (1, 1), (None, 5), (None, 4)], "k int, v int")
    assert collect_sorted_rows(deduplicate_by_key(df, ["k"], ["v"])) == [
        (None, 4),
        (1, 1),
    ]


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    df = make_df(spark, [(0,), (1,), (10,), (1001,)], "n long")
    repeated_rows = collect_sorted_rows(
        repeat_rows(df, col("n"), block=10), "n", spark_partition_id()
    )
    assert Counter(n for n, _ in repeated_rows) == {1: 1, 10: 10, 1001: 1001}
    assert len({partition_id for n, partition_id in repeated_rows if n == 1001}) > 1


def test_with_previous_row_deduplicates_and_resolves_conflicts(spark):
    rows = [(1, 2, 5), (1, 1, 3), (1, 1, 3), (1, 1, 4), (2, 9, 0)]
    series_df = with_previous_row(make_df(spark, rows, "k int, t int, v int"), "k", "t")
    assert collect_sorted_rows(
        series_df, "k", "t", "v", col("previous.v").alias("before")
    ) == [
        (1, 1, 4, None),
        (1, 2, 5, 4),
        (2, 9, 0, None),
    ]


def test_asof_join_matches_strictly_earlier_rows_and_ignores_null_times(spark):
    df = make_df(spark, [(1, 1), (1, 3), (1, None), (2, 3)], "k int, t int")
    history_df = make_df(
        spark, [(1, 1, 7), (1, 1, 8), (1, 3, 9), (1, None, 6)], "k int, t int, v int"
    )
    joined_df = asof_join(df, history_df, "k", "t", ["v"])
    expected = [(1, None, None), (1, 1, None), (1, 3, 8), (2, 3, None)]
    assert collect_sorted_rows(joined_df, "k", "t", "previous.v") == expected


def test_rolling_sum_window_spans_calendar_days_not_rows(spark):
    values = {0: 1, 1: 2, 5: 4, 7: 8, 30: 16}
    df = make_df(
        spark, [(1, day(d), v) for d, v in values.items()], "k int, d date, v int"
    )
    expected = [
        (day(d), sum(v for e, v in values.items() if d - 6 <= e <= d + 1))
        for d in values
    ]
    assert (
        collect_sorted_rows(df, "d", rolling_sum_by_day("v", "k", "d", -6, 1))
        == expected
    )


def test_upsert_updates_inserts_keeps_unmatched_rows_and_uses_batch_columns(spark):
    target_df = make_df(
        spark, [(2**40, "A", 1), (2, "B", 1)], "k long, a string, b int"
    )
    batch_df = make_df(
        spark, [(2, "C", True), (3, "D", False)], "k int, a string, c boolean"
    )
    merged_df = upsert(target_df, batch_df, ["k"])
    assert collect_sorted_rows(merged_df) == [
        (2, "C", True),
        (3, "D", False),
        (2**40, "A", None),
    ]


def test_conform_to_schema_returns_null_for_missing_columns_and_failed_casts(spark):
    stored_df = make_df(spark, [(1, 0), (2**40, 0)], "a long, gone int")
    target_schema = StructType.fromDDL("new string, a int")
    assert diff_schemas(stored_df.schema, target_schema) == SchemaChanges(
        ("new",), ("gone",), ("a",)
    )
    assert not diff_schemas(
        target_schema, StructType.fromDDL("a int not null, new string")
    )
    assert collect_sorted_rows(conform_to_schema(stored_df, target_schema)) == [
        (None, None),
        (None, 1),
    ]


def test_union_all_matches_columns_by_name(spark):
    dfs = [
        make_df(spark, [(1, 2)], "a int, b int"),
        make_df(spark, [(3,), (3,)], "b int"),
    ]
    assert collect_sorted_rows(union_all(dfs)) == [(None, 3), (None, 3), (1, 2)]


def test_top_k(spark):
    df = make_df(spark, [("a", 1), ("a", 3), ("a", 2), ("b", 3)], "g string, v int")
    order_by = [desc("v"), "g"]
    assert collect_sorted_rows(top_k(df, order_by, 2, "n")) == [
        (1, "a", 3),
        (2, "b", 3),
    ]
    per_group_df = top_k_per_group(df, "g", order_by, 2, "n")
    assert collect_sorted_rows(per_group_df) == [("a", 1, 3), ("a", 2, 2), ("b", 1, 3)]


def test_running_totals_across_range_partitions_with_skewed_values(spark):
    rng = random.Random(1)
    rows = [(key, rng.choice([0, 0, rng.randrange(1000)])) for key in range(2000)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_running_totals(
            make_df(spark, rows, "k int, v long"), [desc("v"), "k"], "v"
        )
        actual = collect_sorted_rows(
            ranked_df, "rank", "k", "running_total", "grand_total"
        )
    keys, values = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    assert actual == list(
        zip(range(1, 2001), keys, accumulate(values), [sum(values)] * 2000)
    )


def test_fill_missing_days(spark):
    daily_df = make_df(spark, [(day(0), 5), (day(3), 7)], "d date, n long")
    assert collect_sorted_rows(fill_missing_days(daily_df, "d")) == list(
        zip(map(day, range(4)), [5, 0, 0, 7])
    )


def test_shortest_paths_on_a_deep_graph_with_cycles(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(22)),
        *((rng.randrange(20, 40), rng.randrange(40)) for _ in range(40)),
    ]
    seeds_df = make_df(spark, [(0, 0), (25, 25), (99, 99)], "origin int, node int")
    paths_df = shortest_paths(
        seeds_df, make_df(spark, edges * 2, "node int, next_node int")
    )
    expected = [
        (origin, *node_distance)
        for origin in (0, 25, 99)
        for node_distance in compute_shortest_distances(origin, edges).items()
    ]
    assert collect_sorted_rows(paths_df, "origin", "node", "distance") == sorted(
        expected
    )


def test_connected_components_with_long_chain_hub_and_isolated_node(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    edges = [*pairwise(chain), *((999, spoke) for spoke in range(200, 300)), (500, 500)]
    expected = (
        dict.fromkeys(chain, -100)
        | dict.fromkeys([*range(200, 300), 999], 200)
        | {500: 500}
    )
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components_df) == sorted(expected.items())
