"""Test that streaming results match batch despite out-of-order data, duplicates and restarts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, datediff, expr, lit, when

from shelftally.functions import json_text
from shelftally.ingest.snapshot import to_raw_rows, land_crawl
from shelftally.models.dimensions import PRODUCT
from shelftally.models.staging import stage
from shelftally.models.star import RawStarSchema
from shelftally.session import materialize
from shelftally.sources.inputs import Crawl, read_input
from shelftally.sources.tables import PartitionedTable
from shelftally.streaming.crawl import CrawlHealthJob, ListingIngestJob
from shelftally.streaming.products import (
    DailyCoverageJob,
    ProductDimensionJob,
    StagedHistoryJob,
)
from shelftally.streaming.sales import FactIncrementsJob, SellerSalesJob
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    make_arrow_table,
    configured,
    make_crawl,
    day,
    make_df,
    midnight,
    capture_executed_plans,
    make_raw_df,
    make_response,
    collect_sorted_rows,
    make_raw_row,
)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Write each list of rows as a source file, then run the job with one file per micro-batch."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_job(job, *files):
        for rows in files:
            name = f"{len(list(source_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(rows, job.schema), source_dir / name)
        job.drain(job.arrivals(str(source_dir), files_per_batch=1))
        return job.result()

    return run_job


def process(job, rows, batch_id):
    job.process(job.prepare(make_df(job.spark, rows, job.schema)), batch_id)


def shuffle_into_overlapping_files(data_dir, table):
    """Randomly split a table's rows into three overlapping lists, one per source file."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    return [rows[offset::3] + rows[:20] for offset in range(3)]


def test_staged_history_deduplicates_snapshots(spark, odd, root, deliver):
    result = deliver(
        StagedHistoryJob(spark, root),
        *shuffle_into_overlapping_files(odd, "raw_products"),
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        stage(read_input(spark, odd, "raw_products")).distinct()
    )


def test_older_row_does_not_overwrite_product(spark, odd, root, deliver):
    job = ProductDimensionJob(spark, root, read_input(spark, odd, "stored_products"))
    result = deliver(job, *shuffle_into_overlapping_files(odd, "raw_products"))
    expected_df = RawStarSchema.read(spark, odd).members(PRODUCT, *PRODUCT.attributes)
    assert collect_sorted_rows(
        result.dropna().drop("last_file_day")
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        result.filter("last_file_day IS NULL"), "product_id", "sku"
    ) == [(999, "a")]


def test_fact_increments_match_backfill(spark, odd, root, deliver):
    result = deliver(
        FactIncrementsJob(spark, root),
        *shuffle_into_overlapping_files(odd, "raw_products"),
    )
    recent_previous_date = when(
        datediff("full_date", "previous_date") <= 30, col("previous_date")
    )
    columns = (
        "product_id",
        "full_date",
        recent_previous_date,
        "quantity_sold",
        "units",
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        RawStarSchema.read(spark, odd).dated_facts(), *columns
    )


@pytest.mark.parametrize("written", ["false", "old IS NOT NULL", "true"])
def test_late_snapshot_reattributes_seller_sales_after_crash(
    spark, root, deliver, written
):
    class FailingSellerSalesJob(SellerSalesJob):
        def _apply(self, changes):
            super()._apply(changes.filter(written))
            raise OSError("power cut between two writes")

    initial_df = deliver(
        SellerSalesJob(spark, root), [make_raw_row(1, 0, 10), make_raw_row(1, 2, 17)]
    )
    assert collect_sorted_rows(initial_df) == [
        (day(0), 1, 1, 0, 0),
        (day(2), 1, 1, 7, 700),
    ]
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            FailingSellerSalesJob(spark, root),
            [make_raw_row(1, 1, 15, filed=9, seller_id=2)],
        )
    assert collect_sorted_rows(deliver(SellerSalesJob(spark, root))) == [
        (day(0), 1, 1, 0, 0),
        (day(1), 2, 1, 5, 500),
        (day(2), 1, 1, 2, 200),
    ]


def test_coverage_counts_late_products_separately(spark, root, deliver):
    on_time = make_raw_row(1, 0)
    late = make_raw_row(2, 0, filed=4)
    undated = make_raw_row(3, 3000, filed=2999)
    files = [[make_raw_row(9, 0, price=0)], [on_time, undated], [late, on_time]]
    assert collect_sorted_rows(deliver(DailyCoverageJob(spark, root), *files)) == [
        (day(0), "unknown", 2, 1, 4),
        (day(3000), "unknown", 1, 0, -1),
    ]


def test_crawl_health_counts_late_and_duplicate_responses_once(spark, root, deliver):
    statuses = {0: 200, 3: None, 5: 429, 9: 500, 10: 200}
    first, *others = (
        make_response(m, 1, 1, None, s, on=6, minute=m) for m, s in statuses.items()
    )
    assert collect_sorted_rows(
        deliver(CrawlHealthJob(spark, root), others, [first, first, others[0]])
    ) == [
        (midnight(6), 4, 1, 1, 1, 0.75),
        (midnight(6).replace(minute=10), 1, 0, 0, 0, 0.0),
    ]


def test_listing_ingest_matches_batch_ingest(spark, odd, root, deliver, warehouse):
    crawl = Crawl.read(spark, odd)
    result = deliver(
        ListingIngestJob(spark, root, crawl),
        *shuffle_into_overlapping_files(odd, "page_responses"),
    )
    land_crawl(warehouse, crawl)
    assert collect_sorted_rows(to_raw_rows(result)) == collect_sorted_rows(
        warehouse.raw.read()
    )


def test_retry_adds_and_retracts_subsequent_pages(spark, root):
    job = ListingIngestJob(spark, root, make_crawl(spark, []))
    batches = [
        ([make_response(1, 1, 1, None, 500), make_response(2, 1, 2, [{"id": 8}])], []),
        ([make_response(3, 1, 1, [{"id": 7}])], [(7,), (8,)]),
        ([make_response(4, 1, 1, [])], []),
    ]
    for batch_id, (responses, expected) in enumerate(batches):
        process(job, responses, batch_id)
        assert collect_sorted_rows(job.result(), "id") == expected


def test_record_logged_by_earlier_process_is_read_unchanged(spark, root, monkeypatch):
    job = ListingIngestJob(spark, root, make_crawl(spark, []))
    process(job, [make_response(1, 1, 2, [{"id": 8, "name": "a\\b"}])], 0)
    monkeypatch.setattr(json_text, "_MARK", "another")
    process(job, [make_response(2, 1, 1, [{"id": 7}])], 1)
    assert collect_sorted_rows(job.result(), "id", "name") == [(7, None), (8, "a\\b")]


def measure_batch_rewrites(job, history, batch):
    """Return how many partitions ``batch`` rewrites per table and how many files it adds."""
    process(job, history, 0)
    files_before = set(Path(job.root).rglob("*.parquet"))
    process(job, batch, 1)
    files_after = set(Path(job.root).rglob("*.parquet"))
    partitions = {
        file.parent.relative_to(job.root) for file in files_before - files_after
    }
    return Counter(partition.parts[0] for partition in partitions), len(
        files_after - files_before
    )


@pytest.mark.parametrize(
    ("job", "row", "rewritten", "new_files"),
    [
        (
            ProductDimensionJob,
            make_raw_row(1, 3, name="renamed"),
            {"dim_product": 1},
            1,
        ),
        (FactIncrementsJob, make_raw_row(999, 2), {}, 1),
        (FactIncrementsJob, make_raw_row(1, 1, 1, filed=3), {"facts": 1}, 2),
        (SellerSalesJob, make_raw_row(1, 1, 1, filed=3), {"facts": 1}, 3),
        (SellerSalesJob, make_raw_row(1, 2, 2), {}, 0),
        (DailyCoverageJob, make_raw_row(999, 2), {}, 2),
    ],
)
def test_single_row_does_not_rewrite_other_buckets(
    spark, root, job, row, rewritten, new_files
):
    history = [
        make_raw_row(product_id, day_offset, day_offset)
        for product_id in range(60)
        for day_offset in (0, 2)
    ]
    assert measure_batch_rewrites(job(spark, root), history, [row]) == (
        rewritten,
        new_files,
    )


def test_single_retry_preserves_other_listings_and_all_fields(spark, root):
    job = ListingIngestJob(spark, root, make_crawl(spark, [], roots=range(1, 41)))
    history = [make_response(n, n, 1, [{"id": n}]) for n in range(1, 41)]
    retry = make_response(99, 7, 1, [{"id": 7, "video_url": "v"}])
    assert measure_batch_rewrites(job, history, [retry]) == (
        {"kept_pages": 1, "snapshot": 1},
        4,
    )
    assert collect_sorted_rows(job.result().dropna(subset="video_url"), "id") == [(7,)]


def capture_batch_query_plans(job, history, batch):
    """Process ``history``, then return the plans ``batch`` executes with auto-broadcast off."""
    process(job, history, 0)
    with configured(job.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return capture_executed_plans(job.spark, lambda: process(job, batch, 1))


def test_staged_history_shuffles_only_keys_and_duplicate_rows(spark, root):
    job = StagedHistoryJob(spark, root)
    batch = [
        make_raw_row(1, 0, 9),
        make_raw_row(2, 0, 3),
        make_raw_row(2, 0, 5),
        make_raw_row(3, 1, 7),
    ]
    *earlier_plans, append_plan = capture_batch_query_plans(
        job, [make_raw_row(1, 0, 4)], batch
    )
    assert not any("Window" in plan for plan in earlier_plans)
    assert "SortMergeJoin" not in append_plan and append_plan.count(" Exchange") == 1
    assert collect_sorted_rows(job.result(), "product_id", "quantity_sold") == [
        (1, 4),
        (2, 5),
        (3, 7),
    ]


def test_staged_history_resumes_from_existing_bucketed_table(spark, root):
    job = StagedHistoryJob(spark, root)
    existing_df = job.prepare(make_raw_df(spark, [make_raw_row(1, 0)])).withColumn(
        "bucket", lit(3)
    )
    PartitionedTable(spark, f"{root}/staged", ["snapshot_date", "bucket"]).append(
        existing_df
    )
    process(job, [make_raw_row(1, 0), make_raw_row(2, 0)], 1)
    assert collect_sorted_rows(job.result(), "product_id") == [(1,), (2,)]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_fact_changes_are_detected_in_one_shuffle(
    spark, root, monkeypatch, max_broadcast
):
    monkeypatch.setattr("shelftally.streaming.sales.MAX_BROADCAST_KEYS", max_broadcast)
    job = FactIncrementsJob(spark, root, buckets=1)
    history = [make_raw_row(1, 0, 10), make_raw_row(1, 2, 17), make_raw_row(2, 2, 4)]
    plans = capture_batch_query_plans(
        job, history, [make_raw_row(1, 1, 15, filed=9), history[0]]
    )
    (comparison_plan,) = [plan for plan in plans if "ObjectHashAggregate" in plan]
    assert (
        "SortMergeJoin" not in comparison_plan
        and comparison_plan.count(" Exchange") == 1
    )
    assert collect_sorted_rows(job.result()) == [
        (1, day(0), None, 10, 0),
        (1, day(1), day(0), 15, 5),
        (1, day(2), day(1), 17, 2),
        (2, day(2), None, 4, 0),
    ]


def test_seller_totals_are_updated_without_joining_existing_facts(spark, root):
    job = SellerSalesJob(spark, root)
    history = [make_raw_row(1, 0, 10), make_raw_row(1, 2, 17, price=50)]
    plans = capture_batch_query_plans(
        job, history, [make_raw_row(1, 1, 15, filed=9, seller_id=2), history[1]]
    )
    assert not any(
        "LeftOuter" in plan or "SortMergeJoin LeftSemi" in plan for plan in plans
    )
    assert collect_sorted_rows(job.result()) == [
        (day(0), 1, 1, 0, 0),
        (day(1), 2, 1, 5, 500),
        (day(2), 1, 1, 2, 100),
    ]


def test_coverage_deduplicates_within_and_across_batches_without_join(spark, root):
    job = DailyCoverageJob(spark, root)
    existing = make_raw_row(1, 0)
    late = make_raw_row(2, 0, filed=4)
    plans = capture_batch_query_plans(job, [existing], [existing, late, late])
    assert plans and not any("Join" in plan for plan in plans)
    assert collect_sorted_rows(job.result()) == [(day(0), "unknown", 2, 1, 4)]


def test_late_row_does_not_materialize_or_sort_unaffected_facts(
    spark, root, monkeypatch
):
    job = SellerSalesJob(spark, root, buckets=1)
    materialized_counts = []

    def materialize_spy(df, compression):
        materialized_counts.append(df.count())
        return materialize(df, compression)

    monkeypatch.setattr("shelftally.sources.tables.materialize", materialize_spy)
    history = [
        make_raw_row(product_id, day_offset, 5 * day_offset)
        for product_id in range(60)
        for day_offset in (0, 2)
    ]
    plans = capture_batch_query_plans(
        job, history, [make_raw_row(1, 1, 4, filed=9, seller_id=2)]
    )
    assert materialized_counts == [2]
    assert not any("SortMergeJoin" in plan for plan in plans)
    assert collect_sorted_rows(job.result()) == [
        (day(0), 1, 60, 0, 0),
        (day(1), 2, 1, 4, 400),
        (day(2), 1, 60, 596, 59_600),
    ]


def test_replace_matching_moves_existing_rows_between_partitions(spark, root):
    table = PartitionedTable(spark, root, ["part"])
    table.append(
        make_df(
            spark, [(1, 1), (2, 1), (3, 2), (4, 3), (5, 3), (6, 5)], "k int, part int"
        )
    )
    moved_df = table.read().filter("k % 2 = 1")
    table.replace_matching(
        moved_df.withColumn("part", expr("if(k = 1, 3, 4)")), moved_df
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 3),
        (2, 1),
        (3, 4),
        (4, 3),
        (5, 4),
        (6, 5),
    ]


def test_products_are_upserted_in_one_write_without_join(spark, root):
    job = ProductDimensionJob(spark, root, buckets=1)
    history = [make_raw_row(product_id, 2, name="stored") for product_id in (1, 2, 3)]
    batch = [
        make_raw_row(1, 3, name="newer"),
        make_raw_row(2, 1, name="older"),
        make_raw_row(4, 0, name="new"),
    ]
    plans = capture_batch_query_plans(job, history, batch)
    assert not any("Join" in plan for plan in plans)
    (merge_plan,) = [plan for plan in plans if "WriteFiles" in plan]
    assert merge_plan.count(" Exchange") == 2
    names = collect_sorted_rows(job.result(), "product_id", "name")
    assert names == [(1, "newer"), (2, "stored"), (3, "stored"), (4, "new")]


def test_replayed_or_empty_batch_preserves_products_and_timestamps(spark, root):
    job = ProductDimensionJob(spark, root)
    batch = [make_raw_row(1, 0), make_raw_row(2, 1)]
    product_table = PartitionedTable(spark, f"{root}/{PRODUCT.table}", ["bucket"])
    process(job, batch, 0)
    rows_before = collect_sorted_rows(product_table.read())
    process(job, batch, 0)
    process(job, [], 1)
    assert (
        len(rows_before) == 2
        and collect_sorted_rows(product_table.read()) == rows_before
    )
