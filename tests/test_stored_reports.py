"""Test that each report on the stored marts matches the same-named query on the raw files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftally.analytics import queries as analytics
from shelftally.ingest import queries as ingest
from shelftally.learning import queries as learning
from shelftally.models.staging import rejected_rows
from shelftally.plans import build, publishing
from shelftally.quality import queries as quality
from shelftally.reports import REPORT_NAMES, report
from shelftally.sources.inputs import Crawl, read_input
from shelftally.sources.warehouse import Warehouse
from tests.support import assert_same_table

QUERY_FUNCTIONS = {
    **vars(analytics),
    **vars(ingest),
    **vars(learning),
    **vars(quality),
    "rejected_rows": lambda spark, folder: rejected_rows(
        read_input(spark, folder, "raw_products")
    ),
}


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def marts(spark, data_dir):
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.write(read_input(spark, data_dir, "raw_products"))
    build.backfill(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def answers(request, spark, data_dir, marts):
    crawl = Crawl.read(spark, data_dir)

    def run_report_and_query(name):
        results = report(marts, name, crawl), QUERY_FUNCTIONS[name](spark, data_dir)
        # Segment numbers are arbitrary labels, so exclude them from the comparison.
        return [df.drop("segment").toArrow() for df in results]

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_report_and_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_warehouse_report_matches_raw_query(name, answers):
    assert_same_table(*answers[name].result())


def test_catalog_views_match_dataset_queries(spark, data_dir, marts):
    publishing.register_warehouse(marts)
    datasets = analytics.daily_sales_dataset, analytics.product_detail_dataset
    for view, dataset in zip(publishing.DATASET_VIEWS, datasets, strict=True):
        assert_same_table(
            spark.table(view).toArrow(), dataset(spark, data_dir).toArrow()
        )
