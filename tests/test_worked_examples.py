"""Test each report on a small synthetic dataset against hand-calculated results.

Day 0 is a Monday. ``SHOP_TABLES`` covers gaps of exactly 30 and 31 days, a tie in units sold, a
sales counter that becomes null, recovers and decreases, a product with exactly 80% of total
revenue, a delivery surrogate key collision, three IDs for one brand, a duplicate row, an undated
fact and a zero-price product.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from shelftally.analytics import queries as analytics
from shelftally.ingest import queries as ingest
from shelftally.learning import queries as learning
from shelftally.plans import queries as plans
from shelftally.quality import queries as quality
from shelftally.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    make_arrow_table,
    day,
    make_response,
    collect_sorted_rows,
    make_raw_row,
)

D0, D1, D5, D31, D32 = map(day, (0, 1, 5, 31, 32))
MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)

SELLER_ANN = {"seller_id": 1, "seller_name": "Ann"}
SELLER_BOB = {
    "seller_id": 2,
    "seller_name": "Bob",
    "order_route": "a",
    "freeship_campaign": "bc",
}
LAMP = SELLER_ANN | {
    "name": "lamp",
    "brand_id": 10.0,
    "brand_name": "Acme",
    "is_verified": 1,
}
LAMP |= {"primary_category_path": "1/2", "order_route": "ab", "freeship_campaign": "c"}
DISCOUNTED_LAMP = LAMP | {
    "name": "lamp 2",
    "price": 50,
    "discount": 50,
    "discount_rate": 50,
}
MUG = SELLER_BOB | {
    "name": "mug",
    "price": 10,
    "brand_name": "acme",
    "primary_category_path": "1/3",
}
PEN = SELLER_BOB | {"name": "pen", "price": 20, "brand_id": 30.0, "brand_name": "Acme"}
PEN |= {"primary_category_path": "4"}
RAW_STRING_ROW = {"seller_id": "1", "price": "9", "file_day": D0}

SHOP_TABLES = {
    "raw_products": [
        *(
            make_raw_row(1, day_offset, counter, **LAMP)
            for day_offset, counter in [(0, 10), (1, 14), (1, 14)]
        ),
        *(
            make_raw_row(1, day_offset, counter, **DISCOUNTED_LAMP)
            for day_offset, counter in [(31, 20), (32, 22)]
        ),
        *(
            make_raw_row(2, day_offset, counter, **MUG)
            for day_offset, counter in [(0, 5), (1, 9), (32, 50)]
        ),
        *(
            make_raw_row(3, day_offset, counter, **PEN)
            for day_offset, counter in [(0, 6), (1, None), (5, 8), (32, 7)]
        ),
        make_raw_row(4, 1, 3, extracted_at="19700101", **SELLER_ANN),
        make_raw_row(5, 0, price=0, **SELLER_ANN),
    ],
    "raw_products_text": [
        RAW_STRING_ROW
        | {"id": "1", "quantity_sold": "99", "extracted_at": "2026-03-02 23:00:00"},
        RAW_STRING_ROW | {"id": "7", "quantity_sold": "5", "extracted_at": "20260302"},
        RAW_STRING_ROW
        | {"id": "7", "quantity_sold": "4", "extracted_at": "2026-03-02 08:00:00"},
    ],
    "crawl_roots": [(1, "root"), (7, "childless root")],
    "category_edges": [
        *((*edge, D0) for edge in [(1, 2), (1, 4), (1, None), (1, 0)]),
        *((*edge, D1) for edge in [(1, 2), (1, 3), (3, 1), (9, 1), (9, 2)]),
    ],
    "failed_categories": [(4, D0)],
    "page_responses": [
        make_response(1, 2, 1, [{"id": 1}, {"id": 2}]),
        make_response(2, 4, 1, [{"id": 2, "x": 1}]),
        make_response(3, 2, 1, [{"id": 1, "x": "a"}], on=1),
    ],
}

# Five products each sell one unit a day. Day 8 has exactly 80% coverage and 60% of the usual
# revenue; day 9 is lower on both.
DECLINING_COVERAGE_TABLES = {
    "raw_products": [
        *(
            make_raw_row(product_id, day_offset, day_offset)
            for product_id in range(5)
            for day_offset in range(8)
        ),
        *(
            make_raw_row(product_id, 8, counter)
            for product_id, counter in enumerate([8, 8, 8, 7])
        ),
        *(
            make_raw_row(product_id, 9, counter)
            for product_id, counter in enumerate([9, 9, 8])
        ),
    ]
}

# In week two, one product sells more at a higher price, one stops selling and two start selling.
TWO_WEEK_TABLES = {
    "raw_products": [
        make_raw_row(product_id, day_offset, counter, price=price)
        for product_id, snapshots in {
            1: [(0, 0, 10), (7, 3, 10), (14, 8, 12)],
            2: [(0, 0, 5), (7, 2, 5)],
            3: [(7, 0, 7), (14, 2, 7)],
            4: [(7, 0, 3), (14, 1, 3)],
        }.items()
        for day_offset, counter, price in snapshots
    ]
}

# In category "a", quadrupling the price divides (1 + units) by four. In "b", the price is constant.
PRICE_INCREASE_TABLES = {
    "raw_products": [
        make_raw_row(
            product_id, day_offset, counter, price=price, primary_category_path=path
        )
        for product_id, path, prices in [(1, "a", (10, 10, 40)), (2, "b", (10, 10, 10))]
        for day_offset, (counter, price) in enumerate(zip((1, 4, 4), prices))
    ]
}


class Example(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"
    tables: dict = SHOP_TABLES


EXAMPLES = {
    analytics.today_totals: Example("*", [(D32, 2, 100)]),
    analytics.sales_growth: Example(
        "*",
        [
            (D0, None, 0, 0, None, None, None, None),
            (D1, D0, 8, 440, 8, 440, None, None),
            (D5, D1, 8, 160, 0, -280, 0.0, -280 / 440),
            (D31, D5, 6, 300, -2, 140, -0.25, 0.875),
            (D32, D31, 2, 100, -4, -200, -4 / 6, -200 / 300),
        ],
    ),
    analytics.sales_breakdown: Example(
        "*",
        [
            (None, "unknown", "unknown", "Ann", 0, 0),
            (D1, "1", "Acme", "Ann", 4, 400),
            (D1, "1", "acme", "Bob", 4, 40),
            (D1, "4", "Acme", "Bob", 0, 0),
        ],
        f"full_date IS NULL OR full_date = '{D1}'",
    ),
    analytics.verified_revenue_share: Example(
        "*", [(False, 12, 200, 0.2), (True, 12, 800, 0.8)]
    ),
    analytics.delivery_sales_mix: Example(
        "is_weekend order_route freeship_campaign product_days units_sold revenue revenue_share",
        [
            (False, "a", "bc", 6, 4, 40, 40 / 840),
            (False, "ab", "c", 4, 12, 800, 800 / 840),
            (True, "a", "bc", 1, 8, 160, 1.0),
        ],
    ),
    analytics.top_product_days: Example(
        "*",
        [
            (1, D5, 3, "pen", 8, 160),
            (2, D31, 1, "lamp 2", 6, 300),
            (3, D1, 1, "lamp 2", 4, 400),
            (4, D1, 2, "mug", 4, 40),
            (5, D32, 1, "lamp 2", 2, 100),
            (6, D0, 1, "lamp 2", 0, 0),
            (12, None, 4, "unknown", 0, 0),
        ],
        "sales_rank NOT BETWEEN 7 AND 11",
    ),
    analytics.top_products: Example(
        "*",
        [
            (1, 1, "lamp 2", 12, 800, 800 / 12),
            (2, 3, "pen", 8, 160, 20.0),
            (3, 2, "mug", 4, 40, 10.0),
            (4, 4, "unknown", 0, 0, None),
        ],
    ),
    analytics.top_sellers: Example(
        "*", [(1, 1, "Ann", 12, 800), (2, 2, "Bob", 12, 200)]
    ),
    analytics.top_brands: Example(
        "sales_rank brand_name units_sold estimated_revenue",
        [(1, "Acme", 20, 960), (2, "acme", 4, 40), (3, "unknown", 0, 0)],
    ),
    analytics.top_categories: Example(
        "category_level sales_rank category units_sold estimated_revenue",
        [
            (1, 1, "1", 16, 840),
            (1, 2, "4", 8, 160),
            (1, 3, "unknown", 0, 0),
            (2, 1, "2", 12, 800),
            (2, 2, "3", 4, 40),
        ],
    ),
    analytics.trending_products: Example(
        "trend_rank product_id units_this_week units_last_week units_gain",
        [(1, 1, 5, 3, 2), (2, 3, 2, 0, 2), (3, 4, 1, 0, 1)],
        tables=TWO_WEEK_TABLES,
    ),
    analytics.product_revenue_classes: Example(
        "*",
        [
            (1, 800, 1, 800, "A"),
            (2, 40, 3, 1000, "C"),
            (3, 160, 2, 960, "B"),
            (4, 0, 4, 1000, "C"),
        ],
    ),
    analytics.weighted_price_trend: Example(
        "full_date units_sold weighted_price weighted_price_whole",
        [(D0, 0, None, None), (day(7), 5, 8.0, 8), (day(14), 8, 9.625, 9)],
        tables=TWO_WEEK_TABLES,
    ),
    analytics.price_changes: Example("*", [(1, D31, 100, 50, -0.5, 0, 8)]),
    analytics.discount_band_sales: Example(
        "*",
        [
            ("1", 0, 5, 2, 8, 440, 0),
            ("1", 50, 2, 1, 8, 400, 400),
            ("4", 0, 4, 1, 8, 160, 0),
            ("unknown", 0, 1, 1, 0, 0, 0),
        ],
    ),
    analytics.revenue_bridge: Example(
        "*", [("unknown", 40, 20, 10, 17, -10, 77)], tables=TWO_WEEK_TABLES
    ),
    analytics.coverage_rate: Example(
        "*",
        [
            (D0, 3, 5, 0.6),
            (D1, 3, 5, 0.6),
            *((day(n), 0, 5, 0.0) for n in (2, 3, 4)),
            (D5, 1, 5, 0.2),
        ],
        f"full_date <= '{D5}'",
    ),
    analytics.coverage_revenue_alerts: Example(
        "*",
        [
            (day(6), 5, 500, None, None, False, False),
            (day(7), 5, 500, 5, 500, False, False),
            (day(8), 4, 300, 5, 500, False, False),
            (day(9), 3, 200, 5, 500, True, True),
        ],
        f"full_date > '{D5}'",
        DECLINING_COVERAGE_TABLES,
    ),
    analytics.catalog_churn: Example(
        "*",
        [
            (D0, 3, 3, 0, 0, 0),
            (D1, 3, 0, 3, 0, 0),
            (D5, 1, 0, 1, 0, 2),
            (D31, 1, 0, 0, 1, 1),
            (D32, 3, 0, 1, 2, 0),
        ],
    ),
    analytics.crawl_gaps: Example(
        "*",
        [
            (1, D1, D31, 29, 6, 6, False),
            (2, D1, D32, 30, 41, 0, True),
            (3, D1, D5, 3, 8, 8, False),
            (3, D5, D32, 26, -1, 0, False),
        ],
    ),
    analytics.strict_daily_sales: Example(
        "*",
        [
            (D0, 0, 0, 0, 0, 0),
            (D1, 3, 8, 440, 0, 0),
            (D5, 0, 0, 0, 8, 160),
            (D31, 0, 0, 0, 6, 300),
            (D32, 1, 2, 100, 0, 0),
        ],
    ),
    analytics.gap_spread_sales: Example(
        "*",
        [
            (D1, 1, 4, 400),
            (D1, 2, 4, 40),
            *((day(n), 2, 2, 40) for n in range(2, 6)),
            *((day(n), 1, 1, 50) for n in range(26, 32)),
            (D32, 1, 2, 100),
        ],
    ),
    analytics.counter_reconciliation: Example(
        "*", [(1, 4, 10, 22, 12, 0, 0), (2, 3, 5, 50, 4, 41, 0), (3, 4, 6, 7, 8, 0, 7)]
    ),
    analytics.counter_anomalies: Example(
        "*",
        [
            (3, D1, "vanished", 6, 0, 0, 0, 0),
            (3, D5, "rebound", 0, 8, 8, 6, 120),
            (3, D32, "fell", 8, 7, 0, 0, 0),
        ],
    ),
    analytics.corrected_daily_sales: Example(
        "*",
        [
            (D0, 0, 0, 0, 0, 0),
            (D1, 8, 440, 0, 8, 440),
            (D5, 8, 160, 1, 2, 40),
            (D31, 6, 300, 0, 6, 300),
            (D32, 2, 100, 0, 2, 100),
        ],
    ),
    analytics.product_rolling_sales: Example(
        "*",
        [
            (1, D1, 4, 4, 400, 2, 100.0),
            (1, D31, 6, 6, 300, 1, 50.0),
            (1, D32, 8, 8, 400, 2, 50.0),
            (3, D1, 0, 0, 0, 2, None),
            (3, D5, 8, 8, 160, 3, 20.0),
            (3, D32, 0, 8, 160, 2, 20.0),
        ],
        f"product_id <> 2 AND full_date > '{D0}'",
    ),
    analytics.sales_cube: Example(
        "month_start seller_id units_sold revenue active_products",
        [
            (None, None, 24, 1000, 3),
            (None, 1, 12, 800, 1),
            (None, 2, 12, 200, 2),
            (MARCH, None, 16, 600, 3),
            (MARCH, 1, 4, 400, 1),
            (MARCH, 2, 12, 200, 2),
            (APRIL, None, 8, 400, 1),
            (APRIL, 1, 8, 400, 1),
            (APRIL, 2, 0, 0, 0),
        ],
        "category_level_1 IS NULL AND is_verified IS NULL",
    ),
    analytics.fact_product_daily: Example(
        "full_date is_observed last_seen_date days_since_last_seen quantity_sold daily_units",
        [
            (D0, True, D0, 0, 6, None),
            (D1, True, D1, 0, 0, 0),
            *((day(1 + n), False, D1, n, 0, None) for n in (1, 2, 3)),
            (D5, True, D5, 0, 8, None),
        ],
        f"product_id = 3 AND full_date <= '{D5}'",
    ),
    analytics.product_attribute_history: Example(
        "product_id version_number name valid_from valid_to observations",
        [
            (1, 1, "lamp", D0, D31, 2),
            (1, 2, "lamp 2", D31, None, 2),
            (2, 1, "mug", D0, None, 3),
            (3, 1, "pen", D0, None, 4),
            (5, 1, "unknown", D0, None, 1),
        ],
    ),
    analytics.daily_sales_dataset: Example(
        "product_id day_of_week is_weekend brand_name seller_name order_route revenue_estimate",
        [
            (1, "Friday", False, "Acme", "Ann", "ab", 100),
            (1, "Thursday", False, "Acme", "Ann", "ab", 300),
            (1, "Tuesday", False, "Acme", "Ann", "ab", 400),
            (2, "Tuesday", False, "acme", "Bob", "a", 40),
            (3, "Saturday", True, "Acme", "Bob", "a", 160),
            (4, None, None, "unknown", "Ann", "unknown", 0),
        ],
        "revenue_estimate > 0 OR full_date IS NULL",
    ),
    analytics.product_detail_dataset: Example(
        "quantity_sold product_name brand_id seller_name primary_category_path price"
        " revenue_estimate",
        [
            (10, "lamp 2", 10, "Ann", "1/2", 100, 0),
            (14, "lamp 2", 10, "Ann", "1/2", 100, 400),
            (20, "lamp 2", 10, "Ann", "1/2", 50, 300),
            (22, "lamp 2", 10, "Ann", "1/2", 50, 100),
        ],
        "product_id = 1",
    ),
    analytics.category_subtree_sales: Example(
        "*",
        [
            (1, 3, 2, 16, 840),
            (2, 1, 1, 12, 800),
            (3, 3, 2, 16, 840),
            (9, 4, 2, 16, 840),
        ],
    ),
    analytics.brand_identity_groups: Example(
        "canonical_brand_id group_size", [(10, 3)] * 3
    ),
    learning.price_elasticity: Example(
        "*",
        [("a", 2, 1, pytest.approx(-1)), ("b", 2, 1, None)],
        tables=PRICE_INCREASE_TABLES,
    ),
    ingest.category_closure: Example(
        "ancestor_id descendant_id distance",
        [(3, 1, 1), (3, 2, 2), (3, 3, 0), (9, 1, 1), (9, 2, 1), (9, 3, 2), (9, 9, 0)],
        "ancestor_id IN (3, 9)",
    ),
    ingest.category_tree_changes: Example(
        "*",
        [
            (D1, 1, "added", None, "3,9"),
            (D1, 2, "moved", "1", "1,9"),
            (D1, 3, "added", None, "1"),
            (D1, 4, "removed", "1", None),
        ],
    ),
    ingest.listing_field_drift: Example(
        "*",
        [
            (D0, "id", "number", 3, True, None),
            (D0, "x", "number", 1, False, None),
            (D0, "x", "string", 0, False, None),
            (D1, "id", "number", 1, True, None),
            (D1, "x", "number", 0, False, "gone"),
            (D1, "x", "string", 1, False, "new"),
        ],
    ),
    ingest.ingest_day_stats: Example(
        "*", [(D0, 3, 1, 1, 3, 2, 1), (D1, 2, 0, 1, 1, 1, 0)]
    ),
    plans.union_drifted_files: Example(
        "product_id feed quantity_sold candidates",
        [(1, "typed", 10, 2), (7, "text", 4, 2)],
        f"product_id IN (1, 7) AND snapshot_date = '{D0}'",
    ),
    quality.staging_default_profile: Example(
        "*",
        [
            (D0, "price", 4, 1, 0.25),
            (D0, "quantity_sold", 4, 1, 0.25),
            (D1, "price", 5, 0, 0.0),
            (D1, "quantity_sold", 5, 1, 0.2),
        ],
        f"column_name IN ('price', 'quantity_sold') AND file_day <= '{D1}'",
    ),
    quality.surrogate_key_collisions: Example(
        "key_name meanings staged_rows", [("delivery_id", 2, 12)]
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_example(query, folder):
        example = EXAMPLES[query]
        for name, rows in example.tables.items():
            pq.write_table(
                make_arrow_table(rows, INPUT_SCHEMAS[name]), folder / f"{name}.parquet"
            )
        return collect_sorted_rows(
            query(spark, str(folder)).filter(example.where), *example.columns.split()
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(run_example, query, tmp_path_factory.mktemp("shop"))
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(query, results):
    assert results[query].result() == EXAMPLES[query].rows
