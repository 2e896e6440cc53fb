"""Tests for category traversal, pagination and raw landing. The malformed bodies are synthetic."""

from shelftally.ingest import pages, stats, tree
from shelftally.ingest.snapshot import land_crawl
from tests.support import make_crawl, day, make_response, collect_sorted_rows


def test_leaf_categories_are_childless_or_failed(spark):
    edges = [(1, 2), (1, 3), (2, 4), (2, 5), (3, 5), (3, 1), (1, 6), (6, 7)]
    edges += [(1, 8), (8, None), (8, 0)]
    crawl = make_crawl(
        spark, [make_response(1, 1, 1, [])], roots=[1, 50], edges=edges, failed=[6, 99]
    )
    assert collect_sorted_rows(
        tree.find_leaf_categories(crawl), "category_id", "depth", "reason"
    ) == [
        (4, 2, "childless"),
        (5, 2, "childless"),
        (6, 1, "failed"),
        (50, 0, "childless"),
    ]


def test_parse_responses_classifies_page_outcomes(spark):
    cases = [
        (None, [{"id": 1}], "timeout", 0),
        (500, [{"id": 1}], "http_error", 0),
        (200, None, "malformed", 0),
        (200, '{"data": [{"id": 1}', "malformed", 0),
        (200, '{"data": [{"id": 1}]}}', "malformed", 0),
        (200, '{"data": [{"id": 1, "x": [tru]}]}', "malformed", 0),
        (200, '{"data": 5}', "malformed", 0),
        (200, '[{"data": [{"id": 1}]}]', "malformed", 0),
        (200, '{"data":[{"id":1}]},"x":1', "malformed", 0),
        (200, '{"data":[{"id":1}]},{}', "malformed", 0),
        (200, '{"data":[{"id":1}]}],"x":[1', "malformed", 0),
        (200, '{"data":[{"id":1}]},{}]}', "malformed", 0),
        (200, "null", "malformed", 0),
        (200, "{}", "empty", 0),
        (200, '{"data": null, "error": "x"}', "empty", 0),
        (200, [{"id": "x"}, 3, None], "ok", 3),
    ]
    responses = [
        make_response(n, n, 1, body, status)
        for n, (status, body, *_) in enumerate(cases)
    ]
    parsed_df = pages.parse_responses(make_crawl(spark, responses).responses)
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert (
        collect_sorted_rows(parsed_df, "response_id", "outcome", "records") == expected
    )


def test_pagination_stops_at_first_bad_or_missing_page_or_page_limit(spark):
    records = [{"id": 1}]
    listings = {
        1: [(1, records, 200), (2, records, 200), (3, [], 200), (4, records, 200)],
        2: [(1, records, 200), (2, records, 200), (2, records, 500), (3, records, 200)],
        3: [(page, records, 200) for page in range(52)],
        4: [(1, records, None), (1, records, 200), (3, records, 200)],
        5: [(1, "<html>", 200), (2, records, 200)],
        6: [],
    }
    requests = [
        (category_id, *attempt)
        for category_id, listing in listings.items()
        for attempt in listing
    ]
    crawl = make_crawl(
        spark,
        [make_response(n, *r) for n, r in enumerate(requests)] * 2,
        roots=listings,
    )
    stats_df = stats.crawl_stats_by_category(crawl)
    assert collect_sorted_rows(
        stats_df, "category_id", "pages", "surviving_records", "stop_reason"
    ) == [
        (1, 2, 1, "empty"),
        (2, 1, 0, "http_error"),
        (3, 50, 0, "page_limit"),
        (4, 1, 0, "missing"),
        (5, 0, 0, "malformed"),
        (6, 0, 0, "missing"),
    ]


def test_find_missing_products_reports_cause(spark):
    before = [make_response(n, n, 1, [{"id": n}, {"id": 99}]) for n in (1, 2, 3, 4, 6)]
    after = [
        make_response(11, 1, 1, [{"id": 99}], on=2),
        make_response(12, 1, 2, [], on=2),
        make_response(13, 2, 1, None, status=None, on=2),
        make_response(14, 3, 1, None, status=429, on=2),
        make_response(15, 3, 2, [{"id": 3}], on=2),
    ]
    crawl = make_crawl(spark, before + after, roots=range(1, 6), edges=[(5, 6)])
    assert collect_sorted_rows(
        stats.find_missing_products(crawl), "product_id", "cause"
    ) == [
        (1, "not_in_listing"),
        (2, "timeout"),
        (3, "discarded"),
        (4, "missing"),
        (6, "not_a_leaf"),
    ]


def test_land_crawl_keeps_first_record_per_id_with_nested_values_as_json(
    spark, warehouse
):
    first_record = {
        "id": 7,
        "price": "12",
        "name": " a ",
        "badges_new": [{"z": "ô😀", "a": {}}],
    }
    responses = [
        make_response(1, 5, 1, [{"id": 7, "price": 3}, {"name": "second without id"}]),
        make_response(
            2, 4, 1, [first_record, {"id": 7, "price": 4}, {"quantity_sold": 9}]
        ),
    ]
    assert land_crawl(warehouse, make_crawl(spark, responses, roots=[4, 5])) == [day(0)]
    columns = ("id", "price", "name", "badges_new", "quantity_sold", "extracted_at")
    assert collect_sorted_rows(warehouse.raw.read(), *columns) == [
        (None, None, None, None, "9", "20260302"),
        (7, None, " a ", '[{"z":"ô😀","a":{}}]', None, "20260302"),
    ]


def test_empty_day_is_audited_but_not_landed(spark, warehouse):
    crawl = make_crawl(
        spark, [make_response(1, 1, 1, [{"id": 1}]), make_response(2, 1, 1, [], on=1)]
    )
    land_crawl(warehouse, crawl)
    assert land_crawl(warehouse, crawl.on(day(1))) == []
    assert warehouse.raw.days() == [day(0)]
    assert collect_sorted_rows(warehouse.read("listing_pages"), "outcome") == [
        ("empty",),
        ("ok",),
    ]


def test_later_crawls_distinguish_returned_from_still_absent_products(spark):
    ids_by_day = [[1, 2, 3, 9], [3, 9], [1, 9]]
    records = [
        [{"id": product_id} for product_id in product_ids] for product_ids in ids_by_day
    ]
    first_pages = [make_response(n, 1, 1, page, on=n) for n, page in enumerate(records)]
    empty_pages = [make_response(10 + n, 1, 2, [], on=n) for n in range(3)]
    assert collect_sorted_rows(
        stats.find_missing_products(make_crawl(spark, first_pages + empty_pages))
    ) == [
        (day(1), 1, 1, "not_in_listing", "returned"),
        (day(1), 2, 1, "not_in_listing", "still_absent"),
        (day(2), 3, 1, "not_in_listing", "unknown"),
    ]


def test_land_crawl_preserves_literal_escape_sequences(spark, warehouse):
    escaped = r"\uD83D\uDE00"
    record = {
        "name": f"[a] {escaped}",
        "sku": f'["{escaped}"]',
        "badges_new": [escaped, "\\😀"],
    }
    land_crawl(warehouse, make_crawl(spark, [make_response(1, 1, 1, [record])]))
    badges_json = r'["\\uD83D\\uDE00","\\😀"]'
    assert collect_sorted_rows(warehouse.raw.read(), *record) == [
        (record["name"], record["sku"], badges_json)
    ]
