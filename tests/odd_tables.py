"""Generate a small dataset in which nearly every row is an edge case.

All names, payloads and malformed bodies are synthetic. Unlike the sample data, it has rows dated
after their file, crawls that overlap the raw files, and a deep category hierarchy with cycles.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from shelftally.sources.schemas import (
    BOOLEAN,
    INPUT_SCHEMAS,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    make_schema,
)
from tests.support import make_arrow_table, day, midnight, make_response, make_raw_row

FILE_DAYS = [0, 1, 2, 4, 5, 6, 7, 8, 9, 20, 36, 37, 38, 39, 40]
CRAWL_DAYS = [41, 42]

COLUMN_VALUES = {
    "seller_id": [1, 1, 1, 2, 3, 4, 5, -6, 2**31, None],
    "price": [100, 100, 100, 120, 250, 99_000_000, 0, -1, None],
    "discount": [0, 5, -3, None],
    "discount_rate": [0, 9, 10, 55, -1, None],
    "review_count": [3, 2**31, None],
    "availability": [1, 0, None],
    "name": ["Lamp", "Lamp", " lamp\t", "\u3000Đèn\u2003", "\xa0Lamp", "😀", " ", None],
    "seller_name": ["Shop", "shop", "ｚ", "😀", "unknown", "", None],
    "brand_id": [None, None, None, None, 7.0, 8.0, 2.5, -2.5, -1.0, 1e30, float("nan")],
    "brand_name": [None, None, None, "", "Acme", "ACME ", "Ôra", "Unknown"],
    "origin": [None, " ", "North"],
    "imported": ["TRUE", " 1 ", "1.0", "yes", None],
    "primary_category_path": [
        "1/2/3/4/5",
        "1/2",
        " 1/2 ",
        "1//3",
        "9/05",
        "9/",
        "/",
        "",
        None,
    ],
    "primary_category_name": ["Books", "books", None],
    "order_route": ["ab", "a", None],
    "freeship_campaign": ["c", "bc", None],
    "is_express_delivery": [True, False, None],
    "is_from_official_store": [True, False, None],
    "is_verified": [1, 0, 2, None],
    "visible_impression_info": [
        None,
        "{'x': {'brand_name': 'Acme', 'ship_origin': 'no', 'origin': 'VN'}}",
        "{'brand_name': '', 'y': {\"brand_name\":\"L'Or \"}, 'origin': None}",
        "{'sub_brand_name': 'no', 'Brand_name': 'no'}",
    ],
    "badges_new": [
        None,
        "[{'code': 'brand_name', 'icon': None,\n'text': 'Nimbus'}]",
        "[{'text': 'no', 'code': 'brand_name', 'text': ''}, {'code': 'x', 'text': \"It's\"}]",
        "[{'code': 'speed', 'text': 'no'}]",
    ],
}
TEXT_VALUES = {
    "id": ["1", "2", " +3\t", "4", "5", "x", "1.0", "9" * 20, " ", None],
    "seller_id": ["1", "2", "\u30003", "-4", "3000000000", "shop", None],
    "price": ["100", "+7", "12.0", "1e3", "1,250", "-5", "٣", "9" * 20, None],
    "rating_average": ["4.5", ".5", "4.", "1e2", "1e999", "nan", "4,5", "1d", None],
    "brand_id": ["7", "7.5", "1e3", "nan", "", None],
    "quantity_sold": ["5", " -5 ", '{"value":  8}', "{'value': -8}", "5.0", None],
    "is_verified": ["TRUE", "t", "1", "1.0", None],
    "extracted_at": [
        "20260302",
        " 20260303\n",
        "2026-03-02",
        "2026-03-02 01:02:03",
        "2026-03-08 00:30:00.25",
        "20310101",
        "20260230",
        "2026-03-02T01:02:03",
        "2026-03-02 24:00:00",
        "202603",
        None,
    ],
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html></html>",
    '{"data": null}',
    '{"data": []}',
    '{"data": {"id": 1}}',
    '{"data": "[]"}',
    '{"data": [{"id": 1}]} trailing',
    '{"data": [{"id": 1}], "paging": {"pa',
    "{'data': [{'id': 1}]}",
]
STORED_SCHEMAS = {
    "stored_snapshots": make_schema(
        product_id=LONG,
        seller_id=LONG,
        brand_id=LONG,
        date_id=INT,
        price=LONG,
        original_price=LONG,
        discount=LONG,
        discount_rate=LONG,
        rating_average=DOUBLE,
        review_count=INT,
        quantity_sold=INT,
        availability=LONG,
        is_verified=BOOLEAN,
        extracted_at=TIME,
        loaded_at=TIME,
    ),
    "stored_products": make_schema(
        product_id=LONG,
        **dict.fromkeys(
            ["sku", "name", "url_key", "url_path", "thumbnail_url", "origin"], TEXT
        ),
        imported=BOOLEAN,
        shippable=BOOLEAN,
        updated_at=TIME,
    ),
    "stored_sellers": make_schema(
        seller_id=LONG,
        seller_name=TEXT,
        is_from_official_store=BOOLEAN,
        updated_at=TIME,
    ),
    "stored_brands": make_schema(brand_id=LONG, brand_name=TEXT, updated_at=TIME),
}


def write_edge_case_tables(output_dir, seed=7):
    """Write all ten input tables to ``output_dir``."""
    rng = random.Random(seed)
    updated_at = midnight(-40)
    tables = {
        "raw_products": _generate_raw_products(rng),
        "raw_products_text": [
            _sample_values(rng, TEXT_VALUES) | {"file_day": day(3)} for _ in range(300)
        ],
        "crawl_roots": [(1, "a"), (9, None), (77, "no edges")],
        "category_edges": _generate_edges(rng),
        "failed_categories": [
            (node, day(offset)) for node in (4, 4, 500) for offset in CRAWL_DAYS[:1]
        ],
        "page_responses": _responses(rng),
        "stored_snapshots": _generate_stored_snapshots(rng),
        "stored_products": [
            (key, *"abcdef", True, False, updated_at) for key in (1, 2, 999)
        ],
        "stored_sellers": [(key, "Old", True, updated_at) for key in (1, 2**40)],
        "stored_brands": [(key, "Old", updated_at) for key in (7, 999)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, (INPUT_SCHEMAS | STORED_SCHEMAS)[name]),
            output_dir / f"{name}.parquet",
        )


def _sample_values(rng, values_by_column):
    return {name: rng.choice(options) for name, options in values_by_column.items()}


def _generate_raw_products(rng):
    rows = []
    for product_id in [*range(-1, 40), 2**62, None]:
        sold_count = rng.randrange(50)
        fields = _sample_values(rng, COLUMN_VALUES)
        for offset in [-20_000, *FILE_DAYS, CRAWL_DAYS[0], 2_000]:
            sold_count = max(sold_count + rng.choice([0, 0, 1, 3, 8, 50, -20]), 0)
            if rng.random() < (0.3 if offset in FILE_DAYS else 0.85):
                continue
            if rng.random() < 0.4:
                fields = _sample_values(rng, COLUMN_VALUES)
            valid_values = [sold_count, f"{{'text': '1k+', 'value': {sold_count}}}"] * 6
            quantity_sold = rng.choice(
                [*valid_values, None, "{}", -4, "{'value': 3000000000}"]
            )
            file_offset = (
                offset
                if offset in FILE_DAYS and rng.random() < 0.85
                else rng.choice(FILE_DAYS)
            )
            rows += [
                make_raw_row(product_id, offset, quantity_sold, file_offset, **fields)
            ] * rng.choice([1, 1, 1, 3])
    return [*rows, make_raw_row(1, 0, extracted_at="20261345")]


def _generate_edges(rng):
    chain = [(node, node + 1) for node in range(9, 19)]
    cyclic_graph = [
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 4),
        (2, 5),
        (3, 5),
        (4, 6),
        (3, 1),
        (3, 3),
        (15, 12),
    ]
    dangling = [(1, 8), (8, None), (8, 0), (600, 601)]
    edges = [
        (*edge, day(offset))
        for edge in chain + cyclic_graph + dangling
        for offset in CRAWL_DAYS
    ]
    daily_edges = [
        (rng.choice([1, 2, 10]), rng.randrange(30, 35), day(offset))
        for offset in [39, 41, 42] * 4
    ]
    return edges + daily_edges


def _record(rng):
    if rng.random() < 0.04:
        return rng.choice([None, 3, "text", [1]])
    fields = _sample_values(rng, COLUMN_VALUES) | {
        "id": rng.choice([*range(45), None, "7", 7.5]),
        "brand_id": rng.choice([7, "7", None]),
        "quantity_sold": rng.choice(
            [rng.randrange(400), {"value": rng.randrange(400)}, {}]
        ),
        "badges_new": rng.choice(
            [[], [{"text": "x", "code": "brand_name"}, {"text": 'Ô "😀" \\'}]]
        ),
        "sku": rng.choice(["a", 12, True, "😀"]),
        "shippable": rng.choice([True, 1, "true"]),
        "Bundle": rng.choice([2, "2", 2.5, None]),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.95}


def _responses(rng):
    requests = [(c, p) for c in (2, 4, 5, 6, 19, 30, 31) for p in range(5)]
    rows = []
    for offset in CRAWL_DAYS:
        for category_id, page in requests + rng.sample(requests, 8):
            body = [_record(rng) for _ in range(rng.randrange(1, 6))]
            body = body if rng.random() < 0.8 else rng.choice(MALFORMED_BODIES)
            status = rng.choice([200] * 20 + [429, 500, None])
            rows.append((category_id, page, body, status, offset, rng.randrange(90)))
        rows += [(77, page, [_record(rng)], 200, offset, page) for page in range(1, 53)]
    rows += [(100 + i, 1, body, 200, 43, 0) for i, body in enumerate(MALFORMED_BODIES)]
    responses = [
        make_response(response_id, *row) for response_id, row in enumerate(rows)
    ]
    return responses + rng.sample(responses, 20)


def _generate_stored_snapshots(rng):
    rows = []
    timestamps = [midnight(offset) for offset in (-31, -30, -2, 0)] + [
        midnight(-2) + timedelta(hours=5.5)
    ]
    for product_id in range(30):
        for extracted_at in rng.sample([*timestamps, datetime(1970, 1, 1)], 3):
            for load_hour in rng.sample(range(3), rng.randrange(1, 3)):
                date_id = rng.choice(
                    [int(f"{extracted_at:%Y%m%d}")] * 8 + [20260230, None]
                )
                keys = (
                    product_id,
                    rng.choice([1, 2, 2**40]),
                    rng.choice([7, -1]),
                    date_id,
                )
                measures = (100, 120, 20, 16, 4.5, 1, rng.randrange(30), None, True)
                row = (
                    *keys,
                    *measures,
                    extracted_at,
                    midnight(-1) + timedelta(hours=load_hour),
                )
                rows += [row] * rng.choice([1, 2])
    return rows
