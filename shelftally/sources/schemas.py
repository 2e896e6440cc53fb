"""Declared input schemas. File columns are resolved by name."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


# One product record in a listing, in raw file column order. Nested values are stored as strings.
LISTING_RECORD_SCHEMA = make_schema(
    id=LONG,
    sku=TEXT,
    name=TEXT,
    url_key=TEXT,
    url_path=TEXT,
    availability=LONG,
    seller_id=LONG,
    seller_name=TEXT,
    price=LONG,
    original_price=LONG,
    badges_new=TEXT,
    badges_v3=TEXT,
    discount=LONG,
    discount_rate=LONG,
    rating_average=DOUBLE,
    review_count=LONG,
    category_ids=TEXT,
    primary_category_path=TEXT,
    primary_category_name=TEXT,
    thumbnail_url=TEXT,
    thumbnail_width=LONG,
    thumbnail_height=LONG,
    productset_id=LONG,
    seller_product_id=LONG,
    seller_product_sku=TEXT,
    master_product_sku=TEXT,
    video_url=TEXT,
    shippable=BOOLEAN,
    is_gift_available=BOOLEAN,
    fastest_delivery_time=TEXT,
    order_route=TEXT,
    is_express_delivery=BOOLEAN,
    is_nextday_delivery=BOOLEAN,
    is_from_official_store=BOOLEAN,
    is_authentic=LONG,
    is_verified=LONG,
    is_hero=LONG,
    freeship_campaign=TEXT,
    impression_info=TEXT,
    visible_impression_info=TEXT,
    layout_type=TEXT,
    is_high_price_penalty=BOOLEAN,
    is_top_brand=BOOLEAN,
    quantity_sold=TEXT,
    brand_id=DOUBLE,
    brand_name=TEXT,
    origin=TEXT,
    imported=TEXT,
)

RAW_FILE_SCHEMA = extend_schema(LISTING_RECORD_SCHEMA, extracted_at=TEXT)

# The raw file columns plus the day of the source file.
RAW_ROW_SCHEMA = extend_schema(RAW_FILE_SCHEMA, file_day=DATE)

PAGE_RESPONSE_SCHEMA = make_schema(
    response_id=LONG,
    crawl_day=DATE,
    category_id=LONG,
    page=INT,
    status=INT,
    body=TEXT,
    fetched_at=TIME,
)

INPUT_SCHEMAS = {
    "raw_products": RAW_ROW_SCHEMA,
    "raw_products_text": make_schema(
        **dict.fromkeys(RAW_FILE_SCHEMA.names, TEXT), file_day=DATE
    ),
    "crawl_roots": make_schema(root_id=LONG, name=TEXT),
    "category_edges": make_schema(parent_id=LONG, id=LONG, crawl_day=DATE),
    "failed_categories": make_schema(id=LONG, crawl_day=DATE),
    "page_responses": PAGE_RESPONSE_SCHEMA,
}
