"""The snapshot fact: each priced sighting of a product, with the units sold since the one before.

The builders differ only in which earlier snapshot they measure a counter against.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shelftally.functions import keys
from shelftally.functions.dates import calendar_date, date_key
from shelftally.functions.measures import LOOKBACK_DAYS, counter_increment
from shelftally.models.staging import SNAPSHOT_KEY, STAGED_COLUMNS
from shelftally.operators.dedup import COPIES_PER_BLOCK, deduplicate_by_key, repeat_rows
from shelftally.operators.merge import conform_to_schema, union_all
from shelftally.operators.series import asof_join, with_previous_row
from shelftally.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TIME,
    extend_schema,
    make_schema,
)

INCREMENT_COLUMN = "estimated_sold_increment"

_FACT_SCHEMA = make_schema(
    snapshot_id=LONG,
    product_id=LONG,
    seller_id=INT,
    brand_id=LONG,
    category_id=LONG,
    date_id=INT,
    delivery_id=LONG,
    price=LONG,
    original_price=LONG,
    discount=LONG,
    discount_rate=DOUBLE,
    rating_average=DOUBLE,
    review_count=INT,
    quantity_sold=INT,
    estimated_sold_increment=INT,
    is_high_price_penalty=BOOLEAN,
    is_top_brand=BOOLEAN,
    is_verified=BOOLEAN,
    is_authentic=BOOLEAN,
    is_hero=BOOLEAN,
    extracted_at=TIME,
)
FACT_COLUMNS = tuple(_FACT_SCHEMA.names)

# A stored fact also has a key for its exact delivery terms, a number that is above 0 for the copies
# that a first build keeps, and the file that brought it, so that a rerun can replace that load.
_BUILT_FACT_SCHEMA = extend_schema(
    _FACT_SCHEMA,
    delivery_terms_id=LONG,
    copy_number=LONG,
    file_day=DATE,
    snapshot_date=DATE,
)
STORED_FACT_SCHEMA = extend_schema(_BUILT_FACT_SCHEMA, loaded_at=TIME)

_PASSTHROUGH_COLUMNS = tuple(name for name in FACT_COLUMNS if name in STAGED_COLUMNS)

# The staged columns that the builders read.
INPUT_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    "primary_category_path",
    *keys.DELIVERY_ATTRIBUTES,
    "file_day",
)

# Of differing rows for one snapshot, every builder keeps the greatest by these columns first.
TIEBREAK_COLUMNS = ("quantity_sold", "price")


def is_priced() -> Column:
    """Whether a staged row can become a fact. Unpriced products still reach the dimensions."""
    return col("price") > 0


def with_previous_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot, with ``full_date``, ``previous_date`` and ``previous_counter``.

    The predecessor is the product's dated snapshot before, however old. Snapshots outside the
    calendar have a null ``full_date``, and neither have nor are predecessors.
    """
    return _flatten_previous(
        with_previous_row(snapshots, *SNAPSHOT_KEY), snapshots.columns
    )


def with_previous_stored_snapshot(facts: DataFrame) -> DataFrame:
    """As ``with_predecessor``, for stored facts. Of repeats, the one with the sales comes first.

    A copy follows its equal, so copies stay out of their product's window however many there are.
    """
    copy_number = coalesce("copy_number", lit(0))
    order = ("extracted_at", desc(INCREMENT_COLUMN))
    by_time = Window.partitionBy("product_id", copy_number).orderBy(*order)
    reading = struct("extracted_at", "quantity_sold")
    previous = when(copy_number > 0, reading).otherwise(lag(reading).over(by_time))
    return _flatten_previous(facts.withColumn("previous", previous), facts.columns)


def increment_within_lookback(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """The counter's rise since the predecessor; 0 if that lies beyond the lookback."""
    recent = datediff("full_date", "previous_date") <= lookback_days
    return counter_increment(
        col("quantity_sold"), when(recent, col("previous_counter"))
    )


def build_backfill_facts(
    staged: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The facts of any number of files in one pass, as if no row had come late."""
    return _finalize_facts(
        with_previous_snapshot(_select_fact_inputs(staged)),
        increment_within_lookback(lookback_days),
    )


def backfill_with_stored_facts(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """As ``backfill``, together with ``stored`` facts of any layout whose files no longer exist.

    Of a stored snapshot's loads the latest counts. It keeps its ``loaded_at``, which is null for
    the staged rows, and gets its snapshot key and increment like them.
    """
    latest = deduplicate_by_key(
        conform_to_schema(stored, STORED_FACT_SCHEMA), SNAPSHOT_KEY, [desc("loaded_at")]
    )
    new = _select_fact_inputs(staged)
    both = union_all([new, latest.select(*new.columns, "loaded_at")])
    return _finalize_facts(
        with_previous_snapshot(both), increment_within_lookback(), "loaded_at"
    )


def build_incremental_facts(
    staged: DataFrame,
    history: DataFrame,
    run_day: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The facts of one file, measured against the stored facts of the days before ``run_day``.

    The lookback counts from the run day, also for late rows, and prunes the history's partitions.
    """
    observations = _select_fact_inputs(staged)
    batch = deduplicate_by_key(
        observations, SNAPSHOT_KEY, [*map(desc, observations.columns)]
    )
    recent = history.filter(col("snapshot_date") >= run_day - timedelta(lookback_days))
    tie_breaks = ("extracted_at", "loaded_at", "quantity_sold")
    dated = batch.withColumn("date_id", _date_id())
    matched = asof_join(dated, recent, "product_id", "date_id", tie_breaks)
    rise = counter_increment(col("quantity_sold"), col("previous.quantity_sold"))
    return _finalize_facts(matched, rise)


def build_initial_facts(staged: DataFrame) -> DataFrame:
    """The facts of a first build: each row against the row before it, however old.

    Repeated rows stay, and all copies but one carry 0. They are counted away first and restored
    after the last shuffle, which arranges the rows by date for writing. So a heavily repeated row
    neither gathers in one task nor is written by one.
    """
    observations = _select_fact_inputs(staged)
    counted = observations.groupBy(*observations.columns).agg(
        count("*").alias("copies")
    )
    dated_first = Window.partitionBy("product_id").orderBy(
        _date_id().isNull(), "extracted_at", *TIEBREAK_COLUMNS
    )
    rise = counter_increment(
        col("quantity_sold"), lag("quantity_sold").over(dated_first)
    )
    # Because both branches read the count, they share one scan and one shuffle.
    copies = col("copies")
    day = col("extracted_at").cast("date")
    measured = counted.filter(copies > 0).withColumns({"rise": rise, "day": day})
    dated = measured.hint("rebalance", "day")
    first_block = explode(sequence(lit(0), least(copies, lit(COPIES_PER_BLOCK)) - 1))
    further = repeat_rows(counted, copies - COPIES_PER_BLOCK)
    rows = union_all(
        [
            dated.withColumn("copy_number", first_block),
            further.withColumn("copy_number", col("copy_number") + COPIES_PER_BLOCK),
        ]
    )
    return _finalize_facts(
        rows, when(col("copy_number") == 0, col("rise")).otherwise(0)
    )


def simulate_daily_loads(
    staged: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The facts that one ``incremental`` run per file would have stored, in one pass."""

    def was_in_history(row: Column, earlier: Column) -> Column:
        age = datediff(row["file_day"], calendar_date(earlier["extracted_at"]))
        return (earlier["file_day"] < row["file_day"]) & (age <= lookback_days)

    def lookback_start(row: Column) -> Column:
        return date_sub(row["file_day"], lookback_days).cast(TIME)

    observations = _select_fact_inputs(staged)
    series = with_previous_row(
        observations, *SNAPSHOT_KEY, was_in_history, lookback_start
    )
    rise = counter_increment(col("quantity_sold"), col("previous_counter"))
    return _finalize_facts(_flatten_previous(series, observations.columns), rise)


def _select_fact_inputs(staged: DataFrame) -> DataFrame:
    """What a fact takes from a staged row, with text reduced to keys ahead of any shuffle."""
    return staged.filter(is_priced()).select(
        *TIEBREAK_COLUMNS,
        *(name for name in _PASSTHROUGH_COLUMNS if name not in TIEBREAK_COLUMNS),
        keys.category_key().alias("category_id"),
        keys.delivery_key().alias("delivery_id"),
        keys.delivery_attributes_key().alias("delivery_terms_id"),
        "file_day",
    )


def _flatten_previous(series: DataFrame, columns: list[str]) -> DataFrame:
    full_date = calendar_date(col("extracted_at"))
    previous_date = when(
        full_date.isNotNull(), calendar_date(col("previous.extracted_at"))
    )
    previous_counter = when(
        col("previous_date").isNotNull(), col("previous.quantity_sold")
    )
    return series.withColumns(
        {"full_date": full_date, "previous_date": previous_date}
    ).select(
        *columns,
        "full_date",
        "previous_date",
        previous_counter.alias("previous_counter"),
    )


def _date_id() -> Column:
    return date_key(calendar_date(col("extracted_at")))


def _finalize_facts(rows: DataFrame, increment: Column, *carried: str) -> DataFrame:
    computed = {
        "snapshot_id": keys.snapshot_key(),
        "date_id": _date_id(),
        INCREMENT_COLUMN: increment,
        "snapshot_date": col("extracted_at").cast("date"),
    }
    if "copy_number" not in rows.columns:
        computed["copy_number"] = lit(0).cast(LONG)
    return rows.withColumns(computed).select(*_BUILT_FACT_SCHEMA.names, *carried)
