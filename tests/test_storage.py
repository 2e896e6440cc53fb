"""Tests for table storage, the raw folder, the ledger, the catalog and shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, current_timestamp, raise_error, unix_micros, when

from shelftally.models.staging import stage
from shelftally.session import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from shelftally.sources import catalog
from shelftally.sources.files import ManagedFolder
from shelftally.sources.ledger import FINISHED
from shelftally.sources.raw import RawFolder
from shelftally.sources.tables import DailyTable, TableNotFoundError, Table
from shelftally.sources.warehouse import Warehouse
from tests.support import (
    day,
    make_df,
    capture_executed_plans,
    make_raw_df,
    collect_sorted_rows,
    make_raw_row,
)


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(
        spark, [(k, v, day(d)) for k, v, d in rows], "k int, v int, d date"
    )


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, str(tmp_path / "table"), "d")


def inject_failure(df):
    failure = when(col("k") > 0, raise_error("disk on fire"))
    return df.withColumn("v", failure.otherwise(col("v")))


@pytest.mark.parametrize(
    "write", [DailyTable.replace, DailyTable.replace_days, DailyTable.append]
)
def test_failed_write_leaves_table_readable(table, dated, write):
    table.replace(dated((1, 1, 0)))
    with pytest.raises(Exception, match="disk on fire"):
        write(table, inject_failure(table.read()))
    assert collect_sorted_rows(table.read()) == [(1, 1, day(0))]
    table.replace(dated((2, 2, 0)))
    assert collect_sorted_rows(table.read()) == [(2, 2, day(0))]


def test_inherited_table_supports_upsert_and_drop(spark, tmp_path, dated):
    table = Table(spark, str(tmp_path), inherited=dated((1, 1, 0)))
    table.upsert(dated((2, 2, 0)), ["k"])
    assert collect_sorted_rows(table.read(), "k") == [(1,), (2,)]
    folder = table.location()
    table.drop()
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()
    assert table.superseded_folders() == [folder]
    assert spark.read.parquet(folder).count() == 2


def test_upsert_and_insert_do_not_rewrite_other_partitions(table, dated):
    table.replace(dated((1, 1, 0), (2, 2, 1), (3, 3, 1)))
    original_files = table.read_days([day(0)]).select("_metadata.file_path").collect()
    assert table.upsert_days(dated((2, 20, 1)), ["k"]) == [day(1)]
    assert table.insert_new(dated((3, 30, 1), (4, 4, 2)), ["k"]) == [
        (day(1),),
        (day(2),),
    ]
    assert collect_sorted_rows(table.read(), "k", "v") == [
        (1, 1),
        (2, 20),
        (3, 3),
        (4, 4),
    ]
    assert (
        table.read_days([day(0)]).select("_metadata.file_path").collect()
        == original_files
    )


def test_replace_where_empties_rewrites_and_appends_to_partitions(table, dated):
    table.replace(dated((1, 9, 0), (2, 9, 1), (3, None, 1), (4, 0, 2)))
    table.replace_where(dated((5, 9, 1), (6, 9, 2)), col("v") == 9)
    assert collect_sorted_rows(table.read(), "k") == [(3,), (4,), (5,), (6,)]


def test_partitioned_table_uses_latest_schema(table, dated):
    table.replace(dated((1, 1, 0)))
    table.append(dated((2, 2, 1)).withColumnRenamed("v", "w"))
    assert collect_sorted_rows(table.read()) == [(1, None, day(0)), (2, 2, day(1))]


def test_empty_table_preserves_columns(table, dated):
    table.replace(dated())
    assert table.read().columns == ["k", "v", "d"] and table.read().isEmpty()


def test_raw_write_overwrites_only_matching_days(spark, warehouse):
    assert warehouse.raw.read().isEmpty()
    warehouse.raw.write(
        make_raw_df(spark, [make_raw_row(1, 0), make_raw_row(2, 0, filed=1)])
    )
    warehouse.raw.write(make_raw_df(spark, [make_raw_row(3, 1)]))
    warehouse.raw.write(make_raw_df(spark, []))
    assert warehouse.raw.days() == [day(0), day(1)]
    assert collect_sorted_rows(warehouse.raw.read(), "id", "file_day") == [
        (1, day(0)),
        (3, day(1)),
    ]
    assert all("20260303" in path for path in warehouse.raw.read([day(1)]).inputFiles())


def test_multi_day_raw_write_avoids_sort_and_shuffle(spark, warehouse):
    raw_df = make_raw_df(
        spark, [make_raw_row(product_id, product_id % 2) for product_id in range(4)]
    ).coalesce(1)
    (plan,) = capture_executed_plans(spark, lambda: warehouse.raw.write(raw_df))
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert collect_sorted_rows(warehouse.raw.read(), "id", "file_day") == [
        (n, day(n % 2)) for n in range(4)
    ]


def test_reads_standalone_files_with_schema_drift(spark, tmp_path):
    files = {
        "products_20260302": {
            "id": 1,
            "brand_id": 5,
            "price": 100.0,
            "is_verified": True,
        },
        "products_20260303": {
            "id": 2,
            "brand_id": 6.0,
            "price": 200,
            "undeclared": "x",
        },
        "products_20260304": {"id": " 3", "price": "12.0", "is_verified": "yes"},
    }
    for name, row in files.items():
        arrow_table = pa.Table.from_pylist(
            [row | {"seller_id": 1, "extracted_at": "20260101"}]
        )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    columns = ["product_id", "brand_id", "price", "is_verified", "file_day"]
    assert collect_sorted_rows(
        stage(RawFolder(spark, str(tmp_path)).read(), columns)
    ) == [
        (1, 5, 100, True, day(0)),
        (2, 6, 200, False, day(1)),
        (3, -1, 0, False, day(2)),
    ]


def test_reregistering_raw_table_preserves_files(spark, warehouse):
    warehouse.raw.write(
        make_raw_df(spark, [make_raw_row(1, 0), make_raw_row(None, 0, filed=1)])
    )
    catalog.register_raw_table(warehouse)
    table = catalog.register_raw_table(warehouse)
    assert len(table.columns) == 49
    assert collect_sorted_rows(catalog.summarize_raw_table(table)) == [
        (day(0), 1, 1, 0, 0, 100, False),
        (day(1), 1, 0, 1, 1, 100, True),
    ]


def test_raw_table_matches_folder_with_externally_added_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), raw_names={"trusted": "is_verified"})
    warehouse.raw.write(make_raw_df(spark, [make_raw_row(1, 0, brand_id=4.0)]))
    files = {"20260302": {"id": 9}, "20260303": {"id": 2, "brand_id": 5, "trusted": 1}}
    for date_suffix, row in files.items():
        path = tmp_path / f"raw/products/products_{date_suffix}.parquet"
        pq.write_table(pa.Table.from_pylist([row]), path)
    for _ in range(2):
        table = catalog.register_raw_table(warehouse)
        assert collect_sorted_rows(table) == collect_sorted_rows(
            warehouse.raw.read().drop("file_day")
        )
    assert collect_sorted_rows(table, "id", "brand_id", "is_verified") == [
        (1, "4", None),
        (2, "5", 1),
    ]


def test_register_tables_refuses_to_drop_managed_table(spark, warehouse):
    catalog.register_tables(warehouse)
    spark.range(3).write.saveAsTable("staging.stg_products")
    try:
        with pytest.raises(ValueError, match="not an external table"):
            catalog.register_tables(warehouse)
        assert spark.table("staging.stg_products").count() == 3
    finally:
        spark.sql("DROP TABLE staging.stg_products")


def test_ledger_resumes_only_the_latest_interrupted_day(warehouse):
    ledger = warehouse.ledger
    assert ledger.read().isEmpty()
    ledger.record(day(9), FINISHED)
    ledger.record_rebuild([day(0)])
    ledger.record(day(1), "stage")
    assert (ledger.finished_days(), ledger.steps_done(day(1))) == ({day(0)}, {"stage"})
    ledger.record(day(2), FINISHED)
    assert ledger.finished_days() == {day(0), day(2)}
    assert ledger.steps_done(day(1)) == ledger.steps_done(day(2)) == set()


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        shared_folder in Path(file.removeprefix("file://")).parents for file in files
    )


def test_materialized_dataframe_is_not_recomputed(spark):
    timestamp_df = materialize(
        spark.range(3).select(unix_micros(current_timestamp()).alias("at"))
    )
    assert collect_sorted_rows(timestamp_df) == collect_sorted_rows(
        timestamp_df.repartition(2)
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(1))
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(scoped_df)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_table_instance_deletes_only_versions_it_wrote(spark, tmp_path, dated):
    Table(spark, str(tmp_path)).replace(dated((0, 0, 0)))
    table = Table(spark, str(tmp_path))
    for key in (1, 2):
        table.upsert(dated((key, 0, 0)), ["k"])
    table.discard_own_history(keep=1)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v00000001",
        "v00000003",
    ]
    assert table.read().count() == 3


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
