"""End-to-end CLI tests on the smallest sample dataset."""

import pytest

from shelftally.cli import EXIT_TESTS_FAILED, main
from shelftally.sources.inputs import Crawl
from shelftally.sources.warehouse import FACT
from tests.support import day, make_raw_df, collect_sorted_rows, make_raw_row

DAILY_SALES_SQL = """
    SELECT d.full_date, sum(f.estimated_sold_increment) AS units, sum(v.revenue_estimate) AS revenue
    FROM facts.fact_product_snapshot f
    JOIN ds_daily_sales v USING (product_id, extracted_at)
    LEFT JOIN dimensions.dim_date d USING (date_id)
    GROUP BY d.full_date
"""


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*map(str, args), "--root", warehouse.root], spark)


@pytest.fixture
def data_dir(samples):
    return samples / "sf0.001"


def test_build_continues_from_adopted_deployment(spark, run, data_dir, warehouse):
    run("adopt", "--input", data_dir)
    adopted_count = warehouse.read(FACT).count()
    with pytest.raises(ValueError, match="already has"):
        run("adopt", "--input", data_dir)
    run("import-raw", "--input", data_dir)
    run("build", "--day", warehouse.raw.days()[0])
    fact_df = warehouse.read(FACT)
    assert fact_df.filter("file_day IS NULL").count() == adopted_count
    assert not fact_df.filter("estimated_sold_increment > 0").isEmpty()


def test_import_with_renamed_columns_and_deduplicate(spark, run, warehouse, tmp_path):
    raw_df = make_raw_df(spark, [make_raw_row(1, 0, is_verified=1)] * 2)
    renamed_df = raw_df.withColumnRenamed("is_verified", "trusted")
    renamed_df.write.parquet(f"{tmp_path}/raw_products.parquet")
    run("import-raw", "--input", tmp_path, "--rename", "trusted=is_verified")
    run("build", "--day", day(0))
    run("deduplicate")
    assert collect_sorted_rows(warehouse.read(FACT), "is_verified") == [(True,)]


def test_report_before_build_exits_with_missing_table_error(run):
    with pytest.raises(SystemExit, match="no table at"):
        run("report", "daily_sales")


def test_restarted_stream_counts_each_file_once(spark, run, data_dir, tmp_path):
    responses_df = Crawl.read(spark, str(data_dir)).responses
    responses_df.write.parquet(str(tmp_path / "inbox"))
    for output in (tmp_path / "first", tmp_path / "second"):
        run("stream", "crawl_health", "--inbox", tmp_path / "inbox", "--output", output)
        total = sum(
            count
            for (count,) in collect_sorted_rows(
                spark.read.parquet(str(output)), "responses"
            )
        )
        assert total == responses_df.select("response_id").distinct().count()


def test_end_to_end_from_import_to_sql(
    spark, run, data_dir, warehouse, tmp_path, capsys
):
    crawl_day = Crawl.read(spark, str(data_dir)).days[0]
    assert run("import-raw", "--input", data_dir) == 0
    assert run("backfill") == 0
    exit_code = run("run-day", "--input", data_dir, "--day", crawl_day)
    all_passed = warehouse.read("test_results").filter("NOT passed").isEmpty()
    assert exit_code == run("test") == (0 if all_passed else EXIT_TESTS_FAILED)

    run("report", "daily_sales", "--output", tmp_path / "report")
    run("sql", DAILY_SALES_SQL, "--output", tmp_path / "sql")
    report_rows, sql_rows = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / n)))
        for n in ("report", "sql")
    )
    assert report_rows == sql_rows and report_rows[-1][0] == crawl_day

    run("refresh")
    dimensions = ["month_start", "category_level_1", "seller_id", "is_verified"]
    grand_total = collect_sorted_rows(
        warehouse.read("sales_cube"), *dimensions, "revenue"
    )[0]
    assert grand_total == (
        None,
        None,
        None,
        None,
        sum(revenue for *_, revenue in report_rows),
    )

    with pytest.raises(SystemExit):
        run("reset")
    fact_path = warehouse.table(FACT).location()
    run("reset", "--yes")
    run("superseded")
    assert fact_path in capsys.readouterr().out and not warehouse.table(FACT).exists()
