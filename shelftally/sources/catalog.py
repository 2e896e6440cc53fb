"""Spark catalog registration, so that warehouse tables can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, count_if, lead

from shelftally.functions.measures import total
from shelftally.sources.raw import extract_day_from_path, parse_day
from shelftally.sources.schemas import RAW_FILE_SCHEMA
from shelftally.sources.warehouse import TABLES, Warehouse

NAMESPACES = ("raw", *dict.fromkeys(namespace for namespace, _ in TABLES.values()))
RAW_TABLE = "raw.products"

_WRITTEN_RAW_TABLE = "raw.written_products"
_METADATA_NAMESPACE = "facts"


def create_namespaces(spark: SparkSession) -> None:
    """Create any missing namespaces."""
    for namespace in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def register_raw_table(warehouse: Warehouse) -> DataFrame:
    """Register the raw folder anew as ``raw.products``, with the rows that the folder reads as.

    That is an external table of the written snapshots, so no file is touched. If dropped-in files
    count too, it is a view that conforms them and adds them to that table.
    """
    spark = warehouse.spark
    create_namespaces(spark)
    unregister(spark, RAW_TABLE)
    unregister(spark, _WRITTEN_RAW_TABLE)
    union_query = warehouse.raw.union_sql(_WRITTEN_RAW_TABLE)
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "part-*"}
    table_name = _WRITTEN_RAW_TABLE if union_query else RAW_TABLE
    spark.catalog.createTable(
        table_name, warehouse.raw.path, "parquet", RAW_FILE_SCHEMA, **options
    )
    if union_query:
        spark.sql(f"CREATE VIEW {RAW_TABLE} AS {union_query}")
    return spark.table(RAW_TABLE)


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register every stored table as an external one, such as ``dimensions.dim_product``.

    Returns the names. The catalog also notes the warehouse, for ``is_registered``.
    """
    spark, registered_names = warehouse.spark, []
    create_namespaces(spark)
    spark.sql(
        f"COMMENT ON NAMESPACE {_METADATA_NAMESPACE} IS :root",
        {"root": warehouse.raw.path},
    )
    if warehouse.raw.days():
        register_raw_table(warehouse)
        registered_names.append(RAW_TABLE)
    for table_name, (namespace, _) in TABLES.items():
        table, full_name = warehouse.table(table_name), f"{namespace}.{table_name}"
        unregister(spark, full_name)
        if location := table.location():
            df = table.read_days([]) if table.day else table.read()
            ddl = f"({df.schema.toDDL()}) USING parquet"
            if table.day:
                ddl += f" PARTITIONED BY ({table.day})"
            spark.sql(
                f"CREATE TABLE {full_name} {ddl} LOCATION :folder", {"folder": location}
            )
            if table.day and (days := table.days()):
                partitions = " ".join(
                    f"PARTITION ({table.day} = '{day}')" for day in days
                )
                spark.sql(f"ALTER TABLE {full_name} ADD {partitions}")
            registered_names.append(full_name)
    return registered_names


def is_registered(warehouse: Warehouse) -> bool:
    """Return whether this warehouse is the one registered in the catalog."""
    catalog = warehouse.spark.catalog
    return (
        catalog.databaseExists(_METADATA_NAMESPACE)
        and catalog.getDatabase(_METADATA_NAMESPACE).description == warehouse.raw.path
    )


def summarize_raw_table(raw_df: DataFrame) -> DataFrame:
    """Compute summary statistics for the registered raw table, by the day in each file path."""
    matches_file_day = col("extracted_at").eqNullSafe(col("file_day"))
    return (
        raw_df.withColumn("file_day", extract_day_from_path())
        .groupBy("file_day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("products"),
            count_if(col("id").isNull()).alias("null_ids"),
            count_if(~matches_file_day).alias("other_day_rows"),
            total("price").alias("price_sum"),
        )
        .withColumn("file_day", parse_day("file_day"))
        .withColumn(
            "is_run_day", lead("file_day").over(Window.orderBy("file_day")).isNull()
        )
    )


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a view or external table from the catalog if it exists."""
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is not an external table; dropping it could lose data."
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
