"""Publish a set of tables atomically, so readers never see a mix of old and new versions."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import sum_as_decimal
from quayside.operators.frames import cast_decimals_to_double, stacked
from quayside.operators.ordering import landed_cost_order
from quayside.sources.store import Store
from quayside.sources.tables import isolate_rare_partitions

# Most report tables are small, so they are written concurrently to improve cluster utilization.
CONCURRENT_WRITES = 6

_PARTITION_COLUMNS = {"cleaned_shipments": "Year"}


def sort_report_table(df: DataFrame, table_name: str) -> DataFrame:
    """Sort a report table into display order. Line-level tables have no defined order and are returned unchanged."""
    sort_cols = {
        "year_summary": ["Year"],
        "hsn_summary": ["Rank"],
        "hsn_top_with_others": ["Rank"],
        "hsn_top_share": ["Rank"],
        "model_summary": ["Year", *landed_cost_order("PARSED_MODEL")],
        "top_models_latest_year": ["model_rank"],
        "supplier_summary": ["Year", *landed_cost_order("SUPPLIER_IEC")],
        "active_suppliers": landed_cost_order("SUPPLIER_IEC"),
        "top_supplier_trend": ["Year", "SUPPLIER_IEC"],
        "supplier_trend_pivot": ["Year"],
        "lookup": ["HS_CODE"],
    }.get(table_name)
    return df if sort_cols is None else df.orderBy(*sort_cols)


def write_report(
    tables: Mapping[str, DataFrame] | Iterable[tuple[str, DataFrame]],
    path: str,
    fmt: str = "parquet",
    retire: Iterable[str] = (),
) -> Store:
    """Write the tables under ``path``, sorted and with decimals cast to doubles, overwriting previous versions.

    Each write is submitted as soon as ``tables`` yields the table. Other existing tables are preserved, except
    those listed in ``retire``, which are dropped.
    """
    table_iter = iter(tables.items() if isinstance(tables, Mapping) else tables)
    first_table = next(table_iter)
    spark = first_table[1].sparkSession
    store = Store(spark, path)
    with store.change() as txn, ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        for name in retire:
            txn.drop(name)

        def write_table(name: str, df: DataFrame) -> None:
            if partition_by := _PARTITION_COLUMNS.get(name):
                df = isolate_rare_partitions(df, partition_by)
            txn.replace(
                name,
                cast_decimals_to_double(sort_report_table(df, name)),
                partition_by,
                fmt,
            )

        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), *table)
            for table in chain([first_table], table_iter)
        ]
        for future in futures:
            future.result()
    return store


def register_views(store: Store, database: str) -> None:
    """Register a catalog view named after each Parquet report table, for dashboards and SQL clients.

    Every run writes to a new directory. Call this after each run to point the views at the latest data.
    """

    def quote_identifier(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for name in store.tables:
        view = f"{quote_identifier(database)}.{quote_identifier(name)}"
        location = quote_identifier(store.location(name))
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{location}"
        )


def describe_report(store: Store) -> DataFrame:
    """Return each stored table's ``row_count`` and total landed cost (null if the table has no such column)."""

    def describe_table(name: str) -> DataFrame:
        df = store.read(name)
        amount = (
            F.col("GrandTotal_INR")
            if "GrandTotal_INR" in df.columns
            else F.lit(None).cast("double")
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_as_decimal(amount).alias("grand_total_inr"),
        )

    return cast_decimals_to_double(stacked(map(describe_table, store.tables)))
