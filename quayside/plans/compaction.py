"""Compact the small files that incremental loads leave in a line item table partitioned by ``Year``."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import sum_as_decimal
from quayside.operators.frames import stacked
from quayside.operators.lines import build_classified_lines
from quayside.plans.lookup_upkeep import CLASSIFIED_LINES
from quayside.sources import files
from quayside.sources.scratch import materialize
from quayside.sources.store import Store, ReconciliationError

# A partition is compact if it has at most ceil(size / COMPACT_FILE_BYTES) files. Rewrites aim for TARGET_FILE_BYTES.
COMPACT_FILE_BYTES = 32 * 2**20
TARGET_FILE_BYTES = 128 * 2**20

# A quarter usually spans only one or two files, and Parquet reads can be split only at row group boundaries.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}


class PartitionFileStats(NamedTuple):
    """File count and total size in bytes of one ``Year`` partition."""

    files: int
    size: int

    @property
    def is_compact(self) -> bool:
        """Whether the partition has too few files to be worth compacting."""
        return self.files <= math.ceil(self.size / COMPACT_FILE_BYTES)


def load_by_quarter(store: Store, valued_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Backfill history with one append per ``received_at`` quarter, and return each year's ``load_count``.

    Lines are cleaned in a single pass, and each load reads only its own quarter. Committed loads are skipped.
    """
    quarter = (F.year("received_at") * 10 + F.quarter("received_at")).alias("quarter")
    lines = materialize(
        build_classified_lines(valued_df, lookup, quarter),
        "quarterly-loads",
        "quarter",
        **_SMALL_ROW_GROUPS,
    )
    # If the input is empty, run one empty load so the table is still created with its schema.
    for (quarter_id,) in lines.select("quarter").distinct().orderBy(
        "quarter"
    ).collect() or [(0,)]:
        if not store.has_applied(f"quarter-{quarter_id}"):
            with store.change(f"quarter-{quarter_id}") as txn:
                batch_df = lines.filter(F.col("quarter").eqNullSafe(quarter_id)).drop(
                    "quarter"
                )
                txn.append(CLASSIFIED_LINES, batch_df, "Year", merge=False)
    return (
        lines.select("Year", "quarter")
        .distinct()
        .groupBy("Year")
        .agg(F.count("*").alias("load_count"))
    )


def get_partition_file_stats(
    store: Store, name: str = CLASSIFIED_LINES
) -> dict[int, PartitionFileStats]:
    """Return the file count and size of each ``Year`` partition, as reported by the file system."""
    return {
        year: PartitionFileStats(
            *map(sum, zip(*(files.get_disk_usage(store.spark, path) for path in paths)))
        )
        for year, paths in store.partitions(name).items()
    }


def compute_year_control_totals(lines: DataFrame) -> DataFrame:
    """Compute the control totals that compaction must preserve: ``line_count`` and exact landed cost per year."""
    landed_cost = sum_as_decimal("GrandTotal_INR").alias("GrandTotal_INR")
    return lines.groupBy("Year").agg(F.count("*").alias("line_count"), landed_cost)


def _compact_partitions(
    store: Store, name: str, stats_by_year: dict[int, PartitionFileStats]
) -> None:
    """Rewrite the given partitions into fewer files, using ``coalesce`` to avoid a shuffle."""
    table_df = store.read(name)
    compacted_df = stacked(
        table_df.filter(F.col("Year") == year).coalesce(
            max(1, stats.size // TARGET_FILE_BYTES)
        )
        for year, stats in stats_by_year.items()
    )
    # Spark runs a union of only single-partition inputs as one task. An empty scan keeps the years in separate tasks.
    compacted_df = compacted_df.unionByName(
        table_df.filter(F.col("Year") > max(store.partitions(name)))
    )
    expected = set(
        compute_year_control_totals(
            table_df.filter(F.col("Year").isin(*stats_by_year))
        ).collect()
    )
    with store.change() as txn:
        actual = set(
            compute_year_control_totals(
                txn.replace_partitions(name, compacted_df, "Year")
            ).collect()
        )
        if actual != expected:
            raise ReconciliationError(
                f"Compaction would change the years {sorted({row.Year for row in actual ^ expected})}"
            )


def compact(store: Store, name: str = CLASSIFIED_LINES) -> DataFrame:
    """Compact fragmented ``Year`` partitions, and return each year's file counts before and after.

    New files are committed only once they are fully written and their row count and landed cost match the old
    files. Very small files shrink considerably when merged, so more than one pass may be needed.
    """
    stats_before = stats_after = get_partition_file_stats(store, name)
    fragmented = {
        year: stats for year, stats in stats_before.items() if not stats.is_compact
    }
    while fragmented:
        _compact_partitions(store, name, fragmented)
        stats_after = get_partition_file_stats(store, name)
        reduced_years = [
            year
            for year in fragmented
            if year in stats_after and stats_after[year].files < fragmented[year].files
        ]
        fragmented = {
            year: stats_after[year]
            for year in reduced_years
            if not stats_after[year].is_compact
        }
    report_rows = [
        (year, stats_before[year].files, *stats) for year, stats in stats_after.items()
    ]
    return store.spark.createDataFrame(
        report_rows,
        "Year int, files_before bigint, files_after bigint, bytes_after bigint",
    )
