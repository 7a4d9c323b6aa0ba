"""Ranks, running totals and lag over groups of any size.

A standard window sorts each group in a single task. Here the rows are range-partitioned into slices of similar
size, each slice is windowed independently, and only one row per slice and group is carried across slice
boundaries. ``order`` must be unique within each group, and the ``by`` columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import zero_if_null
from quayside.operators.joins import broadcast_if_small, join_side
from quayside.sources.scratch import materialize

LARGE_GROUP_ROWS = 100_000

# Expected number of rows sampled from a group that is exactly at the large-group threshold.
_SAMPLED_ROWS = 50
_SLICE_COLUMN = "_slice"


def _assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add each row's partition ID as its slice ID.

    Range boundaries are sampled, so the result is materialized to give all readers the same slices.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(_SLICE_COLUMN, F.spark_partition_id()),
        "slices",
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition directly by slice ID, as hash partitioning would give some tasks several slices and others none.

    Each slice was written as one file, so the file count is the number of slices.
    """
    return sliced.repartitionById(max(len(sliced.inputFiles()), 1), _SLICE_COLUMN)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    including_own: bool = True,
) -> DataFrame:
    """Add a per-group cumulative sum for each entry in ``totals``, including the current row if ``including_own``."""
    sliced = _assign_range_slices(df, [*by, *order])
    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(
            zero_if_null(F.sum(name).over(preceding_slices)).alias(name)
            for name in totals
        )
    )
    offsets = (
        sliced.groupBy(*by, _SLICE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(*by, _SLICE_COLUMN, preceding_totals.alias("_offset"))
    )
    frame_end = Window.currentRow if including_own else -1
    running_window = (
        Window.partitionBy(*by, _SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        _repartition_by_slice(sliced)
        .withColumns(
            {
                name: zero_if_null(F.sum(value).over(running_window))
                for name, value in totals.items()
            }
        )
        .join(join_side(offsets), [*by, _SLICE_COLUMN])
        .select(
            *df.columns,
            *((F.col("_offset")[name] + F.col(name)).alias(name) for name in totals),
        )
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group, with no gaps or ties."""
    return with_running_totals(df, {output_col: F.lit(1)}, order, by)


def _lag_across_slices(
    df: DataFrame,
    row_struct: Column,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Lag within each slice. A slice's first row gets the previous slice's last row if both are in the same group."""
    sliced = _assign_range_slices(df, [*by, *order])
    last_rows = sliced.groupBy(_SLICE_COLUMN).agg(F.max(row_struct).alias("_last"))
    boundary_rows = last_rows.select(
        _SLICE_COLUMN,
        F.lag("_last").over(Window.orderBy(_SLICE_COLUMN)).alias("_carried"),
    )
    is_same_group = F.struct(*by) == F.struct(
        *(F.col("_carried")[key].alias(key) for key in by)
    )
    return (
        _repartition_by_slice(sliced)
        .withColumn(
            output_col,
            F.lag(row_struct).over(
                Window.partitionBy(*by, _SLICE_COLUMN).orderBy(*order)
            ),
        )
        # Safe to broadcast: there is at most one boundary row per shuffle partition.
        .join(F.broadcast(boundary_rows), _SLICE_COLUMN)
        .select(
            *df.columns,
            F.coalesce(output_col, F.when(is_same_group, F.col("_carried"))).alias(
                output_col
            ),
        )
    )


def with_previous_row(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add the previous row in the group as a struct, which is null for the group's first row.

    Only groups of about ``large_group_rows`` rows or more are sliced; the rest use a standard window with a single
    shuffle. Group sizes are estimated by sampling, which only affects performance: both paths are exact.
    """
    df = materialize(df, "histories")
    fraction = min(_SAMPLED_ROWS / large_group_rows, 1.0)
    sample_counts = df.sample(fraction, seed=0).groupBy(*by).count()
    large_keys = materialize(
        sample_counts.filter(F.col("count") >= fraction * large_group_rows).select(*by),
        "large-groups",
    )
    row_struct = F.struct(
        *by, *order, *(column for column in df.columns if column not in (*by, *order))
    )
    previous_row = F.lag(row_struct).over(Window.partitionBy(*by).orderBy(*order))
    if large_keys.isEmpty():
        return df.withColumn(output_col, previous_row)
    small_groups, large_groups = (
        df.join(broadcast_if_small(large_keys), list(by), how)
        for how in ("left_anti", "left_semi")
    )
    combined = small_groups.withColumn(output_col, previous_row).unionByName(
        _lag_across_slices(large_groups, row_struct, output_col, order, by)
    )
    return combined.select(*df.columns, output_col)


def get_top_n(
    df: DataFrame, n: int, rank_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``rank_col``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def landed_cost_order(tiebreaker: str) -> list[Column]:
    """Return the sort order used by all rankings: ``GrandTotal_INR`` descending, then ``tiebreaker`` ascending."""
    return [F.col("GrandTotal_INR").desc(), F.col(tiebreaker).asc()]
