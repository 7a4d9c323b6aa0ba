"""DataFrame utilities for column selection, schemas and query plan control."""

from collections.abc import Container, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayside.schema import LINE_KEYS


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_line_key_columns(lines: DataFrame) -> list[str]:
    """Return the available key columns that identify each row's source line."""
    return [name for name in LINE_KEYS if name in lines.columns]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate size from the source files, scaled for column pruning. Filters and grouping do not lower the estimate."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def select_with_pushdown_barrier(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select``, but block predicate pushdown so downstream filters and joins do not recompute the columns.

    Spark pushes a filter below a projection by inlining the expression for each column it references.
    For parsed columns, this evaluates the same regular expressions several times per row. A filter on a
    generator's output cannot be pushed down, and a single-row generator has negligible overhead.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown for this column only. See :func:`select_with_pushdown_barrier`."""
    return rows.withColumn(name, F.explode(F.array(value)))


def split_generated_code(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing downstream operators into a separate generated method.

    Whole-stage codegen fuses a chain of projections into one Java method. The JVM does not JIT-compile
    methods over 8,000 bytes, so they run several times slower. A generator starts a new method, and this
    single-row generator still allows predicate pushdown and column pruning.
    """
    return with_column_once(rows, "_split", F.lit(0)).drop("_split")


def stacked(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def cast_decimals_to_double(rows: DataFrame, but: Container[str] = ()) -> DataFrame:
    """Cast decimal columns not listed in ``but`` to double. Apply this last, after all aggregations and comparisons."""
    decimal_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DecimalType) and field.name not in but
    ]
    return (
        rows.withColumns({name: named(name).cast("double") for name in decimal_columns})
        if decimal_columns
        else rows
    )
