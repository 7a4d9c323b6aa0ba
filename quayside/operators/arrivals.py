"""Split historical data into consecutive time-based batches to replay it as incremental loads."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_time_boundaries(
    df: DataFrame, time_column: str, num_batches: int
) -> list[str]:
    """Return the timestamps that split ``df`` into ``num_batches`` of roughly equal size, or ``[]`` if it is empty."""
    if num_batches < 2:
        return []
    boundaries = F.approx_percentile(
        time_column, [i / num_batches for i in range(1, num_batches)], 100
    )
    return df.agg(boundaries.cast("array<string>")).first()[0] or []


def split_by_time(
    df: DataFrame, time_column: str, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into ``[start, end)`` time ranges. The first and last are unbounded, so all times are covered."""
    event_time = F.col(time_column)
    batches = []
    for start, end in pairwise(
        [
            None,
            *(F.lit(boundary).cast("timestamp_ntz") for boundary in boundaries),
            None,
        ]
    ):
        batch = df if start is None else df.filter(event_time >= start)
        batches.append(batch if end is None else batch.filter(event_time < end))
    return batches
