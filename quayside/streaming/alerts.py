"""Alerts for lines whose duty rate is well above the historical mean for their HS code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import sum_columns, round_rate, safe_divide
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import broadcast_if_small
from quayside.operators.lines import valued_lines
from quayside.operators.ordering import with_running_totals
from quayside.sources.scratch import materialize
from quayside.sources.store import Change
from quayside.streaming.jobs import StreamJob, build_update_job

ALERTS = "duty_alerts"
HISTORY = "duty_history"

_EVENT_KEY_COLUMNS = ["HS_CODE", "received_at"]


def _compact_history(totals_df: DataFrame) -> DataFrame:
    """Compact each HS code to two rows: its latest timestamp, which the next batch may add to, and prior totals."""
    latest = F.max(
        F.struct("received_at", "lines", "rate_sum", "history_count", "history_sum")
    )
    latest_df = (
        totals_df.groupBy("HS_CODE")
        .agg(latest.alias("latest"))
        .select("HS_CODE", "latest.*")
    )
    # A null timestamp sorts before all others.
    prior_totals = F.struct(
        F.lit(None).alias("received_at"),
        F.col("history_count").alias("lines"),
        F.col("history_sum").alias("rate_sum"),
    )
    return latest_df.select(
        "HS_CODE",
        F.inline(F.array(F.struct("received_at", "lines", "rate_sum"), prior_totals)),
    )


def duty_alerts(
    raw: DataFrame, output: str, margin: float = 0.1, min_history: int = 10
) -> StreamJob:
    """Append to ``duty_alerts`` each line whose duty rate exceeds its historical mean by more than ``margin``.

    The mean covers lines with the same HS code that were received strictly earlier. Batches must arrive in
    ``received_at`` order, but may be split anywhere, even within one timestamp. Lines are pre-aggregated by
    HS code and timestamp before sorting, so a hot key does not overload a single task.
    """

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        lines_df = materialize(batch_df, "duty-rates")
        increments_df = lines_df.select(
            *_EVENT_KEY_COLUMNS,
            F.lit(1).alias("lines"),
            F.col("Duty_pct").alias("rate_sum")
        )
        totals_df = with_running_totals(
            increments_df.unionByName(
                change.read(HISTORY, or_empty=increments_df.schema)
            )
            .groupBy(*_EVENT_KEY_COLUMNS)
            .agg(*sum_columns("lines", "rate_sum")),
            {"history_count": F.col("lines"), "history_sum": F.col("rate_sum")},
            order=["received_at"],
            by=["HS_CODE"],
            including_own=False,
        )
        totals_df = materialize(totals_df, "duty-histories")
        alerts_df = (
            lines_df.join(
                broadcast_if_small(
                    totals_df.filter(F.col("history_count") >= min_history)
                ),
                _EVENT_KEY_COLUMNS,
            )
            .withColumn("history_mean", safe_divide("history_sum", "history_count"))
            .filter(round_rate(F.col("Duty_pct") - F.col("history_mean")) > margin)
        )
        change.append(
            ALERTS, alerts_df.select(*lines_df.columns, "history_count", "history_mean")
        )
        change.replace(HISTORY, _compact_history(totals_df))

    rates_df = select_with_pushdown_barrier(
        valued_lines(raw), "line_id", "received_at", "HS_CODE", "Duty_pct"
    ).dropna()
    return build_update_job(rates_df, output, ALERTS, process_batch)
