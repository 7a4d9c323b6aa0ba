"""Incrementally refresh the cleaned table and the yearly report without rescanning earlier loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import (
    SUMMARY_TOTALS,
    sum_columns,
    safe_divide,
    summary_total_aggs,
)
from quayside.operators.lines import (
    build_classified_lines,
    with_duty_flag,
    valued_lines,
)
from quayside.operators.trends import yoy_growth
from quayside.plans.lookup_upkeep import CLASSIFIED_LINES
from quayside.sources.store import Store
from quayside.sources.tables import isolate_rare_partitions

YEAR_SUMMARY = "year_summary"
SUMMARY_HISTORY = "year_summary_history"

# Partial aggregates stored per year so the global duty threshold can be updated incrementally.
_RATE_SUM_COLUMNS = ("rated_lines", "rate_sum")


def apply_load(
    store: Store, load_no: int, raw_df: DataFrame, lookup: DataFrame
) -> bool:
    """Append a batch of raw lines from any years, and update the year summary and the duty threshold.

    Returns False without making changes if this load was already committed, so all loads can be replayed after
    an interruption. A snapshot of the summary is appended to ``year_summary_history`` with each load.
    """
    load_id = f"load-{load_no}"
    if store.has_applied(load_id):
        return False
    lines = build_classified_lines(valued_lines(raw_df), lookup)
    with store.change(load_id) as txn:
        appended_df = txn.append(
            CLASSIFIED_LINES, isolate_rare_partitions(lines, "Year"), "Year"
        )
        yearly_totals_df = appended_df.groupBy("Year").agg(
            *summary_total_aggs(),
            F.count("Duty_pct").alias("rated_lines"),
            F.sum("Duty_pct").alias("rate_sum"),
        )
        yearly_totals_df = yearly_totals_df.unionByName(
            store.read(YEAR_SUMMARY, or_empty=yearly_totals_df.schema).select(
                *yearly_totals_df.columns
            )
        )
        global_window = Window.partitionBy()
        summary_df = (
            yearly_totals_df.groupBy("Year")
            .agg(*sum_columns(*SUMMARY_TOTALS, *_RATE_SUM_COLUMNS))
            .transform(yoy_growth)
            .withColumn(
                "avg_duty_pct",
                safe_divide(
                    F.sum("rate_sum").over(global_window),
                    F.sum("rated_lines").over(global_window),
                ),
            )
        )
        summary_df = txn.replace(YEAR_SUMMARY, summary_df)
        txn.append(
            SUMMARY_HISTORY,
            summary_df.select(F.lit(load_no).alias("load_no"), "*").drop(
                *_RATE_SUM_COLUMNS
            ),
        )
    return True


def read_cleaned_lines(store: Store) -> DataFrame:
    """Read the cleaned lines from all committed loads.

    Every load changes the duty threshold, which affects the exception flags of existing lines. The flag is
    therefore computed at read time, so loads never have to rewrite historical data.
    """
    threshold_df = store.read(YEAR_SUMMARY).agg(
        F.max("avg_duty_pct").alias("avg_duty_pct")
    )
    return with_duty_flag(store.read(CLASSIFIED_LINES), threshold_df)
