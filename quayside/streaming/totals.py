"""Running totals over the stream of shipment lines."""

from pyspark.sql import DataFrame

from quayside.operators.classification import classify
from quayside.operators.lines import valued_lines
from quayside.operators.trends import compute_monthly_trend
from quayside.sources.store import Change
from quayside.streaming.jobs import StreamJob, build_update_job

MONTHLY_TOTALS = "monthly_totals"


def monthly_totals(raw: DataFrame, lookup: DataFrame, output: str) -> StreamJob:
    """Maintain ``monthly_totals`` per main category. A late line updates the totals for its shipment month.

    No watermark is needed because the state holds only one row per month and category.
    """

    def upsert_totals(updates_df: DataFrame, change: Change) -> None:
        change.upsert(MONTHLY_TOTALS, updates_df, ["month_start", "MAIN_CATEGORY"])

    totals_df = compute_monthly_trend(
        classify(valued_lines(raw), lookup), "MAIN_CATEGORY"
    )
    return build_update_job(totals_df, output, MONTHLY_TOTALS, upsert_totals)
