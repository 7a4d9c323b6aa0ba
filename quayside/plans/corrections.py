"""Upsert amendments and cancellations into the stored raw table.

Each stored line records the version of its latest correction, and cancelled lines are retained as tombstones.
This prevents a late-arriving older correction from overwriting a newer one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.cleaning import raw_snapshot
from quayside.operators.frames import stacked
from quayside.operators.joins import broadcast_if_small, lookup_by_keys
from quayside.schema import SHEET_COLUMNS
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.store import Store

CORRECTED_LINES = "corrected_lines"


def init_raw_table(store: Store, raw_df: DataFrame) -> None:
    """Create the raw table that corrections are merged into, if it does not already exist."""
    if CORRECTED_LINES in store.tables:
        return
    lines = raw_snapshot(raw_df).select(
        "line_id",
        F.lit(True).alias("was_received"),
        F.lit(None)
        .cast("struct<corrected_at: timestamp_ntz, correction_id: bigint>")
        .alias("stamp"),
        F.lit(False).alias("cancelled"),
        *SHEET_COLUMNS,
    )
    with store.change() as txn:
        txn.replace(CORRECTED_LINES, lines)


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    version_key = F.struct(
        *(F.col(name).alias(name) for name in ("corrected_at", "correction_id"))
    )
    is_cancelled = F.col("change_kind").eqNullSafe("cancel")
    record = F.struct(
        version_key.alias("stamp"), is_cancelled.alias("cancelled"), *SHEET_COLUMNS
    )
    return (
        raw_snapshot(corrections)
        .groupBy("line_id")
        .agg(F.max_by(record, version_key).alias("version"))
    )


def with_corrections(
    lines: DataFrame,
    corrections: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return line IDs and values with all corrections applied, for jobs that do not maintain a raw table.

    ``lines`` must be raw, or the output of ``clean_fn`` if one is given. ``clean_fn`` must be a row-wise transform.
    It is applied only to the amended lines, so unchanged lines are not reprocessed.
    """
    latest_df = materialize(
        _get_latest_corrections(corrections).select("line_id", "version.*"),
        "corrections",
    )
    amended_df = latest_df.filter(~F.col("cancelled")).select("line_id", *SHEET_COLUMNS)
    lines, amended_df = (
        (raw_snapshot(lines), amended_df)
        if clean_fn is None
        else (lines, clean_fn(amended_df))
    )
    unchanged_df = lines.join(
        broadcast_if_small(latest_df.select("line_id")), "line_id", "left_anti"
    )
    return stacked([unchanged_df.select(*amended_df.columns), amended_df])


@scratch_scope()
def apply_corrections(store: Store, corrections: DataFrame) -> None:
    """Merge one batch of corrections. The merge is idempotent and independent of batch order.

    A ``change_kind`` of ``cancel`` soft-deletes the line. Any other kind overwrites all its values, or inserts it.
    Only changed lines are written.
    """
    incoming_df = materialize(_get_latest_corrections(corrections), "corrections")
    existing_df = lookup_by_keys(
        store.read(CORRECTED_LINES), incoming_df, "line_id"
    ).select("line_id", "was_received", "stamp")
    updates_df = (
        incoming_df.join(existing_df, "line_id", "left")
        .filter(F.col("stamp").isNull() | (F.col("version.stamp") > F.col("stamp")))
        .select(
            "line_id",
            F.col("was_received").eqNullSafe(True).alias("was_received"),
            "version.*",
        )
    )
    with store.change() as txn:
        txn.upsert(CORRECTED_LINES, updates_df, ["line_id"])


def read_corrected_lines(store: Store) -> DataFrame:
    """Read the corrected raw lines, excluding tombstones. ``origin`` is ``original``, ``replaced`` or ``added``."""
    origin = (
        F.when(F.col("stamp").isNull(), "original")
        .when(F.col("was_received"), "replaced")
        .otherwise("added")
    )
    active_df = store.read(CORRECTED_LINES).filter(~F.col("cancelled"))
    return active_df.select("line_id", origin.alias("origin"), *SHEET_COLUMNS)
