"""Per-supplier aggregates, updated incrementally from lines that may arrive out of order.

Each micro-batch is pre-aggregated by supplier and then merged with the stored rows of those suppliers.
Only the affected suppliers are upserted, so the cost of a batch is proportional to the data it changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import sum_columns
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import lookup_by_keys
from quayside.operators.lines import valued_lines
from quayside.sources.scratch import materialize
from quayside.sources.store import Change
from quayside.streaming.jobs import StreamJob, build_update_job

PROFILES = "supplier_profiles"
KNOWN_CODES = "supplier_codes"
SPELLS = "supplier_spells"

MAX_GAP_DAYS = 30


def _union_with_stored_rows(
    change: Change, table: str, incoming_df: DataFrame, supplier_key: str
) -> DataFrame:
    """Union the incoming rows with the stored rows of the same suppliers."""
    return incoming_df.unionByName(
        lookup_by_keys(
            change.read(table, or_empty=incoming_df.schema), incoming_df, supplier_key
        )
    )


def _merge_profiles(partials_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial profiles, including single-line ones, by key. The merge is commutative and associative."""
    return (
        partials_df.groupBy(*group_cols)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max(F.struct("last_date", "last_line_id", "last_model")).alias("last"),
            *sum_columns("line_count", "code_count", "GrandTotal_INR"),
        )
        .select("*", "last.*")
        .drop("last")
    )


def supplier_profiles(raw: DataFrame, output: str) -> StreamJob:
    """Maintain ``supplier_profiles``: first and last shipment, line and distinct code counts, landed cost, latest model.

    Distinct codes are counted exactly by anti-joining against the (supplier, code) pairs stored in
    ``supplier_codes``, which avoids an unbounded in-memory set.
    """
    key_cols = ["SUPPLIER_IEC", "HS_CODE"]

    def upsert_profiles(batch_df: DataFrame, change: Change) -> None:
        per_code_df = materialize(
            _merge_profiles(batch_df, *key_cols), "supplier-codes"
        )
        pairs_df = per_code_df.select(*key_cols).dropna()
        known_codes_df = lookup_by_keys(
            change.read(KNOWN_CODES, or_empty=pairs_df.schema), pairs_df, "SUPPLIER_IEC"
        )
        new_codes_df = change.append(
            KNOWN_CODES,
            pairs_df.join(known_codes_df, key_cols, "left_anti").sortWithinPartitions(
                *key_cols
            ),
        )
        incoming_df = per_code_df.unionByName(
            new_codes_df.withColumn("code_count", F.lit(1)), allowMissingColumns=True
        )
        partials_df = _union_with_stored_rows(
            change, PROFILES, incoming_df.drop("HS_CODE"), "SUPPLIER_IEC"
        )
        change.upsert(
            PROFILES, _merge_profiles(partials_df, "SUPPLIER_IEC"), ["SUPPLIER_IEC"]
        )

    line_profiles_df = valued_lines(raw).select(
        "SUPPLIER_IEC",
        "HS_CODE",
        F.col("DATE").alias("first_date"),
        F.col("DATE").alias("last_date"),
        F.col("line_id").alias("last_line_id"),
        F.col("PARSED_MODEL").alias("last_model"),
        F.lit(1).alias("line_count"),
        F.lit(0).alias("code_count"),
        "GrandTotal_INR",
    )
    return build_update_job(line_profiles_df, output, PROFILES, upsert_profiles)


def _merge_spells(sessions_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each supplier's sessions that overlap or are at most ``max_gap_days`` apart.

    Window partitions stay small because a supplier has at most about one row per day.
    """
    supplier_window = Window.partitionBy("IEC").orderBy("first_day", "last_day")
    prev_max_last_day = F.max("last_day").over(
        supplier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_break", F.datediff("first_day", prev_max_last_day) > max_gap_days
        )
        .withColumn("spell", F.count_if("after_break").over(supplier_window))
        .groupBy("IEC", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *sum_columns("line_count", "GrandTotal_INR"),
        )
        .drop("spell")
    )


def supplier_spells(
    raw: DataFrame, output: str, max_gap_days: int = MAX_GAP_DAYS
) -> StreamJob:
    """Maintain ``supplier_spells``: activity sessions per non-null supplier, split at gaps over ``max_gap_days``.

    Late lines are never dropped. If one bridges the gap between two sessions, the merged session replaces both.
    """

    def upsert_sessions(batch_df: DataFrame, change: Change) -> None:
        daily_df = batch_df.groupBy("IEC", F.col("day").alias("first_day")).agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("line_count"),
            *sum_columns("GrandTotal_INR"),
        )
        sessions_df = _union_with_stored_rows(
            change, SPELLS, materialize(daily_df, "supplier-days"), "IEC"
        )
        change.upsert(SPELLS, _merge_spells(sessions_df, max_gap_days), ["IEC"])

    lines_df = select_with_pushdown_barrier(
        valued_lines(raw),
        "IEC",
        F.col("DATE").cast("date").alias("day"),
        "GrandTotal_INR",
    )
    return build_update_job(
        lines_df.filter(F.col("IEC").isNotNull()), output, SPELLS, upsert_sessions
    )
