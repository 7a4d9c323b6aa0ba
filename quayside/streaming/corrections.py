"""Join the corrections stream to the shipment lines stream.

Either side may arrive arbitrarily late, so nothing is buffered in Spark's state store, which would eventually have
to evict it. Instead, line arrival times and amounts, as well as corrections, are appended to narrow tables in which
each micro-batch looks up only its own line IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import landed_cost
from quayside.operators.cleaning import type_cells
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.joins import lookup_by_keys
from quayside.sources.scratch import materialize
from quayside.sources.store import Change
from quayside.streaming.jobs import StreamJob, build_update_job

EFFECTS = "correction_effects"
LINE_AMOUNTS = "line_amounts"
KNOWN_CORRECTIONS = "known_corrections"

CORRECTION_WINDOW_DAYS = 30

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 10**6


def _compute_correction_effects(
    lines_df: DataFrame, corrections: DataFrame, prompt_days: int
) -> DataFrame:
    gap_micros = F.abs(F.timestamp_diff("MICROSECOND", "received_at", "corrected_at"))
    cost_delta = (F.col("corrected_inr") - F.col("original_inr")).alias("change_inr")
    return (
        corrections.join(lines_df, "line_id")
        .filter(gap_micros <= prompt_days * _MICROSECONDS_PER_DAY)
        .select("correction_id", "line_id", "original_inr", "corrected_inr", cost_delta)
    )


def correction_effects(
    raw: DataFrame,
    corrections: DataFrame,
    output: str,
    prompt_days: int = CORRECTION_WINDOW_DAYS,
) -> StreamJob:
    """Append to ``correction_effects`` the change in landed cost that each correction makes to its line.

    Only corrections made within ``prompt_days`` before or after the line's arrival are included. An undated or
    cancelled version has a cost of 0. Rows may arrive in any order, and repeated corrections are deduplicated.
    """
    amount = F.when(F.col("DATE").isNotNull(), landed_cost()).otherwise(0)
    lines_df = type_cells(raw).select(
        "line_id", "received_at", amount.alias("original_inr")
    )
    corrections_df = type_cells(corrections).select(
        *(
            F.col(name).alias(name)
            for name in ("line_id", "correction_id", "corrected_at")
        ),
        F.when(F.col("change_kind") == "cancel", 0)
        .otherwise(amount)
        .alias("corrected_inr"),
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        events_df = materialize(batch_df.sortWithinPartitions("line_id"), "arrivals")
        dedup_keys = ["line_id", "correction_id"]
        new_lines_df = change.append(
            LINE_AMOUNTS,
            events_df.select(*lines_df.columns).dropna(subset="original_inr"),
        )
        incoming_df = (
            events_df.select(*corrections_df.columns)
            .dropna(subset="corrected_inr")
            .dropDuplicates(dedup_keys)
        )
        existing_df = lookup_by_keys(
            change.read(KNOWN_CORRECTIONS, or_empty=incoming_df.schema),
            events_df,
            "line_id",
        )
        unseen_df = incoming_df.join(
            existing_df, dedup_keys, "left_anti"
        ).sortWithinPartitions("line_id")
        new_corrections_df = change.append(KNOWN_CORRECTIONS, unseen_df)
        matched_lines_df = lookup_by_keys(
            change.read(LINE_AMOUNTS), new_corrections_df, "line_id"
        )
        effects_df = _compute_correction_effects(
            matched_lines_df, new_corrections_df, prompt_days
        ).union(_compute_correction_effects(new_lines_df, existing_df, prompt_days))
        change.append(EFFECTS, cast_decimals_to_double(effects_df))

    return build_update_job(
        lines_df.unionByName(corrections_df, allowMissingColumns=True),
        output,
        EFFECTS,
        process_batch,
    )
