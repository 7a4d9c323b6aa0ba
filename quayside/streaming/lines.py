"""Streaming jobs that clean shipment lines, deduplicate them, or ingest them from workbooks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quayside.operators.cleaning import typed_shipments, get_undated_shipments
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.lines import build_classified_lines, valued_lines
from quayside.operators.quality import shipment_fingerprint, with_file_totals
from quayside.schema import SHEET_COLUMNS
from quayside.sources.deliveries import list_skipped_files
from quayside.sources.store import Change
from quayside.sources.workbooks import parse_workbooks
from quayside.streaming.inbox import read_workbook_stream
from quayside.streaming.jobs import (
    LARGE_STATE_SETTINGS,
    StreamJob,
    build_append_job,
    build_update_job,
)

DELIVERY_LOG = "delivery_log"


def clean_shipments(raw: DataFrame, lookup: DataFrame, output: str) -> StreamJob:
    """Append lines to ``cleaned_shipments``, partitioned by year, or to ``undated_lines`` if they have no valid date.

    The duty flag is omitted because it requires the full dataset. The job is stateless, so late data is never dropped.
    """
    cleaned_job = build_append_job(
        cast_decimals_to_double(build_classified_lines(valued_lines(raw), lookup)),
        output,
        "cleaned_shipments",
        "Year",
    )
    undated_job = build_append_job(get_undated_shipments(raw), output, "undated_lines")
    return StreamJob(
        raw.sparkSession,
        [*cleaned_job.writers, *undated_job.writers],
        cleaned_job.result,
    )


def distinct_shipments(raw: DataFrame, output: str) -> StreamJob:
    """Deduplicate dated shipments and append them to ``distinct_shipments``, however late the duplicates arrive.

    The state store keeps one fingerprint per shipment on disk indefinitely.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["fingerprint"].unique(), batch["fingerprint"])
            )

    # Streaming deduplication has no map-side step, so all duplicates of a shipment would be shuffled to one task.
    shipments_df = cast_decimals_to_double(
        typed_shipments(raw).select(
            shipment_fingerprint().alias("fingerprint"), *SHEET_COLUMNS
        )
    )
    deduplicated_df = shipments_df.mapInArrow(
        deduplicate_batches, shipments_df.schema
    ).dropDuplicates(["fingerprint"])
    return build_append_job(
        deduplicated_df.drop("fingerprint"), output, "distinct_shipments"
    ).with_settings(LARGE_STATE_SETTINGS)


def _load_workbooks(deliveries: DataFrame, change: Change) -> None:
    ingest_result = parse_workbooks(deliveries)
    change.append(
        DELIVERY_LOG,
        with_file_totals(
            ingest_result.files, change.append("raw_lines", ingest_result.lines)
        ),
    )


def workbook_inbox(deliveries: DataFrame, output: str) -> StreamJob:
    """Append lines from incoming workbooks to ``raw_lines``, and per-file audit records to ``delivery_log``.

    An unusable file is logged with the reason and does not stop the stream.
    """
    return build_update_job(deliveries, output, DELIVERY_LOG, _load_workbooks)


def watch_workbook_folder(
    spark: SparkSession, folder: str, output: str, max_files: int | None = None
) -> StreamJob:
    """Build a job like :func:`workbook_inbox` for the files that arrive in ``folder``.

    Spark's file source skips empty and hidden files, so each micro-batch also logs any that are not yet logged.
    """

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        skipped_df = list_skipped_files(batch_df.sparkSession, folder, "xlsx")
        unlogged_df = skipped_df.join(
            change.read(DELIVERY_LOG, or_empty=skipped_df.schema),
            "file_id",
            "left_anti",
        )
        _load_workbooks(
            unlogged_df.unionByName(batch_df, allowMissingColumns=True), change
        )

    return build_update_job(
        read_workbook_stream(spark, folder, max_files),
        output,
        DELIVERY_LOG,
        process_batch,
    )
