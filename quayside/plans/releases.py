"""Publish the report to stable paths, so that dashboards and scripts never need to be reconfigured.

Each table of the current release is a plain Parquet dataset directly under the output folder::

    output/year_summary/
    output/cleaned_shipments/Year=2025/
    output/_releases/000001-3fa85f64/year_summary/

A release is fully staged under ``_releases`` before its tables are swapped with the current ones. The replaced
tables are moved back to their original staging folder, so nothing is deleted. The file system must support
atomic directory renames, as HDFS and local file systems do; on an object store, use the views in
:mod:`quayside.plans.publishing`. Concurrent writers to the same output folder are not supported.
"""

from collections.abc import Iterable
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import stacked
from quayside.plans.corrections import with_corrections
from quayside.plans.publishing import write_report
from quayside.plans.report import (
    build_derived_tables,
    build_report_tables,
    source_name,
    stored_lines,
)
from quayside.sources import files
from quayside.sources.lookup import read_lookup
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.store import Store
from quayside.sources.tables import read_shipments

RELEASES_DIR = "_releases"

# Marker file in each released table that records its staging path, relative to RELEASES_DIR.
_ORIGIN_MARKER = "_ORIGIN"

# Summary tables compared between releases, mapped to their (year, item) key columns.
_COMPARED_TABLES = {
    "year_summary": ("Year", None),
    "hsn_summary": (None, "HS_CODE"),
    "model_summary": ("Year", "PARSED_MODEL"),
    "supplier_summary": ("Year", "SUPPLIER_IEC"),
}
_METRIC_KEY_COLUMNS = ["table_name", "year_label", "item"]


def finalize_release(spark: SparkSession, output: str) -> None:
    """Move the tables of the last fully staged release to their published paths, skipping those already moved.

    If interrupted, each table stays intact in either the old or the new release, and at most one is missing until
    the next call. If a target path holds anything but a released table, it is left untouched and the release fails.
    """
    store = Store(spark, f"{output}/{RELEASES_DIR}")
    staging_paths = {f"{output}/{name}": store.location(name) for name in store.tables}
    pending_moves = {
        target: staged
        for target, staged in staging_paths.items()
        if files.exists(spark, staged)
    }
    for target in pending_moves:
        if files.exists(spark, target) and not files.exists(
            spark, f"{target}/{_ORIGIN_MARKER}"
        ):
            raise FileExistsError(f"{target} is in the way and belongs to no release")
    for target, staged in pending_moves.items():
        if not files.exists(spark, f"{staged}/{_ORIGIN_MARKER}"):
            files.create_text(
                spark,
                f"{staged}/{_ORIGIN_MARKER}",
                staged.removeprefix(f"{store.path}/"),
            )
        if files.exists(spark, target):
            origin = files.read_text(spark, f"{target}/{_ORIGIN_MARKER}")
            files.rename(spark, target, f"{store.path}/{origin}")
        files.rename(spark, staged, target)


def publish_release(
    spark: SparkSession, tables: Iterable[tuple[str, DataFrame]], output: str
) -> None:
    """Publish each table to ``output/<name>``, leaving other released tables unchanged."""
    finalize_release(spark, output)
    write_report(tables, f"{output}/{RELEASES_DIR}")
    finalize_release(spark, output)


def snapshot_released_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return a materialized snapshot of the currently published landed cost per key of the four main summaries."""

    def read_metrics(name: str) -> DataFrame:
        key_cols = [
            F.col(column).cast("string") if column else F.lit("ALL")
            for column in _COMPARED_TABLES[name]
        ]
        summary_df = spark.read.parquet(files.require_exists(spark, f"{output}/{name}"))
        return summary_df.select(F.lit(name), *key_cols, "GrandTotal_INR").toDF(
            *_METRIC_KEY_COLUMNS, "GrandTotal_INR"
        )

    return materialize(stacked(map(read_metrics, _COMPARED_TABLES)), "released-figures")


def diff_released_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the metrics ``added``, ``removed`` or ``restated`` between two :func:`snapshot_released_metrics`."""
    old_amount = F.col("old_inr")
    new_amount = F.col("new_inr")
    change_type = (
        F.when(old_amount.isNull(), "added")
        .when(new_amount.isNull(), "removed")
        .otherwise("restated")
    )
    return (
        old_df.withColumnRenamed("GrandTotal_INR", "old_inr")
        .join(
            new_df.withColumnRenamed("GrandTotal_INR", "new_inr"),
            _METRIC_KEY_COLUMNS,
            "full",
        )
        .filter(~old_amount.eqNullSafe(new_amount))
        .select(
            *_METRIC_KEY_COLUMNS, change_type.alias("change"), old_amount, new_amount
        )
    )


@scratch_scope()
def release_as_received(
    spark: SparkSession,
    source: str,
    lookup: str | None,
    output: str,
    classified: DataFrame | None = None,
) -> None:
    """Build the thirteen report tables from a table of raw lines and publish them as a release.

    Pass ``classified`` to reuse the output of :func:`~quayside.plans.report.stored_lines` for the same source.
    """
    raw_df = read_shipments(spark, source)
    lookup_df = read_lookup(spark, lookup)
    publish_release(
        spark,
        build_report_tables(
            raw_df, lookup_df, source_name(source), classified=classified
        ),
        output,
    )


def release_corrected(
    spark: SparkSession,
    source: str,
    corrections: str,
    lookup: str | None,
    output: str,
    classified: DataFrame | None = None,
) -> DataFrame:
    """Publish a follow-up release with corrections applied and return the changed metrics.

    The raw audit snapshot is left unchanged. If the ``classified`` lines used for :func:`release_as_received` are
    passed, only the amended lines are cleaned.
    """
    raw_df = read_shipments(spark, source)
    corrections_df = read_shipments(spark, corrections)
    finalize_release(spark, output)
    old_metrics_df = snapshot_released_metrics(spark, output)
    with scratch_scope():
        lookup_df = materialize(read_lookup(spark, lookup), "lookup")
        clean = partial(stored_lines, lookup=lookup_df)
        lines_df = (
            clean(with_corrections(raw_df, corrections_df))
            if classified is None
            else with_corrections(classified, corrections_df, clean)
        )
        publish_release(
            spark,
            build_derived_tables(lines_df, lookup_df, source_name(source), stored=True),
            output,
        )
    return diff_released_metrics(
        old_metrics_df, snapshot_released_metrics(spark, output)
    )


def run_report_release(
    spark: SparkSession, source: str, corrections: str, lookup: str | None, output: str
) -> DataFrame:
    """Release the report as received, release it again with corrections, and return the changed metrics."""
    files.require_exists(spark, corrections)
    # Keep the metric snapshots in the caller's scratch scope, since they must outlive the classified lines.
    caller_context = copy_context()
    with scratch_scope():
        classified_df = stored_lines(
            read_shipments(spark, source), read_lookup(spark, lookup)
        )
        release_as_received(spark, source, lookup, output, classified_df)
        return caller_context.run(
            release_corrected, spark, source, corrections, lookup, output, classified_df
        )
