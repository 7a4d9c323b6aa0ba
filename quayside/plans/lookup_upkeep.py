"""Maintain the commodity lookup table, and reclassify stored lines when it changes."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.cells import tidy_code
from quayside.operators.classification import classify, hs_subheading
from quayside.operators.frames import get_line_key_columns
from quayside.schema import LOOKUP_ATTRIBUTES
from quayside.sources.store import Store
from quayside.sources.tables import isolate_rare_partitions

LOOKUP = "lookup"
REJECTED_EDITS = "rejected_edits"
CLASSIFIED_LINES = "classified_lines"
RECLASSIFIED_LINES = "reclassified_lines"

# Maps each classification column to its name in the change report.
_CLASSIFICATION_COLUMNS = {
    "HSN_DESCRIPTION": "description",
    "MAIN_CATEGORY": "main_category",
    "SUB_CATEGORY": "sub_category",
}


class ValidationError(RuntimeError):
    """Raised when a change fails validation and is not committed."""


def _edit_version_key(edited_at: Column, edit_id: Column) -> Column:
    """Build the sort key for an entry's versions. Initial entries have null fields, so they sort before any edit."""
    return F.struct(
        edited_at.cast("timestamp_ntz").alias("edited_at"),
        edit_id.cast("bigint").alias("edit_id"),
    )


def _require_unique_codes(lookup: DataFrame) -> None:
    duplicate = lookup.groupBy("HS_CODE").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValidationError(
            f"The lookup would hold the code {duplicate.HS_CODE} more than once"
        )


def init_lookup_table(store: Store, lookup: DataFrame) -> None:
    """Create the lookup table that edits are merged into, if it does not already exist."""
    if LOOKUP in store.tables:
        return
    initial_version = _edit_version_key(F.lit(None), F.lit(None)).alias("stamp")
    entries_df = lookup.select(
        "HS_CODE", F.lit(True).alias("listed"), initial_version, *LOOKUP_ATTRIBUTES
    )
    with store.change() as txn:
        _require_unique_codes(txn.replace(LOOKUP, entries_df))


def apply_lookup_edits(store: Store, edits: DataFrame) -> None:
    """Upsert edits into the lookup table, and quarantine those without an HS code in ``rejected_edits``.

    The latest edit for a code overwrites all its attributes. Each entry records the version of that edit,
    so the merge is idempotent and independent of edit order.
    """
    hs_code = tidy_code(F.col("hs_code"))
    updates_df = edits.select(
        hs_code.alias("HS_CODE"),
        F.lit(False).alias("listed"),
        _edit_version_key(F.col("edited_at"), F.col("edit_id")).alias("stamp"),
        *LOOKUP_ATTRIBUTES,
    )
    merged_df = (
        store.read(LOOKUP)
        .unionByName(updates_df.filter(F.col("HS_CODE").isNotNull()))
        .groupBy("HS_CODE")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.max(F.struct("stamp", *LOOKUP_ATTRIBUTES)).alias("latest"),
        )
        .select("HS_CODE", "listed", "latest.*")
    )
    rejected_df = (
        edits.filter(hs_code.isNull())
        .unionByName(store.read(REJECTED_EDITS, or_empty=edits.schema))
        .distinct()
    )
    with store.change() as txn:
        txn.replace(REJECTED_EDITS, rejected_df)
        _require_unique_codes(txn.replace(LOOKUP, merged_df))


def read_stored_lookup(store: Store) -> DataFrame:
    """Read the current lookup table. ``origin`` is ``listed``, ``replaced`` or ``added``."""
    origin = (
        F.when(F.col("stamp.edit_id").isNull(), "listed")
        .when(F.col("listed"), "replaced")
        .otherwise("added")
    )
    return store.read(LOOKUP).select(
        "HS_CODE",
        *LOOKUP_ATTRIBUTES,
        hs_subheading().alias("HS6"),
        origin.alias("origin"),
    )


def store_classified_lines(store: Store, lines: DataFrame) -> None:
    """Overwrite the classified lines table that :func:`reclassify` updates, partitioned by ``Year``."""
    with store.change() as txn:
        txn.replace(CLASSIFIED_LINES, isolate_rare_partitions(lines, "Year"), "Year")


def _compute_control_totals(lines: DataFrame) -> Row:
    return lines.agg(
        F.count("*").alias("lines"), F.sum("GrandTotal_INR").alias("grand_total")
    ).first()


def reclassify(store: Store, lookup: DataFrame) -> DataFrame:
    """Reclassify the stored lines against ``lookup``, and return the changed lines with their old and new values.

    Only ``Year`` partitions with changes are rewritten. No shuffle is needed, since a line's classification
    depends only on its HS code. Nothing is committed if the row count or the grand total would change.
    """
    existing_df = store.read(CLASSIFIED_LINES)
    old_names = {
        name: f"old_{label}" for name, label in _CLASSIFICATION_COLUMNS.items()
    }
    reclassified_df = classify(existing_df.withColumnsRenamed(old_names), lookup)
    is_changed = F.array(*old_names.values()) != F.array(*_CLASSIFICATION_COLUMNS)
    diff_cols = [
        column
        for name, label in _CLASSIFICATION_COLUMNS.items()
        for column in (f"old_{label}", F.col(name).alias(f"new_{label}"))
    ]
    changes_df = reclassified_df.filter(is_changed).select(
        *get_line_key_columns(existing_df),
        "Year",
        "HS_CODE",
        "GrandTotal_INR",
        *diff_cols,
    )
    with store.change() as txn:
        changes_df = txn.replace(RECLASSIFIED_LINES, changes_df)
        affected_years = [
            row.Year for row in changes_df.select("Year").distinct().collect()
        ]
        updated_partitions_df = reclassified_df.filter(
            F.col("Year").isin(affected_years)
        ).select(*existing_df.columns)
        txn.replace_partitions(CLASSIFIED_LINES, updated_partitions_df, "Year")
        totals_before = _compute_control_totals(existing_df)
        totals_after = _compute_control_totals(txn.read(CLASSIFIED_LINES))
        if totals_before != totals_after:
            raise ValidationError(
                f"Reclassifying would turn {totals_before} into {totals_after}"
            )
    return changes_df
