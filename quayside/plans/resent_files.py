"""Load CSV deliveries so that a re-sent file replaces its earlier lines instead of duplicating them.

Deliveries with the same name are versions of one file. The current version is the most recently received valid
one, so neither an invalid re-send nor a late-arriving older version supersedes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import broadcast_if_small
from quayside.operators.quality import with_file_totals
from quayside.sources.csv_files import parse_csv_files
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.sheets import MALFORMED_RECORDS, get_current_versions
from quayside.sources.store import Store

DELIVERY_LOG = "delivery_log"
CURRENT_LINES = "current_lines"


@scratch_scope()
def load_deliveries(store: Store, deliveries: DataFrame) -> None:
    """Incrementally load the deliveries that are not yet in the ``delivery_log``.

    Only the new lines are written, along with the IDs of the file versions they supersede.
    """
    if DELIVERY_LOG in store.tables:
        deliveries = deliveries.join(store.read(DELIVERY_LOG), "file_id", "left_anti")
    parsed = parse_csv_files(deliveries)
    if DELIVERY_LOG in store.tables and parsed.files.isEmpty():
        return
    load_no = F.lit(store.version + 1)
    with store.change() as txn:
        new_log_df = txn.append(
            DELIVERY_LOG, parsed.files.withColumn("load_no", load_no)
        )
        history_df = store.read(DELIVERY_LOG, or_empty=new_log_df.schema).join(
            new_log_df, "file_name", "left_semi"
        )
        latest_df = get_current_versions(
            history_df.unionByName(new_log_df), "load_no"
        ).filter(F.col("load_no") == load_no)
        latest_df = materialize(latest_df, "current-versions")
        superseded_df = get_current_versions(history_df).join(
            latest_df, "file_name", "left_semi"
        )
        lines_df = parsed.lines.join(
            broadcast_if_small(latest_df), "file_id", "left_semi"
        )
        txn.upsert(CURRENT_LINES, lines_df, ["file_id"], removed=superseded_df)
        txn.append(MALFORMED_RECORDS, parsed.malformed)


def read_current_lines(store: Store) -> DataFrame:
    """Read the raw lines of the current version of every file."""
    return store.read(CURRENT_LINES)


def summarize_current_files(store: Store) -> DataFrame:
    """Return the current version, delivery count, stored row count and landed cost for each file name."""
    files_df = with_file_totals(
        get_current_versions(store.read(DELIVERY_LOG)), read_current_lines(store)
    )
    return files_df.select(
        "file_name", "file_id", "versions", "row_count", "GrandTotal_INR"
    )
