"""Helpers for building small test inputs and comparing rows."""

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.operators.lines import valued_lines
from quayside.schema import SHEET_COLUMNS

# Disable partition coalescing and auto-broadcast so that small inputs are partitioned and joined like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

TIMESTAMP_TYPE = pa.timestamp("us")
_SHEET_FIELDS = [(name.lower(), pa.string()) for name in SHEET_COLUMNS]
_LOOKUP_FIELDS = [
    *(
        (name, pa.string())
        for name in ("hs_code", "hsn_description", "main_category", "sub_category")
    ),
    ("gst_rate", pa.float64()),
]
_FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("received_at", TIMESTAMP_TYPE),
]
SCHEMAS = {
    "shipments": [
        ("line_id", pa.int64()),
        ("source_file", pa.string()),
        ("received_at", TIMESTAMP_TYPE),
        *_SHEET_FIELDS,
        ("remarks", pa.string()),
    ],
    "shipment_corrections": [
        ("correction_id", pa.int64()),
        ("line_id", pa.int64()),
        ("corrected_at", TIMESTAMP_TYPE),
        ("change_kind", pa.string()),
        *_SHEET_FIELDS,
    ],
    "workbook_files": [*_FILE_FIELDS, ("content", pa.binary())],
    "csv_files": [*_FILE_FIELDS, ("content", pa.string())],
    "hsn_lookup": [("entry_no", pa.int64()), *_LOOKUP_FIELDS],
    "hsn_edits": [
        ("edit_id", pa.int64()),
        ("edited_at", TIMESTAMP_TYPE),
        *_LOOKUP_FIELDS,
    ],
    "keyword_rules": [
        ("rule_id", pa.int64()),
        ("priority", pa.int32()),
        ("keyword", pa.string()),
        ("sub_category", pa.string()),
    ],
    "exchange_rates": [
        ("currency", pa.string()),
        ("valid_from", pa.date32()),
        ("inr_per_unit", pa.float64()),
        ("published_at", TIMESTAMP_TYPE),
    ],
}

_COLUMN_ALIASES = {
    "text": "goods_description",
    "value": "total_value_inr",
    "duty": "duty_paid_inr",
    "code": "hs_code",
}

at = datetime.fromisoformat


def _normalize_cells(cells):
    return {
        _COLUMN_ALIASES.get(name, name): None if cell is None else str(cell)
        for name, cell in cells.items()
    }


def make_line(
    line_id=None, received="2024-01-01", source="sheet", date="2021-03-04", **cells
):
    """Build a raw shipment line. ``text``, ``value``, ``duty`` and ``code`` are aliases for the most used columns."""
    return {
        "line_id": line_id,
        "source_file": source,
        "received_at": at(received),
        "date": date,
        **_normalize_cells(cells),
    }


def make_correction(
    correction_id, line_id, corrected_at, kind="replace", date="2021-03-04", **cells
):
    """Build a record for the corrections feed."""
    metadata = {
        "correction_id": correction_id,
        "line_id": line_id,
        "corrected_at": at(corrected_at),
        "change_kind": kind,
    }
    return {**metadata, "date": date, **_normalize_cells(cells)}


def make_arrow_table(table_name, records):
    """Build an input table from dicts or tuples. Shipment lines without an ID get their 1-based position."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    if table_name == "shipments":
        records = [
            {**record, "line_id": row_number} if record["line_id"] is None else record
            for row_number, record in enumerate(records, start=1)
        ]
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name, records):
    """Return the result of :func:`make_arrow_table` as a Spark DataFrame."""
    spark_types = {
        TIMESTAMP_TYPE: "timestamp_ntz",
        pa.int64(): "bigint",
        pa.int32(): "int",
        pa.date32(): "date",
    }
    schema = ", ".join(
        f"{column} {spark_types.get(arrow_type, arrow_type)}"
        for column, arrow_type in SCHEMAS[table_name]
    )
    return spark.createDataFrame(make_arrow_table(table_name, records), schema)


def make_raw_df(spark, lines):
    return table(spark, "shipments", lines)


def make_valued_df(spark, lines):
    return valued_lines(make_raw_df(spark, lines))


def evaluate(spark, column_fn, values):
    """Apply a column function to the given string values and return the results as a list."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(values, pa.string())}))
    return (
        df.select(column_fn(df["cell"]).alias("result")).toArrow()["result"].to_pylist()
    )


def rows(frame, *columns):
    """Collect the rows as sorted tuples, converting decimals to floats."""
    arrow_table = (frame.select(*columns) if columns else frame).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def count_rows_on_disk(directory):
    """Count the rows in all Parquet files under a directory.

    A store never deletes files, so this is the total number of rows it has written.
    """
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran inside the block."""
    sc, stages = spark.sparkContext, []
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # In a long-running session, Spark quickly evicts skipped stages from the status store.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids))


def sort_rows(records):
    """Sort rows column by column with nulls last, ignoring floating-point noise."""

    def sort_key(record):
        return [
            (
                value is None,
                float(f"{value:.11e}") if isinstance(value, float) else value,
            )
            for value in record
        ]

    normalized = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in record)
        for record in records
    ]
    return sorted(normalized, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a 1e-9 tolerance."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
