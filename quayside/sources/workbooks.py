"""Read Excel workbooks whose headers may differ from file to file.

XLSX archives are not splittable, so work is parallelized across files. Only decoding runs in Python;
header mapping, missing-value handling and all later steps run in Spark.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import join_side
from quayside.sources import xlsx
from quayside.sources.deliveries import (
    limit_file_batch_size,
    read_deliveries,
    skip_reason,
)
from quayside.sources.sheets import (
    FILE_COLUMNS,
    IngestResult,
    audit_headers,
    select_audit_columns,
    is_usable,
    map_cells_to_columns,
    distribute_parts,
)

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, withheld string, part int, problem string, "
    "headers array<string>, rows array<struct<row_no: int, cells: array<string>>>"
)


def _decode_workbooks(deliveries: DataFrame, rows_per_part: int) -> DataFrame:
    deliveries = deliveries.select(*FILE_COLUMNS, skip_reason(deliveries), "content")
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    if deliveries.rdd.getNumPartitions() < parallelism:
        # A few megabytes of archives fit in a single input split but take many seconds to decode.
        deliveries = deliveries.repartition(parallelism, "file_id")
    parts_df = deliveries.mapInArrow(
        partial(xlsx.decode_batches, rows_per_part=rows_per_part), _DECODED_SCHEMA
    )
    return parts_df.withColumn("problem", F.coalesce("withheld", "problem")).drop(
        "withheld"
    )


def audit_workbooks(deliveries: DataFrame) -> DataFrame:
    """Audit each workbook's headers without decoding anything after row 1."""
    return select_audit_columns(
        audit_headers(_decode_workbooks(deliveries, rows_per_part=0))
    )


def parse_workbooks(deliveries: DataFrame) -> IngestResult:
    """Parse the first sheet of each workbook, using row 1 as the header. Each file is decoded once, eagerly.

    A file with corruption at any point contributes no lines.
    """
    with limit_file_batch_size(deliveries.sparkSession):
        sheets_df = distribute_parts(_decode_workbooks(deliveries, xlsx.ROWS_PER_PART))
    invalid_files_df = join_side(
        sheets_df.filter(F.col("problem").isNotNull()).select("file_id")
    )
    records_df = (
        sheets_df.filter(is_usable())
        .join(invalid_files_df, "file_id", "left_anti")
        .select("*", F.inline("rows"))
    )
    return IngestResult(
        select_audit_columns(sheets_df.filter(F.col("part") == 0)),
        map_cells_to_columns(records_df, "file_id", "row_no"),
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of all usable workbooks in a folder or archive table."""
    return parse_workbooks(read_deliveries(spark, path, "xlsx")).lines
