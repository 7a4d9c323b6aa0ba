"""Replay archived data through a streaming job in arrival order.

This backfills a new job before it goes live. The archive is written to the job's input directories one
period at a time, and after each period the job processes the available data and stops, like a scheduled run.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.operators.arrivals import compute_time_boundaries, split_by_time
from quayside.operators.frames import estimate_size_bytes
from quayside.sources import files
from quayside.streaming.inbox import read_table_stream
from quayside.streaming.jobs import StreamJob

_ARCHIVE_BYTES_PER_PARTITION = 64 * 2**20


@dataclass(frozen=True)
class Archive:
    """Historical data for one stream: its rows, the name of the arrival time column, and the stream's schema."""

    rows: DataFrame
    arrived: str
    schema: str


def _get_replay_settings(history_df: DataFrame) -> dict[str, str]:
    """Return the Spark settings for a replay, with shuffle partitions sized to the archived data.

    Spark fixes the number of state partitions on a job's first start and commits each one in every
    micro-batch, so a small archive gets only as many as it needs to keep all cores busy.
    """
    spark = history_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(history_df) // _ARCHIVE_BYTES_PER_PARTITION,
    )
    return {
        "spark.sql.shuffle.partitions": str(
            min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        # No-data micro-batches are unnecessary: the next period runs immediately and evicts expired state.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


def _get_or_create_period_boundaries(
    archive: Archive, num_periods: int, path: str
) -> list[str]:
    """Return the period boundaries, persisting them on first use so that a resumed replay uses the same periods."""
    spark = archive.rows.sparkSession
    if not files.exists(spark, path):
        files.create_text(
            spark,
            path,
            json.dumps(
                compute_time_boundaries(archive.rows, archive.arrived, num_periods)
            ),
        )
    return json.loads(files.read_text(spark, path))


def _write_batch_if_absent(batch_df: DataFrame, path: str) -> None:
    if not files.exists(batch_df.sparkSession, path):
        with files.appearing_whole(batch_df.sparkSession, path) as staging_path:
            batch_df.write.parquet(staging_path)


def replay(
    job_factory: Callable[..., StreamJob],
    *archives: Archive,
    inboxes: str,
    num_periods: int = 3,
) -> DataFrame:
    """Replay the archives through the job that ``job_factory`` builds from their streams, and return its result.

    Each archive gets a numbered input directory under ``inboxes``, which can receive live data afterwards.
    All archives are split at the same timestamps to keep the streams aligned. Rerunning an interrupted
    replay with the same directories writes only the missing periods.
    """
    spark = archives[0].rows.sparkSession
    boundaries = _get_or_create_period_boundaries(
        archives[0], num_periods, f"{inboxes}/periods.json"
    )
    input_dirs = [
        files.make_folder(spark, f"{inboxes}/{index}") for index in range(len(archives))
    ]
    job = job_factory(
        *(
            read_table_stream(spark, input_dir, archive.schema)
            for archive, input_dir in zip(archives, input_dirs)
        )
    )
    job = job.with_settings(_get_replay_settings(archives[0].rows))
    for period, batches in enumerate(
        zip(
            *(
                split_by_time(archive.rows, archive.arrived, boundaries)
                for archive in archives
            )
        )
    ):
        for batch_df, input_dir in zip(batches, input_dirs):
            _write_batch_if_absent(batch_df, f"{input_dir}/period-{period}")
        job.catch_up()
    return job.result()
