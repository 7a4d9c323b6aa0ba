"""Exactly-once sinks and run modes shared by all streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.sources.scratch import scratch_scope
from quayside.sources.store import Change, Store

# Use RocksDB to keep state that grows with the number of lines off the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_job_start_lock = Lock()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so that no other job can start in the meantime."""
    with _job_start_lock, ExitStack() as restore_stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                restore_stack.callback(spark.conf.unset, key)
            else:
                restore_stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. Each run resumes from the checkpoints in its output folder.

    Attributes:
        spark: The session that the job runs in.
        writers: The job's sinks.
        result: A callable that reads the current contents of the job's main table.
        settings: Job-specific session settings. Each query copies them when it starts.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a copy of this job with additional session settings."""
        return replace(self, settings={**self.settings, **settings})

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger of ``interval``. They run until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available input and then stop. Intended for scheduled runs."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start all of the job's queries. If one fails to start, stop those already started."""
        queries = []
        with _override_settings(self.spark, self.settings), ExitStack() as on_failure:
            for writer in self.writers:
                queries.append(writer.trigger(**trigger).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries


def build_append_job(
    df: DataFrame, output: str, table: str, partition_by: str | None = None
) -> StreamJob:
    """Build a job that appends to the Parquet table ``output/table``. The file sink log hides uncommitted batches."""
    path = f"{output}/{table}"
    writer = df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{output}/_checkpoints/{table}"
    )
    return StreamJob(
        df.sparkSession,
        [writer.partitionBy(partition_by) if partition_by else writer],
        lambda: df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*df.columns),
    )


def build_update_job(
    df: DataFrame,
    output: str,
    table: str,
    process_batch: Callable[[DataFrame, Change], None],
) -> StreamJob:
    """Build a job that runs ``process_batch`` on each micro-batch as one commit to the store at ``output``.

    ``table`` names the job's main table.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output)
        if store.has_applied(table, batch_id):
            # The job stopped after committing this batch but before checkpointing. Consume it to update Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.change(table, batch_id) as change:
            process_batch(batch_df, change)

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_checkpoints/{table}"
    )
    spark = df.sparkSession
    return StreamJob(
        spark,
        [writer.foreachBatch(commit_batch)],
        lambda: Store(spark, output).read(table),
    )
