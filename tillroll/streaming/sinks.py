"""Streaming sinks that write each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.scratch import scratch_scope
from tillroll.storage.table import BatchId, Table


def start(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, BatchId], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch of `stream_df`.

    The last micro-batch may be replayed after a restart.

    If `every` is a trigger interval such as `1 minute`, the query keeps polling for new files.
    Otherwise, it processes all available data and stops.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, BatchId("stream", batch_number))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def start_aggregate(
    aggregate_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, BatchId], None],
    output_mode: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes a streaming aggregate to `table` using `write_batch`."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.holds(batch_id):
            # The batch is already committed, but Spark only saves state for rows that are
            # consumed, so force evaluation with a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return start(aggregate_df, table.path, process_batch, output_mode, every)


def upsert_changes(
    aggregate_df: DataFrame,
    output_path: str,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregate into the table at `output_path`."""
    table = Table(aggregate_df.sparkSession, output_path, key)
    return start_aggregate(aggregate_df, table, table.upsert, "update", every)


def add_to_stored_totals(increments_df: DataFrame, table: Table, key: str) -> DataFrame:
    """Return the sum of each non-key column per `key` across `table` and `increments_df`."""
    df = increments_df.unionByName(table.read()) if table.exists() else increments_df
    return df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name != key]
    )
