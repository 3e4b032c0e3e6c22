"""An exactly-once `foreachBatch` sink for the table store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repocatalog.plans.expiry import DEFAULT_RETENTION, expire_files
from repocatalog.runtime.session import STREAM_SETTINGS, default_settings
from repocatalog.sources.store import Change, open_store


def start_stream(
    name: str,
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[Change, DataFrame], object],
    every: str | None = None,
    retention: timedelta = DEFAULT_RETENTION,
) -> StreamingQuery:
    """Start a query that commits each micro-batch as one transaction on the store in `folder`.

    The batch ID is committed atomically with the data, so batches replayed after a restart are
    skipped. The query checkpoint is stored under `streams/<name>` in the same folder.
    `STREAM_SETTINGS` supplies defaults for settings the session has not set. Files that the query
    has written and superseded are deleted after `retention`, so polling does not fill the disk.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        snapshot = open_store(batch.sparkSession, folder)
        if batch_id <= snapshot.batches.get(query_id, -1):
            # Stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        change = snapshot.begin()
        apply_batch(change, batch)
        change.merge_recent_parts()
        change.mark_batch(query_id, batch_id)
        change.commit()
        expire_files(batch.sparkSession, folder, retention)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/streams/{name}")
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts.
    with default_settings(stream.sparkSession, STREAM_SETTINGS):
        return writer.start()
