"""Helpers for streaming queries that process all available input and then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclake.sources.compaction import compact_if_due
from civiclake.sources.files import Folder, escape_glob
from civiclake.sources.tables import StagedWrite, Table

BatchHandler = Callable[[DataFrame, int], None]

# Without this option, a file source silently skips files that are a week older than the newest.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def checkpoint_path(table: Table) -> str:
    """Return the checkpoint path, kept inside the sink table because their batch ids must match."""
    return f"{table.path}/checkpoint"


def read_batch_paths(sink: Table, batch_id: int) -> DataFrame:
    """Return the URL-encoded `path` of every file in the current batch, including empty files.

    Paths are read from the checkpoint's JSON Lines source log to avoid listing the folder again.
    Each batch adds at least one numbered log file. Spark compacts these periodically, so the result
    may include files from earlier batches.
    """
    source_log = Folder(sink.spark, f"{checkpoint_path(sink)}/sources/0")
    recent_logs = [
        name
        for name in source_log.names("[0-9]*")
        if int(name.partition(".")[0]) >= batch_id
    ]
    log_paths = [escape_glob(f"{source_log.path}/{name}") for name in recent_logs]
    return sink.spark.read.json(log_paths, "path string").filter("path IS NOT NULL")


def run_available(stream_df: DataFrame, sink: Table, handler: BatchHandler) -> None:
    """Call `handler` for each batch of available input not yet recorded in the `sink` checkpoint.

    A batch not checkpointed as complete is retried with the same rows and id. To be idempotent,
    handlers commit the batch id with their output and skip any table where `has_batch` is true.
    """
    writer = stream_df.writeStream.foreachBatch(handler).trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint_path(sink)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(
    table: Table, rows: DataFrame | StagedWrite, batch_id: int, **progress
) -> None:
    """Append a batch unless it is already committed, then compact small files if due."""
    if not table.has_batch(batch_id):
        compact_if_due(table.append(rows, batch_id=batch_id, **progress))
