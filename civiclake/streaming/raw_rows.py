"""Raw tables as streaming sources."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.operators.frames import union_all
from civiclake.operators.joins import lookup
from civiclake.plans.dataset import Dataset
from civiclake.session import run_concurrently
from civiclake.sources.feeds import INGEST_TS, Feed
from civiclake.sources.files import Folder
from civiclake.sources.tables import Table
from civiclake.streaming.runner import ANY_FILE_AGE, BatchHandler, run_available
from civiclake.workspace import materialize

REPLAY_SLICES = 3


@dataclass(frozen=True)
class Subscription:
    """A feed to stream, with the raw `columns` to read (default: all) and a row-wise transform."""

    feed: Feed
    prepare: Callable[[DataFrame], DataFrame]
    columns: Sequence[str] = ("*",)


def consume(
    dataset: Dataset,
    subscriptions: Sequence[Subscription],
    sink: Table,
    handler: BatchHandler,
) -> Table:
    """Call `handler` with the raw rows that the `sink` table's stream has not yet processed.

    Batches arrive in ingestion order and contain complete loads. In a lakehouse, the stream reads
    appends to the raw tables. For plain Parquet tables, new rows are replayed in time slices, and
    the stream is stopped and restarted from its checkpoint after each slice.
    """
    tables = [dataset.bronze_table(subscription.feed) for subscription in subscriptions]
    if all(tables):
        _stream_table_versions(tables, subscriptions, sink, handler)
    else:
        _replay(dataset, subscriptions, sink, handler)
    return sink


def _stream_table_versions(
    tables: Sequence[Table],
    subscriptions: Sequence[Subscription],
    sink: Table,
    handler: BatchHandler,
) -> None:
    """Stream the tables' version files rather than their data files.

    This prevents uncommitted rows and compacted files from being treated as new data.
    """

    def read_version_stream(index: int) -> DataFrame:
        log_df = sink.spark.readStream.options(**ANY_FILE_AGE).text(
            tables[index].log.path
        )
        return log_df.selectExpr(
            f"{index} AS index", "int(left(_metadata.file_name, 10)) AS number"
        )

    def read_appended_rows(
        index: int, first_version: int, last_version: int
    ) -> DataFrame:
        df = tables[index].read_appended(range(first_version, last_version + 1))
        return subscriptions[index].prepare(df.select(*subscriptions[index].columns))

    def process_batch(versions_df: DataFrame, batch_id: int) -> None:
        version_ranges = (
            versions_df.groupBy("index").agg(F.min("number"), F.max("number")).collect()
        )
        handler(union_all(read_appended_rows(*row) for row in version_ranges), batch_id)

    run_available(
        union_all(map(read_version_stream, range(len(tables)))), sink, process_batch
    )


def _replay(
    dataset: Dataset,
    subscriptions: Sequence[Subscription],
    sink: Table,
    handler: BatchHandler,
) -> None:
    spark = dataset.spark
    root = Folder(dataset.spark, f"{sink.path}/replay")
    raw_dfs = {
        s.feed.name: dataset.raw(s.feed).select(*s.columns) for s in subscriptions
    }

    def read_slices(name: str, reader) -> DataFrame:
        root.make_folder(f"arrived/{name}")
        reader = reader.options(recursiveFileLookup=True, **ANY_FILE_AGE)
        return reader.schema(raw_dfs[name].schema).parquet(
            f"{root.path}/arrived/{name}"
        )

    def replay_slices(replay_id: str) -> None:
        for slice_no in range(REPLAY_SLICES):
            for name in raw_dfs:
                pending_path = f"held/{replay_id}/{name}/slice={slice_no}"
                if root.exists(pending_path):
                    root.move(pending_path, f"arrived/{name}/{replay_id}-{slice_no}")
            run_available(stream_df, sink, handler)

    stream_df = union_all(
        s.prepare(read_slices(s.feed.name, spark.readStream)) for s in subscriptions
    )
    replay_ids, unreplayed_dfs = root.names("held/*"), raw_dfs
    if replay_ids:
        replay_slices(replay_ids[-1])
        unreplayed_dfs = {
            name: _find_unreplayed_rows(raw_dfs[name], read_slices(name, spark.read))
            for name in raw_dfs
        }
    timestamps_df = union_all(df.select(INGEST_TS) for df in unreplayed_dfs.values())
    min_ts, max_ts = timestamps_df.agg(F.min(INGEST_TS), F.max(INGEST_TS)).first()
    if min_ts or not replay_ids:
        root.make_folder("held")
        root.move(
            _write_time_slices(unreplayed_dfs, min_ts, max_ts, root),
            f"held/{len(replay_ids):010d}",
        )
        replay_slices(f"{len(replay_ids):010d}")


def _find_unreplayed_rows(raw_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    """Return rows not yet replayed. Only loads whose row count changed are compared in full."""
    raw_counts_df, replayed_counts_df = (
        df.groupBy(INGEST_TS).count() for df in (raw_df, replayed_df)
    )
    changed_loads_df = materialize(
        raw_counts_df.subtract(replayed_counts_df).select(INGEST_TS), "grown-loads"
    )
    current_df, previous_df = (
        lookup(df, changed_loads_df, [INGEST_TS], "semi")
        for df in (raw_df, replayed_df)
    )
    return current_df.exceptAll(previous_df)


def _write_time_slices(
    raw_dfs: dict[str, DataFrame],
    min_ts: datetime | None,
    max_ts: datetime | None,
    root: Folder,
) -> str:
    """Write the tables to a new subfolder, partitioned into equal intervals of ingestion time."""
    staging_dir = f"cutting-{uuid.uuid4().hex}"

    def build_slice_expr() -> Column:
        boundaries = [
            min_ts + (max_ts - min_ts) * n / REPLAY_SLICES
            for n in range(1, REPLAY_SLICES)
        ]
        return sum(
            (F.col(INGEST_TS) > timestamp_literal(boundary.isoformat())).cast("int")
            for boundary in boundaries
        )

    def write_feed(name: str) -> None:
        path = f"{root.path}/{staging_dir}/{name}"
        if min_ts is None:
            # An empty file still triggers a batch, which lets the stream create its tables.
            raw_dfs[name].write.parquet(f"{path}/slice=0")
        else:
            raw_dfs[name].withColumn("slice", build_slice_expr()).write.partitionBy(
                "slice"
            ).parquet(path)

    run_concurrently(next(iter(raw_dfs.values())).sparkSession, write_feed, raw_dfs)
    return staging_dir
