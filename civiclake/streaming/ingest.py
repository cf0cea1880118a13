"""Exactly-once ingestion of CSV files from a folder into a raw table, with schema evolution."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import lru_cache
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from civiclake.functions.csv import common_type
from civiclake.operators.frames import quoted, create_small_df
from civiclake.session import MAX_PARALLEL_JOBS, default_setting
from civiclake.sources.arrivals import (
    LISTING_SCHEMA,
    FILE_PATH_EXPR,
    DeliveredFile,
    new_files,
    warn_of_hidden_files,
)
from civiclake.sources.csv_batch import CsvBatch
from civiclake.sources.feeds import LOAD_COLUMNS, SOURCE_FILE
from civiclake.sources.files import Folder
from civiclake.sources.registry import SchemaRegistry, SourceSchema
from civiclake.sources.tables import StagedWrite, Table, TableSpec
from civiclake.streaming.runner import (
    ANY_FILE_AGE,
    append_batch,
    run_available,
    read_batch_paths,
)

_INGESTED_FILES_SCHEMA = f"{SOURCE_FILE} string, batch_id bigint"
# By default, Spark starts one task per file when listing more than a few dozen, and each task's
# result is many times larger than the single file entry it contains.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Spark's default open cost adds 4 MB to each file's size. Every few small files would then need
# their own task, with a result to collect and a tiny Parquet output file.
_FILE_COST = "spark.sql.files.openCostInBytes"
_BYTES_PER_FILE = 128 << 10


@dataclass(frozen=True)
class CsvSource:
    """A landing folder, read recursively, for UTF-8 CSV files with one record per line.

    Columns in `declared_types` are read as the given type; declare ids and phone numbers there to
    preserve leading zeros. Other columns have their type inferred from the first load with values
    for them, or remain unmodified strings if `infer_types` is off. `max_files_per_batch` limits the
    number of files per Spark job and does not affect the result.
    """

    folder: str
    schema_location: str
    declared_types: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = True
    max_files_per_batch: int = 10_000


def ingest(
    source: CsvSource,
    table: Table,
    delivery_no: int | None = None,
    after_batch: Callable[[], None] | None = None,
) -> Table:
    """Append the records from all new files as a single load with one `_ingest_ts`.

    The load is committed atomically. Files are tracked by name and ingested exactly once,
    regardless of modification time. `delivery_no` labels the load's rows and schema changes, and
    defaults to an incrementing counter. `after_batch` is called after the load is committed and
    before the stream checkpoints the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            # Files recorded under the current batch id come from an attempt that committed no rows.
            ingested_df = ingested_files(table).filter(f"batch_id < {batch_id}")
            batch_paths_df = read_batch_paths(table, batch_id)
            files = sorted(
                new_files(batch_paths_df, batch_df, ingested_df),
                key=lambda f: f.location,
            )
            if files:
                file_names_df = create_small_df(
                    table.spark,
                    [(f.name, batch_id) for f in files],
                    _INGESTED_FILES_SCHEMA,
                )
                append_batch(
                    _ingested_files_table(table), file_names_df.coalesce(1), batch_id
                )
                _ingest_batch(source, table, files, batch_id, delivery_no)
        if after_batch:
            after_batch()

    if not table.exists():
        table.append(StagedWrite(_initial_schema(source.declared_types)))
    warn_of_hidden_files(Folder(table.spark, source.folder))
    with (
        default_setting(
            table.spark,
            _LISTING_PARALLELISM_SETTING,
            table.spark.sparkContext.defaultParallelism,
        ),
        default_setting(table.spark, _FILE_COST, _BYTES_PER_FILE),
    ):
        run_available(
            _get_file_stream(table.spark, source.folder), table, process_batch
        )
    return table


@lru_cache(maxsize=MAX_PARALLEL_JOBS)
def _get_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's file stream, cached because defining one lists the entire folder."""
    reader = spark.readStream.options(recursiveFileLookup=True, **ANY_FILE_AGE)
    return reader.load(folder, "binaryFile", LISTING_SCHEMA).selectExpr(FILE_PATH_EXPR)


def ingested_files(table: Table) -> DataFrame:
    """Return the name and `batch_id` of every ingested file, including empty and skipped files."""
    files_table = _ingested_files_table(table)
    return (
        files_table.read()
        if files_table.exists()
        else create_small_df(table.spark, [], _INGESTED_FILES_SCHEMA)
    )


def published_files(table: Table) -> DataFrame:
    """Return the `ingested_files` up to and including the last committed load."""
    return ingested_files(table).filter(f"batch_id <= {table.last_batch()}")


def _ingested_files_table(table: Table) -> Table:
    return Table(
        table.spark, f"{table.path}/files", TableSpec(f"Files taken into {table.name}.")
    )


def _ingest_batch(
    source: CsvSource,
    table: Table,
    files: Sequence[DeliveredFile],
    batch_id: int,
    delivery_no: int | None,
) -> None:
    """Resolve the schema across all files, stage their rows, and commit them atomically."""
    spark = table.spark
    previous_version = table.version()
    loaded_at = _next_load_time(previous_version.progress.get("loaded_at"))
    if delivery_no is None:
        delivery_no = previous_version.progress.get("delivery_no", 0) + 1
    batches = [
        CsvBatch(spark, chunk) for chunk in batched(files, source.max_files_per_batch)
    ]
    batches = [batch for batch in batches if batch.names]
    column_names = [name for batch in batches for name in batch.names]
    string_types = {} if source.infer_types else dict.fromkeys(column_names, "string")
    declared_types = {
        **string_types,
        **source.declared_types,
        **_delivered_types(previous_version.schema),
    }
    registry = SchemaRegistry(spark, source.schema_location)
    registered_schema = registry.load()
    schema = registered_schema.with_names(column_names, declared_types, delivery_no)

    def stage_batches(check_untyped: bool) -> list[StagedWrite] | None:
        """Stage all batches. With `check_untyped`, return None if an untyped column has a value."""
        staged_writes = []
        for batch in batches:
            observation = Observation() if check_untyped else None
            staged_writes.append(
                table.write(
                    batch.rows(schema.columns, loaded_at, delivery_no, observation)
                )
            )
            if observation and observation.get["records"]:
                return None
        return staged_writes

    # Columns that have always been empty are likely to stay empty, so try to skip type inference.
    untyped_columns = schema.untyped(column_names)
    staged_writes = (
        stage_batches(check_untyped=bool(untyped_columns))
        if untyped_columns == registered_schema.untyped(column_names)
        else None
    )
    if staged_writes is None:
        schema = _with_inferred_types(schema, untyped_columns, batches)
        staged_writes = stage_batches(check_untyped=False)
    registry.save(schema)
    combined_write = StagedWrite(
        staged_writes[0].schema if staged_writes else previous_version.schema,
        [w.folders[0] for w in staged_writes],
    )
    append_batch(
        table,
        combined_write,
        batch_id,
        delivery_no=delivery_no,
        loaded_at=loaded_at.isoformat(),
    )


def _with_inferred_types(
    schema: SourceSchema, column_names: Sequence[str], batches: Sequence[CsvBatch]
) -> SourceSchema:
    types_by_column = {}
    for batch in batches:
        for name, type_name in batch.value_types(column_names):
            types_by_column.setdefault(name, set()).add(type_name)
    return schema.with_types(
        {name: common_type(types) for name, types in types_by_column.items()}
    )


def _initial_schema(declared_types: Mapping[str, str]) -> StructType:
    columns = {**declared_types, **LOAD_COLUMNS}
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {columns[name]}" for name in columns)
    )


def _delivered_types(table_schema: StructType) -> dict[str, str]:
    """Return the table's existing types for source columns, which new rows must conform to."""
    return {
        c.name: c.dataType.simpleString()
        for c in table_schema
        if c.name not in LOAD_COLUMNS
    }


def _next_load_time(previous_load_time: str | None) -> datetime:
    """Return the current UTC time, kept later than the previous load if the clock was set back."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    if previous_load_time is None:
        return now
    return max(
        now, datetime.fromisoformat(previous_load_time) + timedelta(microseconds=1)
    )
