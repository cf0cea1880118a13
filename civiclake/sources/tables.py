"""Versioned Parquet tables with atomic publishing.

Spark stages rows in a new folder that is invisible to readers. Publishing adds a small JSON
manifest with the table's folders, schema, comment, tags and the writer's progress:

    <table>/data/_write=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Nothing is overwritten, so a job can safely stop at any point and older versions stay readable. A
table supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.operators.frames import quoted, create_small_df
from civiclake.sources.files import NO_SUCCESS_MARKER, Folder, JsonLog

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Every table version stays on disk, so prefer stronger compression than Spark's default.
_DEFAULT_CODEC = "zstd"

_logger = logging.getLogger(__name__)


def partition_value(folder: str) -> str | None:
    """Parse the partition value from a folder named `<column>=<value>`."""
    value = folder.rpartition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def is_external_folder(folder: str) -> bool:
    """Return whether the folder holds external data that the table reads but did not write."""
    return not folder.startswith("data/")


@dataclass(frozen=True)
class TableSpec:
    """A table's metadata and storage layout.

    `partition_by` names a low-cardinality string column, such as a month. `hidden` columns are
    stored for downstream jobs but not exposed to readers. `sparse` marks a table that keeps few
    rows of a large input and would otherwise get a small file from every task.
    """

    comment: str = ""
    tags: Mapping[str, str] = field(default_factory=dict)
    upstream: Sequence[str] = ()
    partition_by: str | None = None
    hidden: Sequence[str] = ()
    sparse: bool = False


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet published."""

    schema: StructType
    folders: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. Version 0 means that the table does not exist yet.

    For incremental readers, `appended` lists the folders whose rows this version added. It is None
    if the version may have updated or deleted rows.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    spec: TableSpec = field(default_factory=TableSpec)
    folders: Sequence[str] = ()
    appended: Sequence[str] | None = None
    progress: Mapping = field(default_factory=dict)

    def folders_by_partition(self) -> dict[str | None, list[str]]:
        """Group folders by partition value. An unpartitioned table has them all under None."""
        groups = {}
        for folder in self.folders:
            partition = partition_value(folder) if self.spec.partition_by else None
            groups.setdefault(partition, []).append(folder)
        return groups


class Table:
    """A versioned table at `path`. If `spec` is omitted, writes reuse the stored spec.

    Methods that publish a version store their extra keyword arguments with it as `progress`, so a
    restarted job can tell which input it has already processed. The `on_publish` callback runs
    after each new version is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec | None = None,
        on_publish: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.path = self.root.path
        self.name = self.path.rsplit("/", 1)[-1]
        self.log = JsonLog(self.root.subfolder("versions"))
        self.spec = spec or self.version().spec
        self._on_publish = on_publish
        self._own_writes: list[str] = []

    def exists(self) -> bool:
        return self.log.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default."""
        number = self.log.last_number() if number is None else number
        if number == 0:
            return Version()
        manifest = self.log.get(number)
        schema = StructType.fromJson(manifest["schema"])
        spec = TableSpec(**manifest["spec"])
        return Version(**{**manifest, "schema": schema, "spec": spec})

    def last_batch(self) -> int:
        """Return the last `batch_id` published by a stream, or -1 if there is none."""
        return self.version().progress.get("batch_id", -1)

    def has_batch(self, batch_id: int) -> bool:
        return self.last_batch() >= batch_id

    def read(self, version: int | None = None, *, hidden: bool = False) -> DataFrame:
        """Read a version, the latest by default. Later writes do not affect the DataFrame."""
        snapshot = self.version(version)
        if snapshot.number == 0:
            raise FileNotFoundError(f"No table is published at {self.path}")
        df = self.read_folders(snapshot.schema, snapshot.folders)
        return (
            df if hidden or not snapshot.spec.hidden else df.drop(*snapshot.spec.hidden)
        )

    def only_grew(self, version_numbers: Iterable[int]) -> bool:
        """Return whether all the given versions were append-only."""
        return all(
            self.version(number).appended is not None for number in version_numbers
        )

    def read_appended(self, version_numbers: Iterable[int]) -> DataFrame:
        """Read the rows appended by the given versions, using the table's current schema."""
        appended = [self.version(number).appended for number in version_numbers]
        if None in appended:
            raise ValueError(
                f"Rows of {self.path} were replaced; it cannot be read as appends"
            )
        return self.read_folders(
            self.version().schema, list(chain.from_iterable(appended))
        )

    def read_partitions(self, partitions: Collection[str | None]) -> DataFrame:
        """Read the given partitions, including hidden columns, without listing the others."""
        snapshot = self.version()
        folders = snapshot.folders_by_partition()
        return self.read_folders(
            snapshot.schema, [f for p in partitions for f in folders.get(p, ())]
        )

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table with its hidden columns, or an empty `template_df` if it doesn't exist."""
        return self.read(hidden=True) if self.exists() else template_df.limit(0)

    def read_folders(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders. Columns missing from a file are read as null."""
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = [self.locate(folder) for folder in folders]
        if not self.spec.partition_by:
            return reader.parquet(*paths)
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names))

    def locate(self, folder: str) -> str:
        """Return the full path of a table folder."""
        return folder if is_external_folder(folder) else f"{self.path}/{folder}"

    def write(self, df: DataFrame, *, rebalance: bool = True) -> StagedWrite:
        """Stage a DataFrame without publishing it.

        Partitioned or sparse data is rebalanced first, so small partitions produce few files and
        large ones are split across tasks. Pass `rebalance=False` to keep the caller's own layout.
        """
        folder = f"data/_write=w{uuid.uuid4().hex}"
        schema = df.schema.toNullable()
        partition_column = self.spec.partition_by
        if rebalance and partition_column:
            df = df.hint("rebalance", partition_column)
        elif rebalance and self.spec.sparse:
            df = df.hint("rebalance")
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )
        writer = df.write.options(**NO_SUCCESS_MARKER)
        writer.parquet(
            self.locate(folder), partitionBy=partition_column, compression=codec
        )
        self._own_writes.append(folder)
        if not partition_column:
            return StagedWrite(schema, [folder])
        return StagedWrite(
            schema, [f"{folder}/{name}" for name in self.root.names(f"{folder}/*=*")]
        )

    def replace(self, data: DataFrame | StagedWrite, **progress) -> "Table":
        """Replace the table's contents with `data`, discarding any earlier progress."""
        base = Version(self.log.last_number())
        staged = self._draft(data)
        return self._publish(base, staged.schema, staged.folders, None, progress)

    def append(self, data: DataFrame | StagedWrite, **progress) -> "Table":
        """Append rows. New columns are merged into the schema and are null in existing rows."""
        base, staged = self.version(), self._draft(data)
        schema = _merge_schemas(base.schema, staged.schema)
        folders = [*base.folders, *staged.folders]
        return self._publish(base, schema, folders, staged.folders, progress)

    def replace_partitions(
        self,
        data: DataFrame | StagedWrite,
        partitions: Collection[str | None],
        **progress,
    ) -> "Table":
        """Drop the given partitions and add `data`, without rewriting other partitions' files."""
        base, staged = self.version(), self._draft(data)
        retained = [
            folder
            for partition, folders in base.folders_by_partition().items()
            if partition not in partitions
            for folder in folders
        ]
        schema = _merge_schemas(base.schema, staged.schema)
        return self._publish(base, schema, [*retained, *staged.folders], None, progress)

    def swap_folders(
        self, old_folders: Collection[str], rewritten: StagedWrite, **progress
    ) -> "Table":
        """Replace folders with a rewrite of the same rows. Incremental readers see no change."""
        base, old_folders = self.version(), set(old_folders)
        if not old_folders.issubset(base.folders):
            raise ValueError(
                f"Rows of {self.path} were replaced while they were being rewritten"
            )
        retained = [folder for folder in base.folders if folder not in old_folders]
        return self._publish(
            base, base.schema, [*retained, *rewritten.folders], (), progress
        )

    def adopt(self, parquet_path: str, **progress) -> "Table":
        """Append existing, unpartitioned Parquet data by reference, without copying it."""
        schema = self.spark.read.parquet(parquet_path).schema
        return self.append(
            StagedWrite(schema, [Folder(self.spark, parquet_path).uri]), **progress
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders not referenced by the latest versions, for retention cleanup."""
        if keep_versions < 1:
            raise ValueError("At least the newest version must be kept")
        latest = self.log.last_number()
        retained = range(max(latest - keep_versions, 0) + 1, latest + 1)
        used = {
            "/".join(path.split("/")[:2])
            for n in retained
            for path in self.version(n).folders
        }
        data_folders = [f"data/{name}" for name in self.root.names("data/*")]
        return [self.locate(folder) for folder in data_folders if folder not in used]

    def delete_own_unused(self) -> None:
        """Delete folders written by this instance that the latest version does not reference."""
        unused = set(self.unused_folders())
        for folder in self._own_writes:
            if self.locate(folder) in unused:
                self.root.remove(folder)

    def _draft(self, data: DataFrame | StagedWrite) -> StagedWrite:
        return data if isinstance(data, StagedWrite) else self.write(data)

    def _publish(
        self,
        base: Version,
        schema: StructType,
        folders: Sequence[str],
        appended: Sequence[str] | None,
        progress: Mapping,
    ) -> "Table":
        manifest = {
            "number": base.number + 1,
            "schema": schema.jsonValue(),
            "spec": asdict(self.spec),
            "folders": list(folders),
            "appended": appended,
            "progress": {**base.progress, **progress},
        }
        self.log.put(manifest["number"], manifest)
        _logger.info("%s: published version %d", self.name, manifest["number"])
        if self._on_publish:
            self._on_publish(self)
        return self


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raises TypeError if a column's type would change."""
    for column in incoming:
        if (
            column.name in stored.names
            and stored[column.name].dataType != column.dataType
        ):
            raise TypeError(
                f"Column {column.name} is stored as {stored[column.name].dataType.simpleString()}"
                f" and cannot take {column.dataType.simpleString()}"
            )
    return StructType(
        [*stored, *[column for column in incoming if column.name not in stored.names]]
    )
