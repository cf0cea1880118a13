"""Schema registry for CSV sources, with additive-only schema evolution."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.frames import create_small_df
from civiclake.sources.feeds import LOAD_COLUMNS
from civiclake.sources.files import Folder, JsonLog

_REGISTRY_SCHEMA = "schema_version int, delivery_no int, columns array<struct<name string, since_version int>>"


@dataclass(frozen=True)
class SourceColumn:
    """A column seen in a header. Unless declared, it is untyped until its first value arrives."""

    name: str
    type: str | None = None
    declared: bool = False
    since_version: int = 0

    @property
    def stored_name(self) -> str:
        """The name in the table, prefixed if it is empty or collides with a metadata column."""
        if self.name and self.name not in LOAD_COLUMNS:
            return self.name
        return f"delivered{self.name or '_unnamed'}"


@dataclass(frozen=True)
class SourceSchema:
    """All columns seen so far. Each delivery that adds a column creates a new schema version."""

    schema_version: int = 0
    delivery_no: int | None = None
    columns: tuple[SourceColumn, ...] = ()

    def with_names(
        self,
        column_names: Iterable[str],
        declared_types: Mapping[str, str],
        delivery_no: int,
    ) -> "SourceSchema":
        """Return this schema extended with any new columns in `column_names`."""
        known_names = {column.name for column in self.columns}
        new_names = [
            name for name in dict.fromkeys(column_names) if name not in known_names
        ]
        if not new_names:
            return self
        version = self.schema_version + (delivery_no != self.delivery_no)
        added = [
            SourceColumn(
                name, declared_types.get(name), name in declared_types, version
            )
            for name in new_names
        ]
        return SourceSchema(version, delivery_no, (*self.columns, *added))

    def untyped(self, column_names: Iterable[str]) -> list[str]:
        """Return the columns in `column_names` that have no type yet."""
        requested = set(column_names)
        return [c.name for c in self.columns if c.type is None and c.name in requested]

    def with_types(self, inferred_types: Mapping[str, str]) -> "SourceSchema":
        """Return a copy with inferred types set on untyped columns. Existing types never change."""
        columns = [
            replace(c, type=c.type or inferred_types.get(c.name)) for c in self.columns
        ]
        return replace(self, columns=tuple(columns))


class SchemaRegistry:
    """Stores the full schema history of one source, separately from its data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._log = JsonLog(Folder(spark, location))

    def load(self) -> SourceSchema:
        latest = self._log.last_number()
        if latest == 0:
            return SourceSchema()
        document = self._log.get(latest)
        columns = tuple(SourceColumn(**column) for column in document["columns"])
        return SourceSchema(
            document["schema_version"], document["delivery_no"], columns
        )

    def save(self, schema: SourceSchema) -> None:
        """Save the schema if it differs from the latest stored one."""
        if schema != self.load():
            self._log.put(self._log.last_number() + 1, asdict(schema))

    def history(self) -> DataFrame:
        """Return one row per schema version, with its originating delivery and added columns."""
        if self._log.last_number() == 0:
            schemas_df = create_small_df(self._spark, [], _REGISTRY_SCHEMA)
        else:
            schemas_df = self._spark.read.schema(_REGISTRY_SCHEMA).json(self._log.path)
        added = F.filter(
            "columns", lambda column: column.since_version == F.col("schema_version")
        )
        return (
            schemas_df.groupBy("schema_version", "delivery_no")
            .agg(F.max_by("columns", F.size("columns")).alias("columns"))
            .select(
                "schema_version",
                "delivery_no",
                F.array_join(F.sort_array(added["name"]), ",").alias("added_columns"),
                F.size("columns").alias("column_count"),
            )
        )
