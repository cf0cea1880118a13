"""Register stored tables in the Spark catalog for SQL users and reporting tools."""

import hashlib

from pyspark.sql.types import StructType

from civiclake.operators.frames import quoted
from civiclake.sources.tables import Table, Version, is_external_folder, partition_value

_FOLDER_ID = "_folder_id"


def register(table: Table, database: str) -> None:
    """Point the view `<database>.<table>` at the table's latest version, with its comment and tags.

    The view selects that version's folders from external tables over the same files. No data is
    copied, and because only the view is replaced, readers switch versions atomically.
    """
    version, spec = table.version(), table.spec
    columns = ", ".join(
        quoted(name) for name in version.schema.names if name not in spec.hidden
    )
    # External data may be a single file, which cannot be used as a partition location.
    external = [
        _ensure_external_table(table, version, database, f)
        for f in version.folders
        if is_external_folder(f)
    ]
    sources = [_register_folder_partitions(table, version, database), *external]
    properties = {**spec.tags, "version": str(version.number)}
    table.spark.sql(
        f"""CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table.name)}
        COMMENT {_sql_literal(spec.comment)}
        TBLPROPERTIES ({", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in properties.items())})
        AS {" UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)}"""
    )


def _register_folder_partitions(table: Table, version: Version, database: str) -> str:
    """Add the table's own folders as external table partitions and return their FROM clause."""
    root = table.root.uri
    column = table.spec.partition_by
    partition_ddl = ", ".join(
        f"{quoted(name)} STRING" for name in (_FOLDER_ID, column) if name
    )
    name = _ensure_external_table(
        table, version, database, f"{root}/data", f"PARTITIONED BY ({partition_ddl})"
    )
    folder_ids = {
        f: _sql_literal(_short_hash(f))
        for f in version.folders
        if not is_external_folder(f)
    }

    def build_clause(folder: str) -> str:
        partition_spec = f"{_FOLDER_ID} = {folder_ids[folder]}"
        if column:
            partition_spec += (
                f", {quoted(column)} = {_sql_literal(partition_value(folder))}"
            )
        return (
            f"PARTITION ({partition_spec}) LOCATION {_sql_literal(f'{root}/{folder}')}"
        )

    if folder_ids:
        table.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_clause, folder_ids))}"
        )
    return f"{name} WHERE {_FOLDER_ID} IN ({', '.join(folder_ids.values()) or 'NULL'})"


def _ensure_external_table(
    table: Table,
    version: Version,
    database: str,
    location: str,
    partition_clause: str = "",
) -> str:
    """Create an external table if needed and return its name. A schema change creates a new one."""
    layout_hash = _short_hash(f"{location} {partition_clause} {version.schema.json()}")
    name = f"{quoted(database)}.{quoted(f'files_of_{table.name}_{layout_hash}')}"
    data_schema = StructType(
        [c for c in version.schema if c.name != table.spec.partition_by]
    )
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({data_schema.toDDL()})"
        f" USING parquet {partition_clause} LOCATION {_sql_literal(location)}"
    )
    return name


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _sql_literal(value: str | None) -> str:
    """Format a value as an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
