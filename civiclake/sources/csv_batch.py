"""Parse a batch of CSV files, each with its own header, into typed rows."""

import logging
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import csv
from civiclake.functions.caching import built_once
from civiclake.operators.frames import quoted, create_small_df
from civiclake.sources.arrivals import FILE_PATH_EXPR, DeliveredFile
from civiclake.sources.feeds import DELIVERY_NO, INGEST_TS, RESCUED, SOURCE_FILE
from civiclake.sources.files import read_first_lines, escape_glob
from civiclake.sources.registry import SourceColumn

_FILE_LAYOUT_SCHEMA = (
    "path string, width int, slots array<int>,"
    f" {SOURCE_FILE} string, {INGEST_TS} timestamp_ntz, {DELIVERY_NO} int"
)
# Spark's CSV reader skips each file's header. Using Unicode non-characters as the separator and
# quote makes it return the remaining lines unsplit.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": "\uffff" * 4,
    "quote": "\ufffe",
}

log = logging.getLogger(__name__)


class CsvBatch:
    """A bounded batch of CSV files.

    Only the headers are read up front. Records stay in their input splits, so a large file is
    parsed by many tasks and no records are shuffled.
    """

    def __init__(self, spark: SparkSession, files: Sequence[DeliveredFile]):
        self._spark = spark
        self._headers = _read_valid_headers(
            spark, [file for file in files if file.paths]
        )
        self._scan: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        """The distinct column names across all valid headers, in order of appearance."""
        return list(
            dict.fromkeys(name for header in self._headers.values() for name in header)
        )

    def value_types(self, column_names: Sequence[str]) -> set[tuple[str, str]]:
        """Infer each value's narrowest type and return the distinct (column name, type) pairs."""
        if set(column_names).isdisjoint(self.names):
            return set()
        slot_types = (
            self._records(column_names)
            .selectExpr("fields", "posexplode(slots) AS (slot, place)")
            .selectExpr("slot", "get(fields, place) AS text")
            .filter("text <> ''")
            .select("slot", _narrowest_type())
            .distinct()
            .collect()
        )
        return {(column_names[slot], type_name) for slot, type_name in slot_types}

    def rows(
        self,
        all_columns: Sequence[SourceColumn],
        ingest_ts: datetime,
        delivery_no: int,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Return one row per record, with fields matched by header name and cast to column types.

        Empty, missing or unparseable fields become null. `_rescued` is null for a valid record.
        Otherwise it holds the failure reason, the raw line and the unparseable fields as JSON.
        The `records` metric of `observation` counts the records with a value in an untyped column.
        """
        columns = [column for column in all_columns if column.type]
        untyped = [column for column in all_columns if not column.type]
        records_df = self._records(
            [c.name for c in columns + untyped], (ingest_ts, delivery_no)
        )
        if observation:
            untyped_positions = f"slice(slots, {len(columns) + 1}, {len(untyped)})"
            has_value = F.expr(
                f"exists({untyped_positions}, place -> get(fields, place) <> '')"
            )
            records_df = records_df.observe(
                observation, F.count_if(has_value).alias("records")
            )
        names = [quoted(column.stored_name) for column in columns]
        slots = range(len(columns))
        cast_slots = [slot for slot in slots if columns[slot].type != "string"]
        return (
            records_df.selectExpr(
                "*",
                *[
                    f"nullif(get(fields, slots[{slot}]), '') AS text_{slot}"
                    for slot in slots
                ],
            )
            .select("*", *[_typed_value(slot, columns[slot]) for slot in cast_slots])
            .selectExpr(
                *[
                    f"{'value' if n in cast_slots else 'text'}_{n} AS {names[n]}"
                    for n in slots
                ],
                INGEST_TS,
                SOURCE_FILE,
                DELIVERY_NO,
                _rescued({slot: names[slot] for slot in cast_slots}),
            )
        )

    def _records(
        self, column_names: Sequence[str], load_info: tuple = (None, None)
    ) -> DataFrame:
        """Return each record's `fields`, with the positions of `column_names` in `slots`.

        `load_info` holds the ingest timestamp and delivery number. They are passed as data rather
        than as literals so that Spark can reuse its generated code across batches.
        """
        layouts = []
        for file, header in self._headers.items():
            positions = {name: position for position, name in enumerate(header)}
            slots = [positions.get(name) for name in column_names]
            layouts += [
                (path, len(positions), slots, file.name, *load_info)
                for path in file.paths
            ]
        layouts_df = F.broadcast(
            create_small_df(self._spark, layouts, _FILE_LAYOUT_SCHEMA)
        )
        is_record, line, fields = _record_parts()
        records_df = self._lines().join(layouts_df, "path").filter(is_record)
        return records_df.withColumn("line", line).withColumn("fields", fields)

    def _lines(self) -> DataFrame:
        """Return the raw lines, reusing one DataFrame so that Spark lists the files only once."""
        if self._scan is None:
            reader = self._spark.read.options(
                recursiveFileLookup=True, **_WHOLE_LINE_CSV_OPTIONS
            )
            locations = [escape_glob(file.location) for file in self._headers]
            self._scan = reader.csv(locations, "line string").selectExpr(
                "line", FILE_PATH_EXPR
            )
        return self._scan


def _read_valid_headers(
    spark: SparkSession, files: Sequence[DeliveredFile]
) -> dict[DeliveredFile, list[str]]:
    """Return the column names of each file with a valid header. A file's parts share a header."""
    lines = read_first_lines(spark, [unquote(file.paths[0]) for file in files])
    headers_df = create_small_df(spark, enumerate(lines), "number int, line string")
    headers = {}
    for index, names in sorted(headers_df.select("number", _header_names()).collect()):
        if len(set(names)) < len(names):
            log.warning("Skipping %s: its header repeats a name", files[index].location)
        elif names == [""]:
            log.warning(
                "Skipping %s: it does not begin with a header", files[index].location
            )
        else:
            headers[files[index]] = names
    return headers


@built_once
def _header_names() -> Column:
    return csv.parse_header(F.col("line"))


@built_once
def _record_parts() -> tuple[Column, Column, Column]:
    line = F.col("line")
    return csv.is_record(line), csv.strip_line_ending(line), csv.fields(line)


@built_once
def _narrowest_type() -> Column:
    return csv.infer_narrowest_type(F.col("text")).alias("type")


@built_once
def _typed_value(slot: int, column: SourceColumn) -> Column:
    parse = csv.read_declared if column.declared else csv.read_inferred
    return parse(F.col(f"text_{slot}"), column.type).alias(f"value_{slot}")


def _rescued(names_by_slot: dict[int, str]) -> str:
    invalid = {
        name: f"IF(value_{n} IS NULL, text_{n}, NULL)"
        for n, name in names_by_slot.items()
    }
    reason = f"""CASE
        WHEN size(fields) < width THEN 'too_few_fields'
        WHEN size(fields) > width THEN 'too_many_fields'
        WHEN coalesce({", ".join([*invalid.values(), "NULL"])}) IS NOT NULL THEN 'bad_value' END"""
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in invalid.items())
    bad_values = f"to_json(struct({struct_fields}), map('ignoreNullFields', 'true'))"
    details = (
        f"struct({reason} AS reason, {bad_values} AS bad_values, line AS raw_line)"
    )
    return f"IF({reason} IS NULL, NULL, {details}) AS {RESCUED}"
