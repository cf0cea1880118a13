"""Column expressions for parsing CSV lines and fields.

Spark's CSV reader maps fields to a single schema by position and does not expose a record's field
count. Files with differing headers are therefore read as text and parsed with these expressions.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.numbers import DECIMAL_NOTATION, parse_double
from civiclake.functions.text import folded

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"

# Patterns used for type inference, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,18}",
    "double": DECIMAL_NOTATION,
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def strip_line_ending(line: Column) -> Column:
    """Remove a trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_record(line: Column) -> Column:
    """Check whether the line contains a non-whitespace character."""
    return line.rlike(r"\S")


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. Quotes that do not enclose a whole field are literal."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), unquoted
    ).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse a header into trimmed, lowercased column names, removing any byte-order mark."""
    stripped_line = F.regexp_replace(line, r"\A\ufeff|\r\z", "")
    return F.transform(fields(stripped_line), folded)


def has_duplicate_names(names: Column) -> Column:
    """Check for duplicate column names, which prevent mapping by name; null for a null header."""
    return F.array_size(F.array_distinct(names)) < F.array_size(names)


def read_inferred(text: Column, type_name: str) -> Column:
    """Cast a field to an inferred type; null unless it matches the type's inference pattern."""
    if type_name == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def read_declared(text: Column, type_name: str) -> Column:
    """Cast a field to a declared type; null if invalid. Numbers may be padded, NaN or infinite."""
    if type_name in ("string", "date"):
        return read_inferred(text, type_name)
    return parse_double(text) if type_name == "double" else text.try_cast(type_name)


def infer_narrowest_type(text: Column) -> Column:
    """Return the name of the narrowest type that can represent the value."""
    candidates = [
        F.when(read_inferred(text, name).isNotNull(), name) for name in _TYPE_PATTERNS
    ]
    return F.coalesce(*candidates, F.lit("string"))


def common_type(type_names: Collection[str]) -> str:
    """Return the narrowest common type for a column, given its `infer_narrowest_type` results."""
    distinct_types = set(type_names)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    return "double" if distinct_types == {"bigint", "double"} else "string"
