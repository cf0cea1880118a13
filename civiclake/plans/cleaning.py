"""From raw rows to cleaned ones. Cleaning is a projection, so it works on streams as well."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.caching import built_once
from civiclake.functions.dates import calendar_fields, inclusive_days
from civiclake.functions.numbers import clamp, percent_deviation, rate, parse_double
from civiclake.functions.text import folded, verbatim, yes_or_no
from civiclake.operators.expectations import DROP, WARN, Expectation, enforce
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    INDICATORS,
    INGEST_TS,
    MEASUREMENTS,
    SCORES,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)

LOADED_AT = "_ingest_timestamp"
# Where a cleaned row came from. In this order these also rank the versions of a record.
LINEAGE_COLUMNS = (LOADED_AT, SOURCE_FILE)

SCORE_SCALE = (0.0, 10.0)

# Measures that are loaded as text, because senders mix in entries such as 'n/a' or '5%'.
TEXT_MEASURES = {
    INDICATORS: ("baseline_value_2023",),
    MEASUREMENTS: ("variance_percentage",),
    COURSES: ("duration_hours",),
}

# Text is trimmed and ids are kept as they are, except in these columns.
_TEXT_RULES = {
    "contact_email": folded,
    "contact_phone": verbatim,
    "would_recommend": yes_or_no,
}

# The cleaned names of raw columns. Prefixes keep the names apart once tables are joined.
COLUMN_RENAMES = {
    ENTITIES: {"category": "entity_category", "status": "entity_status"},
    INDICATORS: {
        "category": "indicator_category",
        "subcategory": "indicator_subcategory",
        "status": "indicator_status",
        "entity_id": "owner_entity_id",
    },
    MEASUREMENTS: {},
    SURVEYS: {"would_recommend": "would_recommend_flag"},
    COURSES: {
        "number_of_participants": "participants",
        "number_completed": "completed",
        "category": "training_category",
        "status": "training_status",
    },
}


@built_once
def _measurement_metrics() -> dict[str, Column]:
    """The sender's own variance stands in only where none can be computed. Higher is better."""
    actual = F.col("actual_value")
    target = F.col("target_value")
    return {
        **calendar_fields(MEASUREMENTS.date),
        "variance_pct_calc": F.coalesce(
            percent_deviation(actual, target), "variance_percentage"
        ),
        "on_target_flag": actual >= target,
    }


@built_once
def _course_metrics() -> dict[str, Column]:
    """Implausible inputs give implausible figures; `dq_plausibility_warnings` lists those."""
    participants = F.col("participants")
    return {
        "training_days": inclusive_days("start_date", "end_date"),
        "completion_rate": rate(F.col("completed"), participants),
        "total_training_cost": participants * F.col("cost_per_participant"),
        **calendar_fields(COURSES.date),
    }


_DERIVED_COLUMNS: Mapping[Feed, Callable[[], dict[str, Column]]] = {
    MEASUREMENTS: _measurement_metrics,
    SURVEYS: lambda: calendar_fields(SURVEYS.date),
    COURSES: _course_metrics,
}


def standard_rules(feed: Feed) -> list[Expectation]:
    """A record without its own id is dropped; an event without a date is kept but counted."""
    warnings = [Expectation.not_null(feed.date, WARN)] if feed.date else []
    return [Expectation.not_null(feed.key, DROP), *warnings]


@built_once
def clean_column(feed: Feed, name: str, stored_type: str | None = None) -> Column:
    """The cleaned value of one raw column. What cannot be read as its type becomes null.

    `stored_type` is the column's type in the raw table, if that may differ from the feed's.
    """
    raw = F.col(name)
    stored_type = stored_type or feed.columns[name]
    if name.endswith("_id"):
        return verbatim(raw)
    if feed.columns[name] == "date":
        return raw.try_cast("date")
    if feed.columns[name] == "string" and name not in TEXT_MEASURES.get(feed, ()):
        return _TEXT_RULES.get(name, F.trim)(raw)
    number = parse_double(raw) if stored_type == "string" else raw.cast("double")
    return clamp(number, *SCORE_SCALE) if name in SCORES else number


def standardise(feed: Feed, raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Every raw row in cleaned form, with derived columns and then `LINEAGE`; none is dropped.

    Columns that the feed does not list are ignored unless `carried`, and a missing one is an error.
    """
    stored_types = dict(raw.dtypes)
    missing = [
        name
        for name in (*feed.columns, INGEST_TS, SOURCE_FILE)
        if name not in stored_types
    ]
    if missing:
        raise ValueError(f"The raw table {feed.name} lacks the columns {missing}")
    names = {name: COLUMN_RENAMES[feed].get(name, name) for name in feed.columns}
    derived = _DERIVED_COLUMNS.get(feed, dict)()
    return (
        raw.select(
            *[
                clean_column(feed, name, stored_types[name]).alias(names[name])
                for name in names
            ],
            F.col(INGEST_TS).alias(LOADED_AT),
            SOURCE_FILE,
            *carried,
        )
        .withColumns(derived)
        .selectExpr(*names.values(), *derived, *LINEAGE_COLUMNS, *carried)
    )


def recompute_derived_columns(feed: Feed, cleaned: DataFrame) -> DataFrame:
    """The same rows, with derived columns computed here, so that no earlier step carries them."""
    return cleaned.withColumns(_DERIVED_COLUMNS.get(feed, dict)())


def clean(
    feed: Feed, raw: DataFrame, rules: Sequence[Expectation] | None = None
) -> DataFrame:
    """The standardised rows that pass the drop rules. Repeats and older versions stay."""
    return enforce(standardise(feed, raw), rules or standard_rules(feed))
