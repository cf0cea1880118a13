"""Date and calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"


def timestamp_literal(text: str | None) -> Column:
    """Convert an ISO year, date or time to its starting timestamp, to compare with load times."""
    return F.lit(text).cast("timestamp_ntz")


def month_label(date_col: Column | str) -> Column:
    """Format a date or timestamp as a year and month, e.g. '2024-03'."""
    return F.date_format(date_col, MONTH_FORMAT)


def calendar_fields(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar columns shared by all fact tables."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "yyyymm": month_label(date_col),
    }


def month_number(date_col: Column | str) -> Column:
    """Return the months since January of year 0, so that differences are in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given `month_number`."""
    return F.make_date(
        F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1, F.lit(1)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def inclusive_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days in an inclusive date range; zero or negative if the dates are reversed."""
    return F.datediff(end_date, start_date) + 1
