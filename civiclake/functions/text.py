"""Cleaning rules for text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted yes/no values, after trimming and lowercasing.
YES_WORDS = ("yes", "y", "true", "1")
NO_WORDS = ("no", "n", "false", "0")


def verbatim(column: Column) -> Column:
    """Cast to string, preserving whitespace and case. Keys are compared in this form."""
    return column.cast("string")


def folded(column: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces (U+0020 only)."""
    return F.lower(F.trim(column))


def yes_or_no(
    column: Column | str, yes: Sequence[str] = YES_WORDS, no: Sequence[str] = NO_WORDS
) -> Column:
    """Parse a yes/no answer as a boolean; null if the value is not recognized."""
    boolean_map = F.map_from_arrays(
        F.lit([*yes, *no]), F.lit([True] * len(yes) + [False] * len(no))
    )
    return F.try_element_at(boolean_map, folded(column))


def extract_terms(column: Column | str, min_letters: int) -> Column:
    """Extract distinct lowercased terms of at least `min_letters` letters, in any script."""
    terms = F.regexp_extract_all(
        F.lower(column), F.lit(rf"\p{{L}}{{{min_letters},}}+"), 0
    )
    return F.array_distinct(terms)
