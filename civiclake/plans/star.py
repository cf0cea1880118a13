"""Build the star schema: current-state dimensions and facts enriched with their attributes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclake.operators.joins import Lookup, join_dimensions, lookup
from civiclake.operators.versions import latest_per_key
from civiclake.plans.cleaning import LINEAGE_COLUMNS
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    INDICATORS,
    MEASUREMENTS,
    SURVEYS,
    Feed,
)

# The dimensions of each fact table, in join order. Measurements join on the reporting entity.
FACT_DIMENSIONS = {
    MEASUREMENTS: (INDICATORS, ENTITIES),
    SURVEYS: (ENTITIES,),
    COURSES: (ENTITIES,),
}


def dimension(feed: Feed, cleaned_df: DataFrame) -> DataFrame:
    """Return the latest loaded record for each key, without filling nulls from older versions.

    All rows in a load share one timestamp, so ties are broken by file name, then column values.
    """
    return latest_per_key(cleaned_df, [feed.key], LINEAGE_COLUMNS).drop(
        *LINEAGE_COLUMNS
    )


def fact(
    feed: Feed,
    cleaned_df: DataFrame,
    get_dimension: Callable[[Feed], DataFrame],
    join_fn: Lookup = lookup,
) -> DataFrame:
    """Left join cleaned rows to their dimensions. Attributes are null for unmatched keys."""
    dimensions = {
        dim_feed.key: get_dimension(dim_feed) for dim_feed in FACT_DIMENSIONS[feed]
    }
    return join_dimensions(cleaned_df, dimensions, join_fn)
