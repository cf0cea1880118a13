"""Row-level change feeds between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.frames import quoted

CHANGE_TYPE = "_change_type"
INSERT = "insert"
DELETE = "delete"
UPDATE_BEFORE = "update_preimage"
UPDATE_AFTER = "update_postimage"


def changes_between(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and updates that turn `old_df` into `new_df`.

    Both inputs must have one row per key. An update produces two rows, a preimage and a postimage.
    Comparisons are null-safe.
    """
    value_cols = [name for name in new_df.columns if name not in keys]

    def to_key_value(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*value_cols).alias(side)
        )

    def to_image(
        side: str, other_side: str, unmatched_type: str, matched_type: str
    ) -> Column:
        change_type = F.when(F.isnull(other_side), unmatched_type).otherwise(
            matched_type
        )
        return F.struct(change_type.alias(CHANGE_TYPE), F.col(side).alias("image"))

    images = F.array(
        to_image("old", "new", DELETE, UPDATE_BEFORE),
        to_image("new", "old", INSERT, UPDATE_AFTER),
    )
    return (
        to_key_value(old_df, "old")
        .join(to_key_value(new_df, "new"), "key", "full")
        .filter("old IS DISTINCT FROM new")
        .select("key", F.inline(images))
        .filter("image IS NOT NULL")
        .select("key.*", CHANGE_TYPE, "image.*")
    )


def row_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts and deletes between two versions of a keyless table, such as a fact table.

    Duplicate rows are reported as a single change, with their count in `_copies`.
    """
    columns = [quoted(name) for name in new_df.columns]
    signed_df = new_df.withColumn("_net", F.lit(1)).unionByName(
        old_df.withColumn("_net", F.lit(-1)), allowMissingColumns=True
    )
    change_type = F.when(F.col("_net") > 0, INSERT).otherwise(DELETE)
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("_net").alias("_net"))
        .filter("_net <> 0")
        .select(
            change_type.alias(CHANGE_TYPE), F.abs("_net").alias("_copies"), *columns
        )
    )


def is_new_image() -> Column:
    """Return a predicate that matches inserts and update postimages."""
    return F.col(CHANGE_TYPE).isin(INSERT, UPDATE_AFTER)


def apply_changes(
    old_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change feed from `changes_between` to `old_df` and return the new version."""
    changed_keys = changes_df.select(F.struct(*keys).alias("_touched"))
    unchanged_df = old_df.join(
        changed_keys, F.struct(*keys) == F.col("_touched"), "anti"
    )
    return unchanged_df.unionByName(changes_df.filter(is_new_image()).drop(CHANGE_TYPE))
