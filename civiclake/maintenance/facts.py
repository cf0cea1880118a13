"""In-place fact table updates for late-arriving rows and dimension changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.jobs import job
from civiclake.maintenance.change_feeds import table_changes
from civiclake.maintenance.increments import append_new_loads
from civiclake.operators.changes import (
    CHANGE_TYPE,
    UPDATE_BEFORE,
    changes_between,
    is_new_image,
)
from civiclake.operators.frames import distinct_periods, create_small_df
from civiclake.operators.joins import Lookup, lookup
from civiclake.plans import star
from civiclake.plans.cleaning import LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.plans.gold import store_dimensions
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.sources.feeds import COURSES, ENTITIES, MEASUREMENTS
from civiclake.sources.tables import Table
from civiclake.workspace import materialize


def apply_dimension_changes(
    fact_df: DataFrame, changes_df: DataFrame, key: str, join: Lookup = lookup
) -> DataFrame:
    """Apply a dimension's change feed to its denormalized columns in the fact rows."""
    attributes = [name for name in changes_df.columns if name not in (key, CHANGE_TYPE)]
    updates_df = changes_df.filter(F.col(CHANGE_TYPE) != UPDATE_BEFORE).select(
        key, CHANGE_TYPE, F.when(is_new_image(), F.struct(*attributes)).alias("_new")
    )
    return join(fact_df, updates_df, [key]).selectExpr(
        *[
            (
                f"IF({CHANGE_TYPE} IS NULL, {name}, _new.{name}) AS {name}"
                if name in attributes
                else name
            )
            for name in fact_df.columns
        ]
    )


def affected_partitions(
    table: Table, changes_df: DataFrame, key: str
) -> list[str | None]:
    """Return the fact partitions that contain a changed key. Scans only the key column."""
    affected_df = lookup(table.read(hidden=True), changes_df.select(key), [key], "semi")
    return distinct_periods(affected_df, table.spec.partition_by)


def restate(table: Table, changes_df: DataFrame, key: str) -> Table:
    """Apply a dimension's change feed to a fact table, rewriting only the affected months."""
    months = affected_partitions(table, changes_df, key)
    if months:
        table.replace_partitions(
            apply_dimension_changes(table.read_partitions(months), changes_df, key),
            months,
        )
    return table


def _restated_courses(data: Dataset, stale_since: str) -> tuple[Table, DataFrame]:
    """Build a course fact from stale entities; return the restated table and the entity changes."""
    versions_df = data.clean(ENTITIES)
    stale_df = star.dimension(
        ENTITIES, versions_df.filter(F.col(LOADED_AT) < timestamp_literal(stale_since))
    )
    table = Lakehouse(data.spark).table(GOLD, COURSES)
    table.replace(star.fact(COURSES, data.clean(COURSES), lambda _: stale_df))
    current_df = star.dimension(ENTITIES, versions_df)
    changes_df = materialize(
        changes_between(stale_df, current_df, ["entity_id"]), "entity-changes"
    )
    return restate(table, changes_df, "entity_id"), changes_df


@job
def restate_training_fact(
    spark: SparkSession, data_dir: str, *, stale_since: str = "2025-01-01"
) -> DataFrame:
    """Restate a course fact that was built with a stale entity dimension.

    Returns the course rows whose entity arrived late or has since changed sector or region.
    """
    table, changes_df = _restated_courses(Dataset(spark, data_dir), stale_since)
    updates_df = changes_df.filter(is_new_image()).selectExpr(
        "entity_id",
        f"IF({CHANGE_TYPE} = 'insert', 'late_entity', 'changed') AS reason",
        "sector AS new_sector",
        "region AS new_region",
    )
    return (
        lookup(table.read(version=1), updates_df, ["entity_id"], "inner")
        .filter(
            "reason = 'late_entity' OR NOT (sector <=> new_sector AND region <=> new_region)"
        )
        .selectExpr(
            "training_id",
            "entity_id",
            "reason",
            "sector AS old_sector",
            "new_sector",
            "region AS old_region",
            "new_region",
            "total_training_cost",
        )
    )


@job
def change_feed_course_facts(
    spark: SparkSession, data_dir: str, *, stale_since: str = "2025-01-01"
) -> DataFrame:
    """Return the rows that a restatement deleted from and inserted into the course fact.

    Facts have no key, so the change feed counts whole rows. It can keep a downstream copy in sync.
    """
    table, _ = _restated_courses(Dataset(spark, data_dir), stale_since)
    return table_changes(table, 1, table.version().number)


@job
def backfill_measurement_months(
    spark: SparkSession, data_dir: str, *, missing_since: str = "2025-10-01"
) -> DataFrame:
    """Backfill missing loads into the measurement fact, touching only the affected months.

    The backfill runs twice to simulate a retry. Returns each month's row counts before and after,
    and whether its files changed.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse(spark)
    store_dimensions(data, lake)
    fact_df = star.fact(MEASUREMENTS, data.clean(MEASUREMENTS), lake.dimension)
    table = lake.table(GOLD, MEASUREMENTS)

    def append_loads(df: DataFrame) -> None:
        append_new_loads(table, {MEASUREMENTS.name: df}, LOADED_AT)

    append_loads(fact_df.filter(F.col(LOADED_AT) < timestamp_literal(missing_since)))
    old_version = table.version()
    append_loads(fact_df)
    append_loads(fact_df)

    old_folders = old_version.folders_by_partition()
    new_folders = table.version().folders_by_partition()
    touched = [
        (month, folders != old_folders.get(month))
        for month, folders in new_folders.items()
    ]
    counts_before_df = table.read(old_version.number).groupBy("yyyymm").count()
    counts_after_df = (
        table.read()
        .groupBy("yyyymm")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if("on_target_flag").alias("on_target_rows"),
        )
    )
    monthly_df = lookup(counts_after_df, counts_before_df, ["yyyymm"]).selectExpr(
        "yyyymm", "coalesce(count, 0) AS rows_before", "rows_after", "on_target_rows"
    )
    return lookup(
        monthly_df,
        create_small_df(spark, touched, "yyyymm string, touched boolean"),
        ["yyyymm"],
    )
