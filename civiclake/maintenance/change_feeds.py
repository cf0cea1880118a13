"""Persisted change data feeds (CDC) and an incremental consumer that reads only the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.jobs import job
from civiclake.maintenance.increments import yearly_batches
from civiclake.operators.changes import changes_between, is_new_image, row_changes
from civiclake.operators.frames import sum_by
from civiclake.operators.versions import latest_per_key
from civiclake.plans import star
from civiclake.plans.cleaning import LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.sources.feeds import COURSES, ENTITIES, INGEST_TS, SOURCE_FILE
from civiclake.sources.tables import Table, TableSpec

COMMIT_VERSION = "_commit_version"


def table_changes(
    table: Table, since: int, until: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row-level changes between two table versions. Version 0 is the empty table.

    Unique `keys` are needed to detect updates; without them, only inserts and deletes are reported.
    Folders shared by both versions cannot contain changes and are skipped.
    """
    old = table.version(since)
    new = table.version(until)

    def read_changed(folders: Sequence[str], other_folders: Sequence[str]) -> DataFrame:
        changed_folders = sorted(set(folders) - set(other_folders))
        return table.read_folders(new.schema, changed_folders).drop(*new.spec.hidden)

    old_df = read_changed(old.folders, new.folders)
    new_df = read_changed(new.folders, old.folders)
    return (
        changes_between(old_df, new_df, keys) if keys else row_changes(old_df, new_df)
    )


def update_change_feed(table: Table, keys: Sequence[str] = (), since: int = 0) -> Table:
    """Append the changes of each unprocessed version after `since` to the table's change feed.

    The feed is an append-only table inside the table's folder, with one append per version.
    """
    spec = TableSpec(f"Changes of {table.name}.", table.spec.tags, [table.name])
    feed = Table(table.spark, f"{table.path}/changes", spec)
    last_processed = feed.version().progress.get("table_version", since)
    for version in range(last_processed + 1, table.version().number + 1):
        changes = table_changes(table, version - 1, version, keys)
        feed.append(
            changes.withColumn(COMMIT_VERSION, F.lit(version)), table_version=version
        )
    return feed


@job
def change_feed_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    changed_since: str = "2025-01-01",
) -> DataFrame:
    """Publish the inserts, updates and deletes between two versions of the active entities.

    The old version is built from loads before `changed_since`, the new one from all loads. A
    replica of the old version needs only these rows to catch up. A rerun appends only the changes
    since the previous run to the stored feed.
    """
    lake = Lakehouse(spark, out_dir)
    table = lake.side_table(GOLD, "active_entities", "Entities that are active.")
    versions = Dataset(spark, data_dir).clean(ENTITIES)
    baseline = (
        []
        if table.exists()
        else [versions.filter(F.col(LOADED_AT) < timestamp_literal(changed_since))]
    )
    for snapshot in (*baseline, versions):
        table.replace(
            star.dimension(ENTITIES, snapshot).filter("entity_status = 'Active'")
        )
    update_change_feed(table, ["entity_id"], since=1)
    return table_changes(table, 1, table.version().number, ["entity_id"])


@job
def change_feed_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-entity course totals using only the course table's change feed.

    The table gets one version per year of loads. If a correction reassigns a course to another
    entity, its update count is reassigned too.
    """
    lake = Lakehouse(spark, out_dir)
    courses = lake.side_table(
        GOLD,
        "course_results",
        "The latest result per course.",
        hidden=[INGEST_TS, SOURCE_FILE],
    )
    totals = lake.side_table(
        GOLD, "course_totals", "Courses and completions per entity."
    )
    reports = Dataset(spark, data_dir).identified(COURSES)
    for batch in yearly_batches(reports, INGEST_TS):
        merge_course_results(courses, batch)
        apply_course_changes(totals, update_change_feed(courses, [COURSES.key]))
    return totals.read()


def merge_course_results(courses: Table, reports: DataFrame) -> None:
    """Upsert each course's latest result as a new table version, incrementing `updates` on change."""
    value_cols = ("entity_id", "number_completed")
    reports = reports.select(COURSES.key, *value_cols, INGEST_TS, SOURCE_FILE)
    reports = reports.withColumn("updates", F.lit(None).cast("bigint"))
    existing = F.when(
        F.isnotnull("updates"), F.struct(F.struct(*value_cols).alias("was"), "updates")
    )
    merged = latest_per_key(
        courses.read_or_empty(reports).unionByName(reports),
        [COURSES.key],
        [INGEST_TS, SOURCE_FILE],
        stored=F.max(existing),
    )
    changed = (F.col("stored.was") != F.struct(*value_cols)).cast("bigint")
    update_count = F.coalesce(F.col("stored.updates") + changed, F.lit(0))
    courses.replace(merged.withColumn("updates", update_count).drop("stored"))


def apply_course_changes(totals: Table, feed: Table) -> None:
    """Apply pending feed changes to the totals, adding post-images and subtracting pre-images."""
    applied = totals.version().progress.get("feed_version", 0)
    latest = feed.version().number
    if applied >= latest:
        return
    sign = F.when(is_new_image(), 1).otherwise(-1).cast("bigint")
    deltas = feed.read_appended(range(applied + 1, latest + 1)).select(
        "entity_id",
        sign.alias("courses"),
        (sign * F.zeroifnull("number_completed")).alias("completed"),
        (sign * F.col("updates")).alias("updates"),
    )
    new_totals = sum_by(totals.read_or_empty(deltas).unionByName(deltas), ["entity_id"])
    totals.replace(new_totals.filter("courses > 0"), feed_version=latest)
