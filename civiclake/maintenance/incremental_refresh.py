"""Incremental refresh whose cost scales with the new loads rather than with table size."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.jobs import job
from civiclake.maintenance.change_feeds import table_changes
from civiclake.maintenance.facts import affected_partitions, apply_dimension_changes
from civiclake.operators.joins import Lookup
from civiclake.plans import star
from civiclake.plans.bronze import load_archive
from civiclake.plans.fact_files import write_fact, write_joined
from civiclake.plans.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from civiclake.plans.refresh import refresh_gold, refresh_silver
from civiclake.plans.silver import write_silver
from civiclake.plans.totals import fact_growth
from civiclake.session import run_concurrently
from civiclake.sources.compaction import compact_if_due
from civiclake.sources.feeds import EVENT_FEEDS, FEEDS, MASTER_FEEDS, Feed
from civiclake.sources.tables import StagedWrite
from civiclake.workspace import materialize


def refresh_incrementally(lake: Lakehouse) -> Lakehouse:
    """Update silver and gold incrementally, with the same result as a full refresh.

    Only new raw rows are cleaned. Dimensions are small, so they are rebuilt. New rows are appended
    to each fact, and partitions that reference a changed dimension row are rewritten; see
    `set_fact_buckets`. A load that changes an entity in every bucket thus rewrites the whole fact.
    A table is rebuilt if its settings changed or an input had changes other than appends.
    """
    outdated = lake.outdated(SILVER, FEEDS)
    new_raw = {
        feed: _read_new_rows(lake, BRONZE, SILVER, feed, outdated[feed])
        for feed in outdated
    }
    appendable = {feed: df for feed, df in new_raw.items() if df is not None}
    for feed, staged in write_silver(lake, appendable).items():
        compact_if_due(
            lake.table(SILVER, feed).append(staged, built_from=outdated[feed])
        )
    refresh_silver(lake)
    refresh_gold(lake, MASTER_FEEDS)
    facts = lake.outdated(GOLD, EVENT_FEEDS)
    run_concurrently(
        lake.spark, lambda feed: _update_fact(lake, feed, facts[feed]), facts
    )
    refresh_gold(lake, EVENT_FEEDS)
    return lake


def _read_new_rows(
    lake: Lakehouse,
    source_layer: str,
    target_layer: str,
    feed: Feed,
    versions: dict[str, int],
) -> DataFrame | None:
    """Return rows appended to the main input since the last build, or None if a rebuild is needed."""
    source = lake.table(source_layer, feed)
    built_from = lake.built_from(target_layer, feed)
    if not built_from or built_from.get("settings") != versions.get("settings"):
        return None
    new_versions = range(built_from[source.name] + 1, versions[source.name] + 1)
    return (
        source.read_appended(new_versions) if source.only_grew(new_versions) else None
    )


def _update_fact(lake: Lakehouse, feed: Feed, versions: dict[str, int]) -> None:
    new_df = _read_new_rows(lake, SILVER, GOLD, feed, versions)
    if new_df is None:
        return
    table = lake.table(GOLD, feed)
    built_from = lake.built_from(GOLD, feed)
    changes = {}
    for master in star.FACT_DIMENSIONS[feed]:
        dimension = lake.table(GOLD, master)
        version_range = built_from[dimension.name], versions[dimension.name]
        changes[master.key] = materialize(
            table_changes(dimension, *version_range, [master.key]), "changes"
        )
    stale_partitions = {
        p for key in changes for p in affected_partitions(table, changes[key], key)
    }

    def apply_changes(df: DataFrame, join: Lookup) -> DataFrame:
        for key in changes:
            df = apply_dimension_changes(df, changes[key], key, join)
        return df

    rewritten = write_joined(
        lake, feed, table.read_partitions(stale_partitions), apply_changes
    )
    added = write_fact(
        lake, feed, new_df, lambda master: lake.read_input(GOLD, master, versions)
    )
    staged = StagedWrite(added.schema, [*rewritten.folders, *added.folders])
    table.replace_partitions(staged, stale_partitions, built_from=versions)
    compact_if_due(table)


@job
def refresh_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, buckets: int = 4
) -> DataFrame:
    """Load the archived deliveries into silver and gold, rewriting only the affected data.

    If the lakehouse does not exist yet, it is first built from the raw tables, with `buckets`
    entity buckets per fact month. Returns row counts per fact table, sector and month, and the
    number of rows added by the deliveries.
    """
    lake = Lakehouse(spark, out_dir)
    if not lake.published_tables([GOLD]):
        lake.set_fact_buckets(buckets)
    refresh_incrementally(lake.adopt_raw_tables(data_dir))
    last_loads = {feed: lake.last_load(feed) for feed in EVENT_FEEDS}
    return fact_growth(refresh_incrementally(load_archive(lake, data_dir)), last_loads)
