"""Refresh the fifteen model tables in dependency order: bronze, silver, dimensions, then facts.

Each silver and gold table records the upstream versions it was built from. A refresh skips tables
whose inputs have not changed, so it is idempotent and can resume after an interrupted run.
"""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from civiclake.jobs import job
from civiclake.plans import star
from civiclake.plans.bronze import LandingZone, load_archive, refresh_bronze
from civiclake.plans.fact_files import write_fact
from civiclake.plans.lakehouse import BRONZE, GOLD, LAYERS, SILVER, Lakehouse
from civiclake.plans.silver import write_silver
from civiclake.plans.totals import control_totals, fact_growth
from civiclake.session import run_concurrently
from civiclake.sources.feeds import EVENT_FEEDS, FEEDS, MASTER_FEEDS, Feed

# Callback that receives a gold table's name and a step: "started" or "written" (staged but not yet
# published). If it raises, the refresh aborts at that point.
Listener = Callable[[str, str], None]

log = logging.getLogger(__name__)


def _log_step(name: str, step: str) -> None:
    log.info("%s: %s", name, step)


def refresh(
    lake: Lakehouse,
    landing: LandingZone | None = None,
    layers: Collection[str] = LAYERS,
    *,
    rebuild: bool = False,
    listener: Listener = _log_step,
) -> Lakehouse:
    """Refresh the given layers. Bronze is skipped unless a `landing` zone is provided.

    `rebuild` also overwrites up-to-date tables, which is required after a code change.
    """
    unknown_layers = set(layers) - set(LAYERS)
    if unknown_layers:
        raise ValueError(
            f"Unknown layers {sorted(unknown_layers)}; the layers are {LAYERS}"
        )
    if BRONZE in layers and landing:
        refresh_bronze(lake, landing)
    if SILVER in layers:
        refresh_silver(lake, FEEDS, rebuild)
    if GOLD in layers:
        refresh_gold(lake, MASTER_FEEDS, rebuild, listener)
        refresh_gold(lake, EVENT_FEEDS, rebuild, listener)
    return lake


def refresh_silver(
    lake: Lakehouse, feeds: Collection[Feed] = FEEDS, rebuild: bool = False
) -> None:
    """Rebuild the outdated silver tables."""
    outdated = lake.outdated(SILVER, feeds, rebuild)
    raw_dfs = {feed: lake.read_input(BRONZE, feed, outdated[feed]) for feed in outdated}
    for feed, staged in write_silver(lake, raw_dfs).items():
        lake.table(SILVER, feed).replace(staged, built_from=outdated[feed])


def refresh_gold(
    lake: Lakehouse,
    feeds: Collection[Feed],
    rebuild: bool = False,
    listener: Listener = _log_step,
) -> None:
    """Rebuild the feeds' outdated gold tables concurrently. They must not depend on each other."""
    outdated = lake.outdated(GOLD, feeds, rebuild)

    def rebuild_table(feed: Feed) -> None:
        versions = outdated[feed]
        table = lake.table(GOLD, feed)
        listener(table.name, "started")
        cleaned_df = lake.read_input(SILVER, feed, versions)
        if feed in MASTER_FEEDS:
            staged = table.write(star.dimension(feed, cleaned_df))
        else:
            staged = write_fact(
                lake,
                feed,
                cleaned_df,
                lambda dim_feed: lake.read_input(GOLD, dim_feed, versions),
            )
        listener(table.name, "written")
        table.replace(staged, built_from=versions)

    run_concurrently(lake.spark, rebuild_table, outdated)


@job
def refresh_all_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all fifteen tables from the archived deliveries alone; return their control totals."""
    return control_totals(refresh(load_archive(Lakehouse(spark, out_dir), data_dir)))


@job
def refresh_new_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the archived deliveries to the raw tables, then refresh silver and gold.

    Returns the total and newly added row counts per fact table, sector and month.
    """
    lake = Lakehouse(spark, out_dir).adopt_raw_tables(data_dir)
    last_load_times = {feed: lake.last_load(feed) for feed in EVENT_FEEDS}
    return fact_growth(refresh(load_archive(lake, data_dir)), last_load_times)
