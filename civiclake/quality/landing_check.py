"""Reconciliation of the files in the landing folders with the rows loaded into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.frames import union_all
from civiclake.operators.joins import lookup
from civiclake.plans.bronze import LandingZone
from civiclake.plans.lakehouse import BRONZE, Lakehouse
from civiclake.sources.arrivals import FILE_PATH_EXPR, source_file_name
from civiclake.sources.feeds import FEEDS, INGEST_TS, RESCUED, SOURCE_FILE
from civiclake.sources.tables import Table
from civiclake.streaming.ingest import CsvSource, ingested_files


def landing_status(lake: Lakehouse, landing: LandingZone) -> DataFrame:
    """Return the combined `file_status` of all five feeds."""
    return union_all(
        file_status(landing.source(feed), lake.table(BRONZE, feed)).select(
            F.lit(feed.name).alias("source_name"), "*"
        )
        for feed in FEEDS
    )


def file_status(source: CsvSource, table: Table) -> DataFrame:
    """List each non-empty file in the source folder, with the row count loaded under its name.

    The status is `waiting` (for the next load), `no_rows`, `loaded` or `changed_after_load`.
    The last one needs attention: the new content is not loaded until the file is renamed.
    """
    listing = table.spark.read.load(
        source.folder, format="binaryFile", recursiveFileLookup=True
    )
    modified = F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_millis(modified) * INTERVAL 1 MILLISECOND"
    )
    files = listing.selectExpr(FILE_PATH_EXPR, "modificationTime AS modified")
    files = files.withColumns(
        {SOURCE_FILE: source_file_name(), "modified_at": modified}
    )
    ingested = (
        ingested_files(table)
        .groupBy(SOURCE_FILE)
        .agg(F.min("batch_id").alias("batch_id"))
    )
    raw_df = table.read()
    rescued = F.col(RESCUED) if RESCUED in raw_df.columns else F.lit(None)
    load_stats = raw_df.groupBy(SOURCE_FILE).agg(
        F.max(INGEST_TS).alias("loaded_at"),
        F.count("*").alias("loaded_rows"),
        F.count(rescued).alias("rescued_rows"),
    )
    status = (
        F.when(F.isnull("batch_id"), "waiting")
        .when(F.isnull("loaded_at"), "no_rows")
        .when(F.col("modified_at") > F.col("loaded_at"), "changed_after_load")
        .otherwise("loaded")
    )
    return (
        lookup(lookup(files, ingested, [SOURCE_FILE]), load_stats, [SOURCE_FILE])
        .select(status.alias("status"), *load_stats.columns, "modified_at", "path")
        .fillna(0, ["loaded_rows", "rescued_rows"])
    )
