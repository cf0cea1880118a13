"""Silver and gold tables that are updated incrementally from newly loaded rows.

Given the same `out_dir`, each job in this package resumes from its previous run's checkpoint.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import month_label
from civiclake.jobs import job
from civiclake.maintenance.dedupe import distinct_records
from civiclake.operators.expectations import ObservedExpectations, Expectation
from civiclake.operators.frames import distinct_periods
from civiclake.operators.versions import latest_per_key
from civiclake.plans import star
from civiclake.plans.cleaning import LINEAGE_COLUMNS, clean, standardise
from civiclake.plans.dataset import Dataset
from civiclake.plans.gold import store_dimensions
from civiclake.plans.lakehouse import GOLD, MONITORING, SILVER, Lakehouse
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    MEASUREMENTS,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)
from civiclake.sources.tables import Table
from civiclake.streaming.raw_rows import Subscription, consume
from civiclake.streaming.runner import append_batch
from civiclake.streaming.state import BUCKET, DEFAULT_BUCKETS, AffectedBuckets


@job
def stream_clean_surveys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean newly loaded surveys and append them to a table, counting rule failures per batch.

    The output has the same rows as the silver surveys table, but each row is cleaned only once.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse(spark, out_dir)
    table = lake.side_table(
        SILVER, "streamed_surveys", "Cleaned surveys.", hidden=LINEAGE_COLUMNS
    )
    counts = lake.side_table(
        MONITORING, "streamed_survey_counts", "Rule counts per batch."
    )
    subscription = Subscription(SURVEYS, partial(standardise, SURVEYS))
    handler = partial(append_checked, dataset.lake.rules_of(SURVEYS), table, counts)
    return consume(dataset, [subscription], table, handler).read()


def append_checked(
    rules: Sequence[Expectation],
    table: Table,
    counts: Table,
    rows: DataFrame,
    batch_id: int,
) -> None:
    """Validate standardised rows, then append the per-rule counts followed by the valid rows."""
    if table.has_batch(batch_id):
        return
    validation = ObservedExpectations(rows, rules)
    staged_write = table.write(validation.rows)
    rule_counts_df = validation.counts().withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    append_batch(counts, rule_counts_df, batch_id)
    append_batch(table, staged_write, batch_id)


@job
def stream_dim_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert a stream of possibly out-of-order versions into the entity dimension.

    Each row retains its ingestion timestamp, so a late-arriving older version cannot overwrite it.
    """
    dataset = Dataset(spark, data_dir)
    table = Lakehouse(spark, out_dir).side_table(
        GOLD,
        "streamed_entities",
        "The latest version of each entity.",
        partition_by=BUCKET,
        hidden=[SOURCE_FILE, BUCKET],
    )
    handler = partial(upsert_versions, ENTITIES, table, buckets)
    return consume(
        dataset, [_cleaning_subscription(dataset, ENTITIES)], table, handler
    ).read()


def _cleaning_subscription(dataset: Dataset, feed: Feed) -> Subscription:
    return Subscription(feed, partial(clean, feed, rules=dataset.lake.rules_of(feed)))


def upsert_versions(
    feed: Feed, table: Table, buckets: int, cleaned: DataFrame, batch_id: int
) -> None:
    """Upsert a batch of cleaned versions into a dimension, counting the rows seen per id."""
    if not table.has_batch(batch_id):
        updates_df = cleaned.withColumn("rows_seen", F.lit(1).cast("bigint"))
        affected_buckets = AffectedBuckets(table, [feed.key], updates_df, buckets)
        versions_df = affected_buckets.stored().unionByName(updates_df)
        merged_df = latest_per_key(
            versions_df, [feed.key], LINEAGE_COLUMNS, rows_seen=F.sum("rows_seen")
        )
        affected_buckets.replace(merged_df, batch_id)


@job
def stream_fact_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store both dimensions, then append newly loaded measurements enriched with their attributes.

    Each row keeps the attributes that were current when it arrived; `restate` refreshes them.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse(spark, out_dir)
    store_dimensions(dataset, lake)
    table = lake.side_table(
        GOLD,
        "streamed_measurements",
        "Measurement facts, widened on arrival.",
        partition_by="yyyymm",
        hidden=LINEAGE_COLUMNS,
    )
    handler = partial(append_facts, lake, MEASUREMENTS, table)
    return consume(
        dataset, [_cleaning_subscription(dataset, MEASUREMENTS)], table, handler
    ).read()


def append_facts(
    lake: Lakehouse, feed: Feed, table: Table, cleaned: DataFrame, batch_id: int
) -> None:
    """Append a batch of cleaned rows, enriched from the latest committed dimensions."""
    append_batch(table, star.fact(feed, cleaned, lake.dimension), batch_id)


@job
def stream_dedupe_trainings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate course records across all loads, keeping corrections as separate records.

    Records are duplicates if all their raw values match. The output table is append-only, so it
    can itself be used as a streaming source.
    """
    table = Lakehouse(spark, out_dir).side_table(
        SILVER,
        "first_course_records",
        "The first arrival of every distinct course record.",
        partition_by="yyyymm",
        hidden=["yyyymm", "fingerprint"],
    )
    subscription = Subscription(
        COURSES, lambda raw: raw.filter(f"{COURSES.key} IS NOT NULL")
    )
    handler = partial(append_unseen, COURSES, table)
    return consume(Dataset(spark, data_dir), [subscription], table, handler).read()


def append_unseen(feed: Feed, table: Table, raw: DataFrame, batch_id: int) -> None:
    """Append the batch's distinct records that are not already in the table.

    The table serves as the deduplication state, so no watermark expires it. Duplicates share a
    month, so a batch is compared only with the SHA-256 fingerprints in its own month partitions.
    """
    if table.has_batch(batch_id):
        return
    month = month_label(feed.date)
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*feed.columns)), 256))
    records_df = distinct_records(feed, raw).drop("copies")
    records_df = records_df.withColumns({"yyyymm": month, "fingerprint": fingerprint})
    if table.exists():
        existing_df = table.read_partitions(distinct_periods(raw, month))
        records_df = records_df.join(existing_df, "fingerprint", "anti").select(
            *records_df.columns
        )
    append_batch(table, records_df, batch_id)
