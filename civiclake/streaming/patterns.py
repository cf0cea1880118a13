"""Stateful pattern detection on streams: status transitions and contact sessionization.

State is stored in tables and updated with joins and window functions. Unlike a per-key state
function, this pre-aggregates a hot key's rows in parallel and runs no Python on the executors.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.analytics.series import SERIES_KEYS, filter_valid_measurements
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.operators.intervals import filter_streaks
from civiclake.operators.joins import lookup
from civiclake.operators.versions import latest_per_key
from civiclake.plans.cleaning import clean_column
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, SILVER, Lakehouse
from civiclake.sources.feeds import INGEST_TS, MEASUREMENTS, OVERALL_SCORE, SURVEYS
from civiclake.sources.tables import Table
from civiclake.streaming.raw_rows import Subscription, consume
from civiclake.streaming.runner import append_batch
from civiclake.streaming.state import BUCKET, DEFAULT_BUCKETS, AffectedBuckets
from civiclake.workspace import materialize

EPISODE_GAP_DAYS = 14
MIN_EPISODE_SURVEYS = 2

_MEASUREMENT_COLUMNS = ("measurement_date", "actual_value", "target_value")
_BENEFICIARY_ENTITY_KEYS = ("beneficiary_id", "entity_id")
_CONTACT_COLUMNS = (*_BENEFICIARY_ENTITY_KEYS, "survey_date", "survey_id")
_BUCKETED_TABLE_OPTIONS = {"partition_by": BUCKET, "hidden": [BUCKET]}


@job
def stream_kpi_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Append an alert whenever a load shows that a series fell below its target or recovered.

    Only transitions are reported, so a series' alerts alternate between `missed` and `recovered`.
    """
    lake = Lakehouse(spark, out_dir)
    alerts = lake.side_table(
        GOLD, "kpi_alerts", "Series that missed their target or recovered."
    )
    states = lake.side_table(
        SILVER,
        "kpi_states",
        "Each series' decisive reading.",
        **_BUCKETED_TABLE_OPTIONS,
    )
    columns = (MEASUREMENTS.key, *SERIES_KEYS, INGEST_TS, *_MEASUREMENT_COLUMNS)
    subscription = Subscription(MEASUREMENTS, judged_reports, columns)
    handler = partial(raise_alerts, alerts, states, buckets)
    return consume(Dataset(spark, data_dir), [subscription], alerts, handler).read()


def judged_reports(raw: DataFrame) -> DataFrame:
    """Return the raw measurements that have series keys and valid actual and target values."""
    return filter_valid_measurements(raw, "actual_value", "target_value").select(
        *SERIES_KEYS, INGEST_TS, *_MEASUREMENT_COLUMNS
    )


def raise_alerts(
    alerts: Table, states: Table, buckets: int, reports: DataFrame, batch_id: int
) -> None:
    """Append alerts and update each series' stored state from a batch of `judged_reports`.

    A series starts on target and has one reading per load: its most recent measurement. Readings
    dated earlier than a previously loaded one are ignored. Alerts are committed before the state,
    so a retried batch sees the same initial state.
    """
    if states.has_batch(batch_id):
        return
    readings_df = materialize(
        latest_per_key(reports, [*SERIES_KEYS, INGEST_TS], _MEASUREMENT_COLUMNS),
        "readings",
    )
    affected_buckets = AffectedBuckets(states, SERIES_KEYS, readings_df, buckets)
    timeline_df = readings_df.withColumn("is_new", F.lit(True)).unionByName(
        affected_buckets.stored().withColumn("is_new", F.lit(False))
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("is_new", INGEST_TS)
    is_on_target = F.col("actual_value") >= F.col("target_value")
    transitions_df = (
        timeline_df.withColumn(
            "newest_date", F.max("measurement_date").over(series_window)
        )
        .filter("measurement_date = newest_date")
        .withColumn(
            "was_on_target", F.lag(is_on_target, default=True).over(series_window)
        )
        .filter(F.col("is_new") & (is_on_target != F.col("was_on_target")))
        .withColumn("alert", F.when(is_on_target, "recovered").otherwise("missed"))
    )
    append_batch(alerts, transitions_df.select(*readings_df.columns, "alert"), batch_id)
    latest_state_df = latest_per_key(
        timeline_df, SERIES_KEYS, ["measurement_date", "is_new", INGEST_TS]
    )
    affected_buckets.replace(latest_state_df.drop("is_new"), batch_id)


@job
def stream_contact_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain episodes of two or more surveys per beneficiary and entity, at most 14 days apart.

    A repeat contact within this gap suggests an unresolved issue. Surveys can arrive arbitrarily
    late and may extend an episode or merge two episodes.
    """
    lake = Lakehouse(spark, out_dir)
    episodes = lake.side_table(
        GOLD, "contact_episodes", "Runs of repeat contacts.", **_BUCKETED_TABLE_OPTIONS
    )
    history = lake.side_table(
        SILVER, "contacts", "Who answered where, and when.", **_BUCKETED_TABLE_OPTIONS
    )
    subscription = Subscription(
        SURVEYS, named_contacts, (*_CONTACT_COLUMNS, OVERALL_SCORE, INGEST_TS)
    )
    handler = partial(update_episodes, episodes, history, buckets)
    return consume(Dataset(spark, data_dir), [subscription], episodes, handler).read()


def named_contacts(raw: DataFrame) -> DataFrame:
    """Return surveys that have an id, beneficiary, entity and date, with their cleaned score."""
    score = clean_column(SURVEYS, OVERALL_SCORE).alias("score")
    return raw.filter(present(*_CONTACT_COLUMNS)).select(*_CONTACT_COLUMNS, score)


def update_episodes(
    episodes: Table, history: Table, buckets: int, contacts: DataFrame, batch_id: int
) -> None:
    """Recompute episodes for the beneficiary-entity pairs in a batch of `named_contacts`.

    The full contact history is retained because an arbitrarily late contact can merge two episodes.
    Contacts are appended last, so a retried batch sees the same initial history.
    """
    if history.has_batch(batch_id):
        return
    history_buckets = AffectedBuckets(
        history, _BENEFICIARY_ENTITY_KEYS, contacts, buckets
    )
    if not episodes.has_batch(batch_id):
        batch_keys_df = contacts.select(*_BENEFICIARY_ENTITY_KEYS).distinct()
        episode_buckets = AffectedBuckets(
            episodes, _BENEFICIARY_ENTITY_KEYS, contacts, buckets
        )
        affected_contacts_df = lookup(
            history_buckets.stored(), batch_keys_df, _BENEFICIARY_ENTITY_KEYS, "semi"
        ).unionByName(contacts)
        recomputed_df = contact_episodes(
            materialize(affected_contacts_df, "touched-contacts")
        )
        unchanged_df = lookup(
            episode_buckets.stored(like=recomputed_df),
            batch_keys_df,
            _BENEFICIARY_ENTITY_KEYS,
            "anti",
        )
        episode_buckets.replace(unchanged_df.unionByName(recomputed_df), batch_id)
    history_buckets.append(batch_id)


def contact_episodes(contacts: DataFrame) -> DataFrame:
    """Sessionize `named_contacts`, returning one row per episode with enough distinct surveys."""
    return (
        filter_streaks(
            contacts,
            _BENEFICIARY_ENTITY_KEYS,
            "survey_date",
            EPISODE_GAP_DAYS,
            MIN_EPISODE_SURVEYS,
        )
        .groupBy(*_BENEFICIARY_ENTITY_KEYS, F.col("run_start").alias("first_date"))
        .agg(
            F.max("survey_date").alias("last_date"),
            F.count_distinct("survey_id").alias("surveys"),
            F.min("score").alias("lowest_score"),
        )
        .filter(F.col("surveys") >= MIN_EPISODE_SURVEYS)
    )
