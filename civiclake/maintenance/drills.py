"""Recovery drills: stop a real run at its most delicate moment, restart it, and count the rows.

Run these on a new cluster or file system before trusting it with the lakehouse.
"""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.jobs import job
from civiclake.operators.frames import create_small_df, union_all
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, SILVER, Lakehouse, table_name
from civiclake.plans.refresh import refresh
from civiclake.plans.silver import write_silver
from civiclake.plans.totals import row_counts
from civiclake.plans.trial_loads import TrialLoad, report_per_source
from civiclake.sources.feeds import COURSES, DELIVERY_NO, FEEDS, INGEST_TS
from civiclake.streaming.ingest import ingested_files


class PlannedStop(Exception):
    """Interrupts a run on purpose."""


@job
def refresh_resume_after_stop(
    spark: SparkSession, data_dir: str, *, first_loads_before: str = "2025-01-01"
) -> DataFrame:
    """Publish the older loads, stop a refresh of all loads amid the facts, and restart it.

    Returns the rows that a reader finds in each silver and gold table after each of the three.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse(spark).adopt_raw_tables(data_dir)

    def visible(phase: str) -> dict[tuple[str, str], DataFrame]:
        return {
            (phase, t.name): t.read() for t in lake.published_tables([SILVER, GOLD])
        }

    is_early = F.col(INGEST_TS) < timestamp_literal(first_loads_before)
    early_rows = {feed: data.raw(feed).filter(is_early) for feed in FEEDS}
    for feed, draft in write_silver(lake, early_rows).items():
        lake.table(SILVER, feed).replace(draft)
    refresh(lake, layers=[GOLD])
    seen = visible("first")

    with suppress(PlannedStop):
        refresh(lake, listener=_stop_amid_facts)
    seen |= visible("stopped")

    refresh(Lakehouse(spark, lake.root))
    return row_counts(seen | visible("resumed"), "phase string, table_name string")


def _stop_amid_facts(name: str, step: str) -> None:
    """Lets the course facts be written, but not published, and the other facts not begin."""
    if name.startswith("fact_") and (name, step) != (
        table_name(GOLD, COURSES),
        "started",
    ):
        raise PlannedStop(name)


@job
def ingest_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop each source's last load between its rows and its checkpoint, restart it and rerun it.

    Returns per delivery the files that the stream took and the rows found in the stored table.
    """
    return report_per_source(spark, data_dir, _load_with_restart)


def _load_with_restart(trial: TrialLoad) -> DataFrame:
    table, spark = trial.table, trial.table.spark
    batches = []
    sizes = [
        create_small_df(
            spark, [], "delivery_no int, new_rows bigint, total_rows bigint"
        )
    ]
    for delivery_no in trial.deliver():
        first_batch = table.last_batch() + 1
        if delivery_no == trial.last_delivery:
            _run_with_injected_failure(trial, delivery_no)
            trial.run(delivery_no)
        trial.run(delivery_no)
        batches += [
            (batch, delivery_no) for batch in range(first_batch, table.last_batch() + 1)
        ]
        sizes.append(
            table.read().select(
                F.lit(delivery_no).alias("delivery_no"),
                F.count_if(F.col(DELIVERY_NO) == delivery_no).alias("new_rows"),
                F.count("*").alias("total_rows"),
            )
        )
    files = (
        ingested_files(table)
        .join(
            create_small_df(spark, batches, "batch_id bigint, delivery_no int"),
            "batch_id",
        )
        .groupBy("delivery_no")
        .count()
    )
    return (
        union_all(sizes)
        .join(files, "delivery_no", "left")
        .selectExpr(
            "delivery_no", "coalesce(count, 0) AS new_files", "new_rows", "total_rows"
        )
    )


def _run_with_injected_failure(trial: TrialLoad, delivery_no: int) -> None:
    def stop() -> None:
        raise PlannedStop(trial.table.name)

    try:
        trial.run(delivery_no, after_batch=stop)
    except StreamingQueryException as error:
        # The exception crosses the JVM, which keeps only its text.
        if PlannedStop.__name__ not in str(error):
            raise
