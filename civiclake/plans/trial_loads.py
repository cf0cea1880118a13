"""Replay each archived source into empty tables to inspect ingestion behaviour."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.frames import union_all
from civiclake.plans.lakehouse import BRONZE, Lakehouse
from civiclake.session import run_concurrently
from civiclake.sources.feeds import FEEDS
from civiclake.sources.landing import LandingReplay, read_archive, safe_name
from civiclake.sources.registry import SchemaRegistry
from civiclake.streaming.ingest import CsvSource, ingest
from civiclake.workspace import new_folder

_FEED_TYPES = {feed.name: feed.columns for feed in FEEDS}


class TrialLoad:
    """Load one archived source, starting from an empty raw `table` and schema `registry`."""

    def __init__(
        self,
        lake: Lakehouse,
        replay: LandingReplay,
        name: str,
        declared: Mapping[str, str],
    ):
        schema_location = f"{lake.schema_folder}/{safe_name(name)}"
        self._replay, self._name = replay, name
        self._source = CsvSource(replay.source_folder(name), schema_location, declared)
        self.registry = SchemaRegistry(lake.spark, schema_location)
        self.table = lake.side_table(BRONZE, safe_name(name), f"Raw rows of {name}.")
        self.last_delivery = max(replay.deliveries[name], default=None)
        if self.last_delivery is None:
            ingest(self._source, self.table)

    def deliver(self) -> Iterator[int]:
        """Put the next delivery into the landing folder and yield its number."""
        return self._replay.deliver(self._name)

    def run(
        self, delivery_no: int, after_batch: Callable[[], None] | None = None
    ) -> None:
        """Ingest new files from the landing folder."""
        ingest(self._source, self.table, delivery_no, after_batch)

    def run_all(self) -> "TrialLoad":
        for delivery_no in self._replay.deliver_in_turn(self._name):
            self.run(delivery_no)
        return self


def report_per_source(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[TrialLoad], DataFrame],
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run `report` for all sources concurrently and union the results, adding `source_name`.

    Column types come from `declared`, falling back to the schema of the feed with the same name.
    """
    lake = Lakehouse(spark)
    replay = LandingReplay(
        read_archive(spark, data_dir), new_folder(spark, "replay"), _FEED_TYPES
    )

    def build_source_report(name: str) -> DataFrame:
        report_df = report(
            TrialLoad(lake, replay, name, declared or _FEED_TYPES.get(name, {}))
        )
        return report_df.select(F.lit(name).alias("source_name"), "*")

    return union_all(run_concurrently(spark, build_source_report, replay.deliveries))
