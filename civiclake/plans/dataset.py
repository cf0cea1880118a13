"""Read job inputs from a lakehouse, or derive them from a folder of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans import cleaning, star
from civiclake.plans.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from civiclake.sources.feeds import Feed
from civiclake.sources.tables import Table


class Dataset:
    """Reader for `data_dir`, either a lakehouse root or a folder of `<feed>.parquet` tables.

    Silver and gold tables are read from storage when up to date. Otherwise they are derived from
    the upstream layer, so a job always sees the latest load. Each table is pinned to its snapshot
    at first access.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.lake = Lakehouse(spark, data_dir)
        self._raw: dict[Feed, DataFrame] = {}
        self._stored: dict[tuple[str, Feed], DataFrame | None] = {}

    def bronze_table(self, feed: Feed) -> Table | None:
        """Return the feed's published bronze table, or None if it does not exist."""
        table = self.lake.table(BRONZE, feed)
        return table if table.exists() else None

    def raw(self, feed: Feed) -> DataFrame:
        if feed not in self._raw:
            table = self.bronze_table(feed)
            parquet_path = f"{self.data_dir}/{feed.name}.parquet"
            self._raw[feed] = (
                table.read() if table else self.spark.read.parquet(parquet_path)
            )
        return self._raw[feed]

    def identified(self, feed: Feed) -> DataFrame:
        """Return the raw rows with a non-null key, leaving their values unchanged."""
        return self.raw(feed).filter(f"{feed.key} IS NOT NULL")

    def clean(self, feed: Feed) -> DataFrame:
        """Return the feed's silver rows, including lineage columns."""
        stored_df = self._if_current(SILVER, feed)
        return stored_df or cleaning.clean(
            feed, self.raw(feed), self.lake.rules_of(feed)
        )

    def clean_of_year(self, feed: Feed, year: int) -> DataFrame:
        """Return one year's cleaned events, pruning partitions if the fact table is up to date."""
        if self.lake.is_current(GOLD, feed):
            return self.lake.facts_of_years(feed, year, year).select(
                *self.clean(feed).columns
            )
        in_year = F.col(feed.date).between(date(year, 1, 1), date(year, 12, 31))
        return self.clean(feed).filter(in_year)

    def dimension(self, feed: Feed) -> DataFrame:
        return self._if_current(GOLD, feed) or star.dimension(feed, self.clean(feed))

    def fact(self, feed: Feed) -> DataFrame:
        """Return the feed's fact rows, including lineage columns."""
        return self._if_current(GOLD, feed) or star.fact(
            feed, self.clean(feed), self.dimension
        )

    def _if_current(self, layer: str, feed: Feed) -> DataFrame | None:
        if (layer, feed) not in self._stored:
            is_current = self.lake.is_current(layer, feed)
            self._stored[layer, feed] = (
                self.lake.read(layer, feed) if is_current else None
            )
        return self._stored[layer, feed]
