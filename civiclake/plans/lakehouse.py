"""Manage the lakehouse tables stored at `<root>/<layer>/<table>`."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.expectations import Expectation
from civiclake.operators.frames import union_all
from civiclake.plans.cleaning import LINEAGE_COLUMNS, standard_rules
from civiclake.plans.star import FACT_DIMENSIONS
from civiclake.session import run_concurrently
from civiclake.sources import metastore
from civiclake.sources.feeds import FEEDS, INGEST_TS, MASTER_FEEDS, SOURCE_FILE, Feed
from civiclake.sources.files import Folder, JsonLog
from civiclake.sources.tables import Table, TableSpec
from civiclake.workspace import new_folder

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER, GOLD)
# Not a medallion layer: holds monitoring tables such as rule counts and rejected rows.
MONITORING = "monitoring"
# Partition column of fact tables bucketed by entity, with values such as '2024-03 7'.
MONTH_AND_BUCKET = "_month_and_bucket"


def table_name(layer: str, feed: Feed) -> str:
    """Return the name of a feed's table in the given layer."""
    gold_prefix = "dim_" if feed in MASTER_FEEDS else "fact_"
    return {BRONZE: "", SILVER: "clean_", GOLD: gold_prefix}[layer] + feed.name


def layer_tags(layer: str) -> dict[str, str]:
    return {"layer": layer, "quality": layer}


def upstream_tables(layer: str, feed: Feed) -> list[tuple[str, Feed]]:
    """Return a table's direct upstream dependencies as (layer, feed) pairs."""
    dimensions = [(GOLD, dim_feed) for dim_feed in FACT_DIMENSIONS.get(feed, ())]
    return {BRONZE: [], SILVER: [(BRONZE, feed)], GOLD: [(SILVER, feed), *dimensions]}[
        layer
    ]


def table_spec(layer: str, feed: Feed, bucketed: bool = False) -> TableSpec:
    """Return the metadata and layout of a feed's table in the given layer."""
    tags = layer_tags(layer)
    is_master = feed in MASTER_FEEDS
    upstream = [table_name(*table) for table in upstream_tables(layer, feed)]
    if layer == BRONZE:
        return TableSpec(
            f"Raw {feed.subject}, as delivered in CSV files. Append-only.", tags
        )
    if layer == SILVER:
        return TableSpec(
            f"Cleaned {feed.subject} that have an id; repeats and older versions included.",
            tags,
            upstream,
            hidden=[SOURCE_FILE] if is_master else LINEAGE_COLUMNS,
        )
    if is_master:
        return TableSpec(
            f"Dimension of {feed.subject}: the latest version.", tags, upstream
        )
    return TableSpec(
        f"Fact table of {feed.subject}, with the current attributes of their dimensions.",
        tags,
        upstream,
        partition_by=MONTH_AND_BUCKET if bucketed else "yyyymm",
        hidden=[*LINEAGE_COLUMNS, MONTH_AND_BUCKET] if bucketed else LINEAGE_COLUMNS,
    )


class Lakehouse:
    """The tables under `root`, which defaults to a new folder in the cluster's shared storage.

    Quality rules, fact table layout and catalog names are persisted with the tables, so all jobs
    use the same settings. A table built with different settings is considered outdated.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_folder(spark, "lakehouse")).rstrip("/")
        self.schema_folder = f"{self.root}/schemas"
        self._tables: dict[str, Table] = {}

    @cached_property
    def _settings_log(self) -> JsonLog:
        return JsonLog(Folder(self.spark, f"{self.root}/settings"))

    def _settings(self) -> dict:
        latest_version = self._settings_log.last_number()
        return self._settings_log.get(latest_version) if latest_version else {}

    def _configure(self, name: str, value) -> None:
        settings = self._settings()
        if settings.get(name) != value:
            self._settings_log.put(
                self._settings_log.last_number() + 1, {**settings, name: value}
            )

    def set_rules(self, rules: Mapping[Feed, Sequence[Expectation]]) -> "Lakehouse":
        """Set custom rules on top of the standard ones. They may reference any silver column."""
        for feed, custom in rules.items():
            rule_names = [rule.name for rule in (*standard_rules(feed), *custom)]
            if len(set(rule_names)) < len(rule_names):
                raise ValueError(
                    f"Two rules of {feed.name} have the same name: {rule_names}"
                )
        self._configure(
            "rules", {f.name: list(map(asdict, custom)) for f, custom in rules.items()}
        )
        return self

    def rules_of(self, feed: Feed) -> list[Expectation]:
        custom_rules = self._settings().get("rules", {}).get(feed.name, ())
        return [*standard_rules(feed), *(Expectation(**rule) for rule in custom_rules)]

    def set_fact_buckets(self, num_buckets: int) -> "Lakehouse":
        """Bucket monthly fact partitions by entity, so that an entity update rewrites less data."""
        if num_buckets < 1:
            raise ValueError("There must be at least one bucket")
        self._configure("fact_buckets", num_buckets if num_buckets > 1 else None)
        self._tables.clear()
        return self

    def table(self, layer: str, feed: Feed) -> Table:
        """Return the model table for the given layer and feed."""
        path = f"{self.root}/{layer}/{table_name(layer, feed)}"
        if path not in self._tables:
            spec = table_spec(layer, feed, "buckets" in self._settings_of(layer, feed))
            self._tables[path] = Table(
                self.spark, path, spec, partial(self._announce, layer)
            )
        return self._tables[path]

    def read(self, layer: str, feed: Feed, version: int | None = None) -> DataFrame:
        """Read a model table, including lineage columns. Defaults to the latest version."""
        return self.table(layer, feed).read(version, hidden=True).drop(MONTH_AND_BUCKET)

    def laid_out(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Add the `MONTH_AND_BUCKET` partition column if the feed's gold table is bucketed."""
        num_buckets = self._settings_of(GOLD, feed).get("buckets")
        if not num_buckets:
            return df
        bucket = F.pmod(F.xxhash64("entity_id"), F.lit(num_buckets))
        return df.withColumn(MONTH_AND_BUCKET, F.concat("yyyymm", F.lit(" "), bucket))

    def facts_of_years(self, feed: Feed, start_year: int, end_year: int) -> DataFrame:
        """Read the facts in an inclusive year range, without listing other partitions' files."""
        table = self.table(GOLD, feed)
        if not table.exists():
            raise FileNotFoundError(f"No table is published at {table.path}")
        partitions = filter(None, table.version().folders_by_partition())
        selected = [
            p for p in partitions if start_year <= int(p.rpartition("-")[0]) <= end_year
        ]
        return table.read_partitions(selected).drop(MONTH_AND_BUCKET)

    def dimension(self, feed: Feed) -> DataFrame:
        """Read the latest published version of a master feed's dimension table."""
        return self.table(GOLD, feed).read()

    def side_table(self, layer: str, name: str, comment: str, **spec_kwargs) -> Table:
        """Return an auxiliary table, such as a report. `spec_kwargs` are passed to `TableSpec`."""
        spec = TableSpec(comment, layer_tags(layer), **spec_kwargs)
        path = f"{self.root}/{layer}/{name}"
        return Table(self.spark, path, spec, partial(self._announce, layer))

    def published_tables(self, layers: Sequence[str] = LAYERS) -> list[Table]:
        """List the published tables in the given layers, each with its stored spec."""
        root = Folder(self.spark, self.root)
        paths = [
            f"{layer}/{name}" for layer in layers for name in root.names(f"{layer}/*")
        ]
        tables = [Table(self.spark, f"{self.root}/{path}") for path in paths]
        return [table for table in tables if table.exists()]

    def built_from(self, layer: str, feed: Feed) -> dict | None:
        """Return the upstream versions and settings recorded by the table's last refresh."""
        return self.table(layer, feed).version().progress.get("built_from")

    def ingredients(self, layer: str, feed: Feed) -> dict:
        """Return the latest version of each upstream table by name, plus any table `settings`."""
        upstream = [self.table(*table) for table in upstream_tables(layer, feed)]
        versions = {table.name: table.log.last_number() for table in upstream}
        settings = self._settings_of(layer, feed)
        return {**versions, "settings": settings} if settings else versions

    def _settings_of(self, layer: str, feed: Feed) -> dict:
        if layer == SILVER and (
            rules := self._settings().get("rules", {}).get(feed.name)
        ):
            return {"rules": rules}
        if (
            layer == GOLD
            and feed.date
            and (num_buckets := self._settings().get("fact_buckets"))
        ):
            return {"buckets": num_buckets}
        return {}

    def outdated(
        self, layer: str, feeds: Iterable[Feed], force: bool = False
    ) -> dict[Feed, dict]:
        """Map each feed with an outdated table to its latest upstream versions and settings.

        With `force`, all given feeds are included.
        """
        latest = {feed: self.ingredients(layer, feed) for feed in feeds}
        return {
            f: latest[f]
            for f in latest
            if force or latest[f] != self.built_from(layer, f)
        }

    def is_current(self, layer: str, feed: Feed) -> bool:
        """Return whether a table and all of its upstream tables are up to date."""
        if layer == BRONZE:
            return True
        built_from = self.built_from(layer, feed)
        is_up_to_date = built_from is not None and built_from == self.ingredients(
            layer, feed
        )
        return is_up_to_date and all(
            self.is_current(*table) for table in upstream_tables(layer, feed)
        )

    def read_input(self, layer: str, feed: Feed, versions: Mapping) -> DataFrame:
        """Read a table at the version returned by `outdated`, including lineage columns."""
        return self.read(layer, feed, versions[table_name(layer, feed)])

    def last_load(self, feed: Feed) -> str | None:
        """Return the ISO timestamp of the latest load into a feed's bronze table."""
        return self.table(BRONZE, feed).version().progress.get("loaded_at")

    def adopt_raw_tables(self, data_dir: str) -> "Lakehouse":
        """Initialise missing bronze tables from `<data_dir>/<feed>.parquet` without moving data."""

        def adopt_table(feed: Feed) -> None:
            path = f"{data_dir}/{feed.name}.parquet"
            last_load = self.spark.read.parquet(path).agg(F.max(INGEST_TS)).first()[0]
            self.table(BRONZE, feed).adopt(
                path, loaded_at=last_load and last_load.isoformat()
            )

        run_concurrently(
            self.spark,
            adopt_table,
            [f for f in FEEDS if not self.table(BRONZE, f).exists()],
        )
        return self

    def register_views(self) -> None:
        """Register the current snapshot of each published model table as a temporary view."""
        for layer in LAYERS:
            for feed in FEEDS:
                table = self.table(layer, feed)
                if table.exists():
                    table.read().createOrReplaceTempView(table_name(layer, feed))

    def register_in_catalog(self, prefix: str = "") -> "Lakehouse":
        """Register existing and future tables in the Spark catalog as `<prefix><layer>.<table>`.

        Any job that later publishes a table version also updates that table's view.
        """
        prefixes = self._settings().get("catalog_prefixes", [])
        self._configure("catalog_prefixes", sorted({*prefixes, prefix}))
        for layer in (*LAYERS, MONITORING):
            for table in self.published_tables([layer]):
                self._announce(layer, table)
        return self

    def _announce(self, layer: str, table: Table) -> None:
        for prefix in self._settings().get("catalog_prefixes", ()):
            location = Folder(self.spark, f"{self.root}/databases/{prefix}{layer}").uri
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                {"name": prefix + layer, "location": location},
            )
            metastore.register(table, prefix + layer)

    @property
    def rule_counts(self) -> Table:
        """The monitoring table of row counts per run and quality rule."""
        return self.side_table(
            MONITORING,
            "rule_counts",
            "Rows checked, failed and dropped, per run and quality rule.",
        )

    def record_rule_counts(self, counts_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
        """Append one run's per-rule counts to `rule_counts` and return the appended rows."""
        table = self.rule_counts
        run_no = table.version().number + 1
        counts_df = union_all(
            df.select(F.lit(table_name(SILVER, feed)).alias("table_name"), "*")
            for feed, df in counts_by_feed.items()
        )
        run_metadata = {"run_no": F.lit(run_no), "recorded_at": F.current_timestamp()}
        return table.append(
            counts_df.withColumns(run_metadata).coalesce(1)
        ).read_appended([run_no])
