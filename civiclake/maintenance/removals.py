"""Deletion of bad deliveries and personal data past its retention period from all three layers.

Both rewrite raw tables, so streams that read those tables must then restart from scratch.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import month_label
from civiclake.jobs import job
from civiclake.operators.frames import union_all
from civiclake.operators.joins import lookup
from civiclake.plans.bronze import load_archive
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import BRONZE, GOLD, LAYERS, Lakehouse, table_name
from civiclake.plans.refresh import refresh, refresh_gold, refresh_silver
from civiclake.plans.star import FACT_DIMENSIONS
from civiclake.plans.totals import row_counts
from civiclake.session import run_concurrently
from civiclake.sources.feeds import (
    DELIVERY_NO,
    ENTITIES,
    FEEDS,
    INGEST_TS,
    RESCUED,
    SURVEYS,
    Feed,
)
from civiclake.sources.tables import StagedWrite, Table, is_external_folder
from civiclake.workspace import materialize

PERSONAL_COLUMNS = ("beneficiary_id", "additional_comments")
_TABLE_SCHEMA = "layer string, table_name string"


def _rewrite_affected_folders(
    table: Table,
    filter_affected: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    **progress,
) -> None:
    """Apply `transform` to any raw table folders containing rows selected by `filter_affected`."""
    version = table.version()
    if not version.folders:
        return
    folder = F.regexp_extract(
        "_metadata.file_path", r".*/(data/_write=[^/]*)/[^/]*\z", 1
    )
    affected_df = filter_affected(table.read().select("*", folder.alias("_folder")))
    matched = {row[0] for row in affected_df.select("_folder").distinct().collect()}
    stale_folders = [
        name
        for name in version.folders
        if ("" if is_external_folder(name) else name) in matched
    ]
    if stale_folders:
        staged = table.write(
            transform(table.read_folders(version.schema, stale_folders))
        )
        unchanged = [name for name in version.folders if name not in stale_folders]
        table.replace(
            StagedWrite(version.schema, [*unchanged, *staged.folders]),
            **version.progress | progress,
        )


def withdraw(lake: Lakehouse, delivery_no: int) -> Lakehouse:
    """Delete a delivery's rows from the raw tables, then refresh silver and gold.

    Its files stay marked as loaded, so they are not ingested again. Each raw table records its
    removed deliveries in `withdrawn`. Withdrawing a delivery that is not present is a no-op.
    """
    in_delivery = F.col(DELIVERY_NO).eqNullSafe(delivery_no)

    def delete_delivery_rows(feed: Feed) -> None:
        raw_table = lake.table(BRONZE, feed)
        version = raw_table.version()
        if DELIVERY_NO in version.schema.names:
            _rewrite_affected_folders(
                raw_table,
                lambda df: df.filter(in_delivery),
                lambda df: df.filter(~in_delivery),
                withdrawn=[*version.progress.get("withdrawn", ()), delivery_no],
            )

    run_concurrently(lake.spark, delete_delivery_rows, FEEDS)
    return refresh(lake)


@job
def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery_no: int = 2,
) -> DataFrame:
    """Load all archived deliveries, withdraw one, and report the impact on every table.

    `reverted_rows` counts the remaining dimension and fact rows that revert to earlier attributes.
    """
    lake = refresh(
        load_archive(Lakehouse(spark, out_dir).adopt_raw_tables(data_dir), data_dir)
    )
    tables = {
        (layer, table_name(layer, f)): lake.table(layer, f)
        for layer in LAYERS
        for f in FEEDS
    }
    before = {label: table.read() for label, table in tables.items()}
    withdraw(lake, delivery_no)
    after = {label: table.read() for label, table in tables.items()}

    def find_reverted_rows(feed: Feed) -> DataFrame:
        """Compare only dimension keys and attributes, since a row's own values cannot change."""
        masters = FACT_DIMENSIONS.get(feed, [feed])
        label = (GOLD, table_name(GOLD, feed))
        columns = [
            name for master in masters for name in lake.dimension(master).columns
        ]
        compare_cols = [*[master.key for master in masters], _row_hash(columns)]
        return (
            after[label]
            .select(compare_cols)
            .exceptAll(before[label].select(compare_cols))
        )

    metric_dfs = {
        "rows_before": before,
        "rows_after": after,
        "reverted_rows": {
            (GOLD, table_name(GOLD, feed)): find_reverted_rows(feed) for feed in FEEDS
        },
    }
    counts_df = row_counts(
        {
            (*label, name): df
            for name in metric_dfs
            for label, df in metric_dfs[name].items()
        },
        f"{_TABLE_SCHEMA}, figure string",
    )
    return (
        counts_df.groupBy("layer", "table_name")
        .pivot("figure", [*metric_dfs])
        .sum()
        .fillna(0)
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash `columns` to reduce shuffle size. Includes null flags because xxhash64 skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias("digest")


def erase_respondents(lake: Lakehouse, cutoff: str) -> list[str]:
    """Erase the ids and comments of respondents whose last survey was before the `cutoff` date.

    Undated surveys use their ingest date, and anonymous surveys are evaluated individually. The
    rescued raw line of a malformed record is erased too. Silver and gold are rebuilt from the
    redacted raw table, so a later refresh cannot restore the values.

    Superseded files are deleted only if this `lake` instance wrote them. The folders of all other
    superseded files are returned, and erasure is not complete until those are cleared.
    """
    table = lake.table(BRONZE, SURVEYS)
    join_keys = ["beneficiary_id"]
    is_recent = F.coalesce(SURVEYS.date, F.to_date(INGEST_TS)) >= date.fromisoformat(
        cutoff
    )
    active_df = table.read().filter(is_recent).select(join_keys).dropna().distinct()
    active_df = materialize(
        active_df.withColumn("_active", F.lit(True)), "active-respondents"
    )
    pii_cols = [
        name
        for name in (*PERSONAL_COLUMNS, RESCUED)
        if name in table.version().schema.names
    ]
    has_pii = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in pii_cols))
    is_candidate = (~is_recent & has_pii).eqNullSafe(True)
    redactions = {name: F.when(F.col("_active"), F.col(name)) for name in pii_cols}

    def find_candidates(df: DataFrame) -> DataFrame:
        """Join only old rows with personal data to the active respondents, to limit the shuffle."""
        return lookup(df.filter(is_candidate), active_df, join_keys)

    def erase_pii(df: DataFrame) -> DataFrame:
        redacted_df = find_candidates(df).withColumns(redactions).drop("_active")
        return df.filter(~is_candidate).unionByName(redacted_df)

    _rewrite_affected_folders(
        table, lambda df: find_candidates(df).filter(F.isnull("_active")), erase_pii
    )
    _refresh_surveys(lake)
    survey_tables = [lake.table(layer, SURVEYS) for layer in LAYERS]
    for survey_table in survey_tables:
        survey_table.delete_own_unused()
    return [
        folder
        for survey_table in survey_tables
        for folder in survey_table.unused_folders()
    ]


def _refresh_surveys(lake: Lakehouse) -> None:
    refresh_silver(lake, [ENTITIES, SURVEYS])
    refresh_gold(lake, [ENTITIES])
    refresh_gold(lake, [SURVEYS])


@job
def erase_lapsed_respondents(
    spark: SparkSession, data_dir: str, *, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Load the surveys into a new lakehouse, then erase lapsed respondents from all three layers.

    Returns counts per table and month: total rows, rows that still have an id or a comment, and
    rows that had one erased. Scores are preserved, and the input is not modified.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse(spark)
    for feed in (ENTITIES, SURVEYS):
        lake.table(BRONZE, feed).append(data.raw(feed))
    _refresh_surveys(lake)

    def count_pii_rows() -> DataFrame:
        flags_df = union_all(
            lake.read(layer, SURVEYS).select(
                F.lit(table_name(layer, SURVEYS)).alias("table_name"),
                month_label(SURVEYS.date).alias("yyyymm"),
                F.isnotnull("beneficiary_id").alias("identified"),
                F.isnotnull("additional_comments").alias("commented"),
            )
            for layer in LAYERS
        )
        return flags_df.groupBy("table_name", "yyyymm").agg(
            F.count("*").alias("row_count"),
            F.count_if("identified").alias("identified_rows"),
            F.count_if("commented").alias("commented_rows"),
            F.expr("count_if(identified OR commented) AS personal"),
        )

    before_df = materialize(
        count_pii_rows().selectExpr("table_name", "yyyymm", "personal AS was"), "counts"
    )
    erase_respondents(lake, cutoff)
    joined_df = lookup(count_pii_rows(), before_df, ["table_name", "yyyymm"])
    return joined_df.selectExpr(
        "* EXCEPT (personal, was)", "was - personal AS erased_rows"
    )
