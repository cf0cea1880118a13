"""A lakehouse catalog built from stored table metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civiclake.jobs import job
from civiclake.plans.lakehouse import LAYERS, Lakehouse
from civiclake.plans.refresh import refresh
from civiclake.plans.totals import row_counts

_CATALOG_SCHEMA = (
    "layer string, table_name string, quality string, comment string, column_count int,"
    " upstream string"
)


def catalog(lake: Lakehouse, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Return one row per published table with its tags, comment, size and direct dependencies."""
    dfs_by_entry = {}
    for table in lake.published_tables(layers):
        df, spec = table.read(), table.spec
        tags = spec.tags
        upstream = ",".join(sorted(spec.upstream))
        entry = (tags.get("layer"), table.name, tags.get("quality"), spec.comment)
        dfs_by_entry[(*entry, len(df.columns), upstream)] = df
    if not dfs_by_entry:
        raise FileNotFoundError(f"No table is published under {lake.root}")
    return row_counts(dfs_by_entry, _CATALOG_SCHEMA).selectExpr(
        "* EXCEPT (upstream)", "upstream"
    )


@job
def table_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the stored tables with their tags, comments, sizes and upstream tables.

    If `data_dir` contains only plain raw tables, silver and gold are built from them first.
    """
    lake = Lakehouse(spark, data_dir)
    if not lake.published_tables():
        lake = refresh(Lakehouse(spark, out_dir).adopt_raw_tables(data_dir))
    return catalog(lake)
