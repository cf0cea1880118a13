"""Annual report by region and entity category, built only from the stored fact tables."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.frames import union_all
from civiclake.plans.lakehouse import GOLD, SILVER, Lakehouse
from civiclake.plans.refresh import refresh
from civiclake.sources.feeds import COURSES, MEASUREMENTS, OVERALL_SCORE, SURVEYS
from civiclake.sources.tables import Table

_MEASURES = {
    "on_target": (MEASUREMENTS, "on_target_flag"),
    "satisfaction": (SURVEYS, OVERALL_SCORE),
    "completion": (COURSES, "completion_rate"),
}
_GROUP_COLUMNS = ("year", "region", "entity_category")


def write_annual_report(lake: Lakehouse, first_year: int, last_year: int) -> Table:
    """Write row-level and entity-level means per year, region, entity category and measure.

    `entity_mean` weights entities equally, so one large entity does not dominate its region.
    Only files for the requested years are read. Raises an error if a fact table is missing.
    """
    measure_values = union_all(
        lake.facts_of_years(feed, first_year, last_year).selectExpr(
            *_GROUP_COLUMNS,
            f"'{measure}' AS measure",
            "entity_id",
            f"double({column}) AS value",
        )
        for measure, (feed, column) in _MEASURES.items()
    )
    per_entity_mean = F.when(F.isnotnull("entity_id"), F.col("total") / F.col("rows"))
    report = (
        measure_values.filter("value IS NOT NULL")
        .groupBy(*_GROUP_COLUMNS, "measure", "entity_id")
        .agg(F.count("*").alias("rows"), F.sum("value").alias("total"))
        .groupBy(*_GROUP_COLUMNS, "measure")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("total") / F.sum("rows")).alias("mean_value"),
            F.count("entity_id").alias("entities"),
            F.avg(per_entity_mean).alias("entity_mean"),
        )
    )
    comment = "Yearly results by region and kind of body."
    return lake.side_table(GOLD, "annual_report", comment).replace(report)


@job
def annual_report_from_stored_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = MINYEAR,
    last_year: int = MAXYEAR,
) -> DataFrame:
    """Run silver, gold and the annual report as three steps that share only the stored tables.

    The equivalent CLI commands are `refresh --layer silver`, `refresh --layer gold` and `annual`.
    """
    root = Lakehouse(spark, out_dir).adopt_raw_tables(data_dir).root
    refresh(Lakehouse(spark, root), layers=[SILVER])
    refresh(Lakehouse(spark, root), layers=[GOLD])
    return write_annual_report(Lakehouse(spark, root), first_year, last_year).read()
