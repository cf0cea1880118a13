"""Ingestion reports on archived deliveries: schemas, inferred types and malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.csv import read_inferred
from civiclake.jobs import job
from civiclake.operators.frames import quoted, create_small_df, union_all
from civiclake.plans.bronze import load_archive
from civiclake.plans.lakehouse import BRONZE, MONITORING, Lakehouse
from civiclake.plans.trial_loads import TrialLoad, report_per_source
from civiclake.sources.feeds import (
    DELIVERY_NO,
    FEEDS,
    RESCUED,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)


@job
def ingest_schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's schema versions, with the delivery and columns that introduced them.

    Only new column names create a version; omitted, reordered or differently cased ones do not.
    """
    return report_per_source(
        spark, data_dir, lambda trial: trial.run_all().registry.history()
    )


@job
def ingest_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest without declared types, and report each column's inferred type and type mismatches.

    A column's type is fixed by the first delivery with values for it. Later values that do not
    parse as that type count as mismatches. Only phone numbers are declared, as strings, to preserve
    leading zeros.
    """
    return report_per_source(spark, data_dir, _type_report, {"contact_phone": "string"})


def _type_report(trial: TrialLoad) -> DataFrame:
    columns = trial.run_all().registry.load().columns
    df = trial.table.read()
    non_null_names = [
        F.when(F.isnotnull(quoted(c.stored_name)), c.name) for c in columns if c.type
    ]
    valid_df = df.select(
        F.explode(F.array(*non_null_names).cast("array<string>")), DELIVERY_NO
    )
    invalid_df = df.select(
        F.explode(_unreadable_columns()), DELIVERY_NO, F.lit(1).alias("misfit")
    )
    counts = (
        valid_df.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy(F.col("col").alias("column_name"))
        .agg(
            F.min(DELIVERY_NO).alias("typed_in_delivery"),
            F.count("*").alias("values"),
            F.count("misfit").alias("misfits"),
        )
    )
    column_types = create_small_df(
        df.sparkSession,
        [(c.name, c.type) for c in columns],
        "column_name string, type string",
    )
    return column_types.join(counts, "column_name", "left").selectExpr(
        "column_name",
        "IF(values > 0, type, NULL) AS inferred_type",
        "typed_in_delivery",
        "coalesce(values, 0) AS value_count",
        "coalesce(misfits, 0) AS misfit_count",
    )


def _unreadable_columns() -> Column:
    return F.json_object_keys(f"{RESCUED}.bad_values")


@job
def ingest_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load survey files with added, omitted and reordered columns, and read them as one table.

    `wait_minutes` and `form_version` are undeclared; schema evolution adds them from the files.
    They are stored as strings, so that a version such as '2.10' is not parsed as a number.
    """
    lake = load_archive(
        Lakehouse(spark, out_dir), data_dir, [SURVEYS], infer_types=False
    )
    df = lake.table(BRONZE, SURVEYS).read()

    def get_column_or_null(name: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast("string")

    return df.select(
        "survey_id",
        "beneficiary_type",
        "service_category",
        read_inferred(get_column_or_null("wait_minutes"), "bigint").alias(
            "wait_minutes"
        ),
        get_column_or_null("form_version").alias("form_version"),
        SOURCE_FILE,
    )


def find_malformed_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return raw records with the wrong field count or an unparseable expected column."""
    bad_columns = F.array_intersect(_unreadable_columns(), F.lit(list(feed.columns)))
    return (
        raw_df.filter(f"{RESCUED}.reason IS NOT NULL")
        .select(
            F.lit(feed.name).alias("source_name"),
            F.col(SOURCE_FILE).alias("file_name"),
            f"{RESCUED}.reason",
            F.array_join(F.sort_array(bad_columns), ",").alias("bad_columns"),
            f"{RESCUED}.raw_line",
        )
        .filter("reason <> 'bad_value' OR bad_columns <> ''")
    )


@job
def ingest_rescued_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the raw text of every delivered record that did not match its header or its types."""
    lake = load_archive(Lakehouse(spark), data_dir)
    malformed_df = union_all(
        find_malformed_records(feed, lake.table(BRONZE, feed).read()) for feed in FEEDS
    )
    table = Lakehouse(spark, out_dir).side_table(
        MONITORING,
        "rescued_records",
        "CSV records that could not be read in full.",
        sparse=True,
    )
    return table.replace(malformed_df).read()
