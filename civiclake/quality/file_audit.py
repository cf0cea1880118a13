"""Ingestion audit log of every delivered file, derived from the archived lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions import csv
from civiclake.jobs import job
from civiclake.operators.joins import lookup
from civiclake.operators.ranking import number_rows
from civiclake.plans.lakehouse import MONITORING, Lakehouse
from civiclake.sources.landing import FILE_KEY, first_line, read_archive
from civiclake.workspace import materialize

STALE_AFTER_DAYS = 7
_LINES_PER_BUCKET = 100_000


@job
def ingest_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store an audit log of all delivered files, flagging rewritten, duplicate and stale ones.

    Use it to tell a sender what happened to a file. The `status` is either `ingested` or the
    reason the file produced no rows: `rewritten`, `empty`, `bad_header` or `header_only`.
    """
    table = Lakehouse(spark, out_dir).side_table(
        MONITORING, "file_log", "Every delivered file, and what ingestion does with it."
    )
    return table.replace(audit_files(read_archive(spark, data_dir))).read()


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's status, record counts, the file it duplicates and whether it is stale.

    A file is `rewritten`, and skipped, if an earlier delivery used its name. Duplicates under a new
    name are loaded. So are stale files, which are over a week older than an earlier delivery.
    """
    files = materialize(_with_status(_summarize_files(lines)), "files")
    originals = (
        files.filter("status = 'ingested'")
        .groupBy("source_name", "content", "status")
        .agg(F.min(F.struct("delivery_no", "file_name"))["file_name"].alias("original"))
    )
    prior_deliveries_window = (
        Window.partitionBy("source_name")
        .orderBy("delivery_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_modified = (
        files.groupBy("source_name", "delivery_no")
        .agg(F.max("modified_ts").alias("newest"))
        .withColumn("newest", F.max("newest").over(prior_deliveries_window))
    )
    files = lookup(files, originals, ["source_name", "content", "status"])
    return lookup(files, prior_max_modified, ["source_name", "delivery_no"]).selectExpr(
        *FILE_KEY,
        "status",
        "record_count",
        "IF(status = 'ingested', record_count, 0) AS loaded_rows",
        "nullif(original, file_name) AS copy_of",
        f"(modified_ts < newest - INTERVAL {STALE_AFTER_DAYS} DAYS) IS TRUE AS stale",
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's record count, `content` hash and a flag for duplicate header names."""
    text = F.col("line_text")
    header = F.col("header.line_text")
    files = lines.groupBy(*FILE_KEY).agg(
        F.max("modified_ts").alias("modified_ts"),
        first_line().alias("header"),
        F.count_if(csv.is_record(text)).alias("filled_lines"),
    )
    header_line_count = F.zeroifnull(csv.is_record(header).cast("int"))
    return lookup(files, _content_hashes(lines), FILE_KEY).select(
        *FILE_KEY,
        "modified_ts",
        csv.has_duplicate_names(csv.parse_header(header)).alias("bad_header"),
        (F.col("filled_lines") - header_line_count).alias("record_count"),
        "content",
    )


def _content_hashes(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 128-bit hash of each file's lines.

    Only the line hashes are shuffled. Each is rehashed with its position, so that they can be
    aggregated in any order.
    """
    hash_columns = {
        f"half_{seed}": F.xxhash64(F.lit(seed), "line_text") for seed in range(2)
    }
    numbered_df = number_rows(
        lines.filter("line_text IS NOT NULL")
        .withColumns(hash_columns)
        .drop("line_text"),
        FILE_KEY,
        order=["line_no"],
        bucket=F.floor(F.col("line_no") / _LINES_PER_BUCKET),
    )
    content_hash = F.array(
        *[F.bit_xor(F.xxhash64("position", name)) for name in hash_columns]
    )
    return numbered_df.groupBy(*FILE_KEY).agg(content_hash.alias("content"))


def _with_status(files: DataFrame) -> DataFrame:
    first_delivery = F.min("delivery_no").over(
        Window.partitionBy("source_name", "file_name")
    )
    return files.withColumn(
        "status",
        F.when(F.col("delivery_no") > first_delivery, "rewritten")
        .when(F.isnull("bad_header"), "empty")
        .when(F.col("bad_header"), "bad_header")
        .when(F.col("record_count") == 0, "header_only")
        .otherwise("ingested"),
    )
