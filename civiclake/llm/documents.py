"""Helpers for building document keys, joining results to documents and sampling training data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.runtime import materialise

MAX_DOC_ID = 2**63 - 1
HAS_WORD = r"[^\x20\x09-\x0D]"


def document_key() -> Column:
    """Return a non-null key to identify and order documents, even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a lambda."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame,
    results: DataFrame,
    *,
    key: Column | None = None,
    distinct: bool = False
) -> DataFrame:
    """Left join the second column of `results` onto `docs`.

    The first column of `results` is a unique join key matching `key` (default: `document_key`).
    Results are materialised first so Spark knows their size and can broadcast them when small.
    Otherwise, a shuffle hash join shuffles the documents once without sorting. With `distinct`,
    the same shuffle also deduplicates rows by key.
    """
    result_col = results.columns[1]
    left_key, right_key, value_col = (
        unique_column_name(docs, base) for base in ("_key", "_found", "_finding")
    )
    results_df = materialise(results.toDF(right_key, value_col), "findings").hint(
        "shuffle_hash"
    )
    keyed_df = docs.withColumn(left_key, document_key() if key is None else key)
    if distinct:
        keyed_df = keyed_df.dropDuplicates([left_key])
    joined_df = keyed_df.join(results_df, F.col(left_key) == F.col(right_key), "left")
    return joined_df.withColumn(result_col, F.col(value_col)).drop(
        left_key, right_key, value_col
    )


def remove_lines(line_numbers: Column) -> Column:
    """Return the text with the lines at the given zero-based positions removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(text_lines(), join_remaining_lines)
    ).otherwise(F.col("text"))


def sampling_key() -> Column:
    """Return a deterministic pseudorandom value in [0, 1) derived from the document id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` documents by id and return their `doc_id`, `label` and `text`.

    `labels` has the columns `doc_id` and `label` (0 or 1). Label rows containing nulls are dropped,
    and conflicting labels resolve to 1. Only the sampled ids and their labels are broadcast.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    candidates = valid_labels.filter(sampling_key() * valid_labels.count() < 2 * size)
    sample = candidates.orderBy(sampling_key(), "doc_id").limit(size)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
