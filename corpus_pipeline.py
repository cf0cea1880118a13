"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the columns of the documents table and drop any other input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.documents import HAS_WORD
from civiclake.llm.language_id import UNDETERMINED, identify_languages
from civiclake.llm.line_dedup import remove_similar_lines
from civiclake.llm.near_dedup import drop_near_duplicates
from civiclake.llm.queries import language_model, pack_for_training, read_documents
from civiclake.llm.runtime import materialise
from civiclake.llm.substring_dedup import remove_repeated_spans

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no language covering at least half the words.

    The language identification model is trained on the documents in `sf_dir`.
    """
    labelled_df = identify_languages(
        docs.select(*COLUMNS), language_model(spark, sf_dir)
    )
    is_known = F.col("language.lang") != UNDETERMINED
    is_confident = F.col("language.score") >= MIN_LANGUAGE_SHARE
    return labelled_df.filter(is_known & is_confident).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that lose all their words."""
    return _remaining_docs(remove_similar_lines(docs.select(*COLUMNS)), "removed_lines")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80 percent of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical spans, keeping the first. Drop documents that lose all their words."""
    return _remaining_docs(
        remove_repeated_spans(docs.select(*COLUMNS)), "removed_spans"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_for_training(docs)


def _remaining_docs(docs: DataFrame, removed_column: str) -> DataFrame:
    is_unchanged = F.size(removed_column) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining_df = docs.filter(is_unchanged | F.col("text").rlike(HAS_WORD))
    return remaining_df.withColumn("n_chars", n_chars).select(*COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`, storing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
