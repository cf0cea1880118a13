"""Jobs of the form `(spark, data_dir) -> DataFrame` that run operators with production settings.

`data_dir` holds `documents.parquet` (doc_id, text, lang, source, n_chars) and, for the two scoring
jobs, `labels.parquet` (doc_id, quality, toxic). Each job processes the full text of every document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.exact_dedup import exact_duplicates
from civiclake.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from civiclake.llm.line_dedup import remove_similar_lines
from civiclake.llm.near_dedup import WordShingles, near_duplicates
from civiclake.llm.packing import pack
from civiclake.llm.pieces import encode_pieces
from civiclake.llm.quality_model import score_quality, train_quality_model
from civiclake.llm.quality_rules import remove_boilerplate, text_statistics
from civiclake.llm.substring_dedup import remove_repeated_spans
from civiclake.llm.tokens import tokenizer_file
from civiclake.llm.toxicity import score_toxicity, train_toxicity_model

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, keeping the first per group."""
    return near_duplicates(read_documents(spark, data_dir), WordShingles(width=4))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, keeping the last per group."""
    return exact_duplicates(read_documents(spark, data_dir))


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    cleaned = remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines"))


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines, and passages of 50 words or more, that occur earlier in the corpus."""
    cleaned = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.expr(
        "aggregate(removed_spans, 0, (total, span) -> total + span.end - span.start)"
    )
    return cleaned.withColumn("n_removed_bytes", n_bytes)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return chunk metadata with checksums."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the training tokenizer and add a CRC-32 of each chunk's token IDs."""
    chunks = pack(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with SentencePiece and return digests of both results."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(read_documents(spark, data_dir), model_path, and_back=True)
    return encoded.select("doc_id", "pieces.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = identify_languages(
        read_documents(spark, data_dir), language_model(spark, data_dir)
    )
    return docs.select(
        "doc_id",
        _language_held_out(),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    return train_language_model(
        read_documents(spark, data_dir).filter(~_language_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, _training_labels(spark, data_dir, "quality"))
    return _with_predictions(score_quality(docs, model), "quality", threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, _training_labels(spark, data_dir, "toxic"))
    return _with_predictions(
        score_toxicity(docs, model), "toxicity.score", threshold=0.5
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag texts that are under 50 words, over 50% repeated words, or mostly boilerplate."""
    docs_with_stats = read_documents(spark, data_dir).withColumn(
        "counts", text_statistics()
    )
    base_failed = (
        "counts.n_words < 50 OR 100 * counts.n_repeat_words > 50 * counts.n_words"
    )
    return remove_boilerplate(docs_with_stats).selectExpr(
        "doc_id",
        "counts.*",
        f"{base_failed} AS base_failed",
        f"kept AND NOT ({base_failed}) AS kept",
        "removed_lines",
        "share_left",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def _language_held_out() -> Column:
    return _in_fold(2, 4)


def _label_held_out() -> Column:
    return _in_fold(0, 5)


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~_label_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _with_predictions(
    scored_docs: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    scores = scored_docs.select(
        "doc_id", _label_held_out(), F.col(score_col).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
