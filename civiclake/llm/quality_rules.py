"""Rule-based quality filters in Spark SQL: text statistics and per-host boilerplate removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.documents import (
    HAS_WORD,
    join_results,
    document_key,
    let,
    text_lines,
    text_or_empty,
    remove_lines,
)
from civiclake.llm.runtime import materialise
from civiclake.operators.joins import lookup

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing boilerplate lines and rejecting boilerplate-heavy documents.

    A line is removed if it occurs in more than `max_documents` of a host's documents. To cover
    small hosts, it is also removed if it occurs in more than `max_share` of them and in at least
    `min_documents`. A document is rejected if less than `min_share_left` of its characters remain.
    """

    max_documents: int = 25
    max_share: float = 0.1
    min_documents: int = 5
    min_share_left: float = 0.5


def text_statistics() -> Column:
    """Return a struct of counts for `text`, all 0 if null. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length.
    - `n_symbols`: occurrences of the characters # * $ % & | < >.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once.
    """
    text = text_or_empty()
    lines = F.filter(text_lines(), lambda line: line.rlike(HAS_WORD))

    def build_stats(words: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return let(F.regexp_extract_all(text, F.lit(f"{HAS_WORD}+"), 0), build_stats)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by hash makes duplicates adjacent in O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(*(words[start + i] for i in range(_WINDOW_WORDS)))
        return F.struct(ngram_hash.alias("hash"), start.alias("start"))

    def count_repeated_words(ngrams: Column) -> Column:
        repeated = F.filter(
            ngrams,
            lambda ngram, i: (ngram["hash"] == F.get(ngrams, i - 1)["hash"])
            | (ngram["hash"] == F.get(ngrams, i + 1)["hash"]),
        )
        positions = F.transform(
            repeated["start"], lambda i: F.sequence(i, i + _WINDOW_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    last_start = F.size(words) - _WINDOW_WORDS
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), hash_ngram)
    )
    return F.when(last_start > 0, let(sorted_ngrams, count_repeated_words)).otherwise(0)


def remove_boilerplate(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove lines from `text` that occur in too many of a host's documents, keeping every row.

    Lines are compared after lowercasing, collapsing whitespace and replacing each number with 0.
    Adds `removed_lines` (zero-based), `share_left` and `kept`, which is false if too little text
    remains. A text without words has a share of 0. Null hosts are grouped together, and duplicate
    rows count once. No Python runs on the executors.
    """
    key = F.struct(document_key().alias("document"), F.xxhash64(host).alias("host"))
    keyed_docs = docs.select(key.alias("doc"), "text")
    lines = materialise(
        keyed_docs.select("doc", F.posexplode(text_lines()).alias("line_no", "line"))
        .withColumn("line", _normalise_line(F.col("line")))
        .selectExpr(
            "doc",
            "doc.host",
            "line_no",
            "xxhash64(line) AS hash",
            "length(line) AS size",
        ),
        "lines",
    )
    boilerplate = _frequent_lines(lines, limits).withColumn("goes", F.lit(True))
    removals = (
        lookup(lines.filter("size > 0"), boilerplate, ["host", "hash"])
        .select("doc", "line_no", "size", "goes")
        .distinct()
        .groupBy("doc")
        .agg(
            F.struct(
                F.expr(
                    "sort_array(collect_list(line_no) FILTER (WHERE goes)) AS lines"
                ),
                F.expr("sum(IF(goes, 0, size)) / sum(size) AS share"),
            ).alias("removed_lines")
        )
    )
    line_numbers = F.coalesce("removed_lines.lines", F.array().cast("array<int>"))
    share_left = F.coalesce("removed_lines.share", F.lit(0.0))
    return join_results(docs, removals, key=key).withColumns(
        {
            "text": remove_lines(line_numbers),
            "removed_lines": line_numbers,
            "share_left": share_left,
            "kept": (share_left > 0) & (share_left >= limits.min_share_left),
        }
    )


def _normalise_line(line: Column) -> Column:
    collapsed = F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return F.lower(F.regexp_replace(collapsed, "[0-9]+", "0"))


def _frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """Return `host` and `hash` for lines over the limits. Both counts use partial aggregation."""
    doc_count = F.count_distinct("doc")
    hosts = lines.filter("line_no = 0").groupBy("host").agg(doc_count.alias("of_host"))
    freq = F.col("having")
    counts = (
        lines.filter("size > 0").groupBy("host", "hash").agg(doc_count.alias("having"))
    )
    counts = counts.filter(freq >= min(limits.min_documents, limits.max_documents + 1))
    exceeds_share = (freq >= limits.min_documents) & (
        freq > limits.max_share * F.col("of_host")
    )
    frequent = lookup(counts, hosts, ["host"]).filter(
        (freq > limits.max_documents) | exceeds_share
    )
    return materialise(frequent.select("host", "hash"), "boilerplate")
