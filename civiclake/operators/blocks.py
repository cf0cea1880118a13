"""Co-partitioned joins: shuffle a large DataFrame once, then join to it without reshuffling."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.frames import create_small_df
from civiclake.operators.joins import lookup
from civiclake.workspace import materialize

BLOCK_COLUMN = "_block"


class Blocks:
    """A DataFrame with one partition per block (`BLOCK_COLUMN`) of about `size` rows or fewer.

    Each block holds a single value of `within`, which must have low cardinality, such as a month.
    Within that value, rows with the same `key` share a block. The exception is a hot key with more
    than `size / 2` rows (`is_split`), which is salted across all of the value's blocks using
    `salt_cols`. There are at most twice as many hot keys as blocks.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        salt_cols: Sequence[str],
        size: int,
        within: Column | str | None = None,
    ):
        within = F.col(within) if isinstance(within, str) else within
        grouped_df = df.withColumn("_group", F.lit("") if within is None else within)
        group_stats = (
            grouped_df.groupBy("_group", F.xxhash64(key).alias("lot"))
            .count()
            .groupBy("_group")
            .agg(
                F.sum("count"),
                F.collect_list(F.when(2 * F.col("count") > size, F.col("lot"))),
            )
            .collect()
        )
        block_counts = {
            group: math.ceil(row_count / size) for group, row_count, _ in group_stats
        }
        hot_key_hashes = sorted(
            {key_hash for _, _, hashes in group_stats for key_hash in hashes}
        )
        block_ranges_df = create_small_df(
            df.sparkSession,
            zip(
                block_counts,
                block_counts.values(),
                accumulate(block_counts.values(), initial=0),
            ),
            "_group string, _blocks int, _first int",
        )
        self.has_split_keys = bool(hot_key_hashes)
        self.is_split: Column = F.xxhash64(key).isin(hot_key_hashes)
        # A group may be a hash bucket of the key; hashing only the key would leave most blocks empty.
        unsalted_hash = F.xxhash64(key) if within is None else F.xxhash64(key, "_group")
        block_hash = F.when(self.is_split, F.xxhash64(key, *salt_cols)).otherwise(
            unsalted_hash
        )
        self._numbered = lookup(
            grouped_df, F.broadcast(block_ranges_df), ["_group"]
        ).select(
            *df.columns,
            (F.col("_first") + F.pmod(block_hash, "_blocks"))
            .cast("int")
            .alias(BLOCK_COLUMN)
        )
        self._tasks = max(sum(block_counts.values()), 1)
        self._stored_keys: dict[tuple[str, ...], DataFrame] = {}
        self.rows = self._dealt(self._numbered)

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Run a co-partitioned `lookup`; `df` must retain its block partitioning and key values.

        Each block receives only the matching rows of `lookup_df`, at most its own row count.
        """
        keys_df = self._stored_keys.get(tuple(keys)) or self._keys_by_block(keys)
        matched_df = self._dealt(
            lookup(keys_df, lookup_df, keys, "inner")
        ).withColumnRenamed(BLOCK_COLUMN, "_to")
        same_block = F.col(BLOCK_COLUMN) == F.col("_to")
        return lookup(
            df, matched_df.hint("shuffle_hash"), keys, condition=same_block
        ).drop("_to")

    @contextmanager
    def cached(self, keys: Sequence[str]) -> Iterator["Blocks"]:
        """Cache the blocks for reuse across jobs that join on one of `keys` at a time."""
        for key in keys:
            self._stored_keys[key,] = materialize(
                self._keys_by_block([key]), "block-keys"
            )
        try:
            # Spark only knows a cache's partitioning once the cache is materialized.
            self.rows.persist().count()
            yield self
        finally:
            self.rows.unpersist()

    def _keys_by_block(self, keys: Sequence[str]) -> DataFrame:
        return self._numbered.select(BLOCK_COLUMN, *keys).distinct()

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tasks, F.col(BLOCK_COLUMN))
