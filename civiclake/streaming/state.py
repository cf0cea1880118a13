"""Per-key streaming state, hash-bucketed so a batch reads and overwrites only affected buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.frames import distinct_periods
from civiclake.sources.tables import Table
from civiclake.streaming.runner import append_batch

BUCKET = "_bucket"
# Bucket pruning helps when a batch has fewer keys than buckets, so use thousands for large state.
DEFAULT_BUCKETS = 16


class AffectedBuckets:
    """The hash buckets containing a batch's keys, in a table partitioned by `BUCKET`.

    The number of `buckets` is fixed by the table's first write.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], batch_df: DataFrame, buckets: int
    ):
        self._table, self._batch = table, batch_df
        self._count = table.version().progress.get("buckets", buckets)
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(self._count)).cast("string")
        self._buckets = (
            distinct_periods(batch_df, self._bucket) if table.exists() else []
        )

    def stored(self, like: DataFrame | None = None) -> DataFrame:
        """Return the rows stored in the affected buckets.

        Before the first write, return an empty DataFrame with the schema of `like` or the batch.
        """
        if not self._table.exists():
            return (like or self._batch).limit(0)
        return self._table.read_partitions(self._buckets).drop(BUCKET)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        self._table.replace_partitions(
            df.withColumn(BUCKET, self._bucket),
            self._buckets,
            batch_id=batch_id,
            buckets=self._count,
        )

    def append(self, batch_id: int) -> None:
        """Append the batch's rows unless the batch is already committed."""
        bucketed_df = self._batch.withColumn(BUCKET, self._bucket)
        append_batch(self._table, bucketed_df, batch_id, buckets=self._count)
