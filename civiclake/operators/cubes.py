"""Cube aggregation with exact distinct counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.frames import sum_by

MEMBERSHIPS_PER_TASK = 500_000


def cube_with_distinct_count(
    df: DataFrame, dims: Sequence[str], member_col: str, **measures: Column
) -> DataFrame:
    """Compute additive `measures` and an exact distinct count for every grouping set of `dims`.

    `members` counts the distinct non-null values of `member_col`. Rolled-up dimensions are null
    and are flagged in the `rolled_up` bitmask, as in Spark's `grouping_id`.

    A plain cube with a distinct count shuffles every member once per grouping set. Here the cells
    are partitioned by member and rolled up within each task. They are pre-aggregated, so even the
    most frequent member has fewer cells than the result has rows. Partitions are sized for the
    maximum roll-up output, because Spark's sizing by input would cause spills.
    """
    cells = df.groupBy(member_col, *dims).agg(
        *[agg.alias(name) for name, agg in measures.items()]
    )
    n_tasks = math.ceil(df.count() * 2 ** len(dims) / MEMBERSHIPS_PER_TASK)
    cells = (
        cells.repartition(n_tasks, member_col)
        if n_tasks > 1
        else cells.repartition(member_col)
    )
    per_member = sum_by(_roll_up(cells, dims), [member_col, "rolled_up", *dims])
    counts = per_member.withColumn("members", F.isnotnull(member_col).cast("int")).drop(
        member_col
    )
    return sum_by(counts, ["rolled_up", *dims])


def _roll_up(cells: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Expand each cell to one row per grouping set, nulling the `rolled_up` dimensions."""
    grouping_ids = F.explode(F.lit(list(range(2 ** len(dims)))))
    masked_dims = {
        dim: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(dim))
        for bit, dim in enumerate(reversed(dims))
    }
    return cells.withColumn("rolled_up", grouping_ids).withColumns(masked_dims)
