"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def present(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, this keeps NaN."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, keeping their names. Used to merge partial aggregates."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame of known size, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Collect the distinct years or months in `df`, ascending. The date range bounds the result."""
    periods = [row[0] for row in df.select(period).distinct().collect()]
    return sorted(periods, key=lambda value: (value is not None, value))
