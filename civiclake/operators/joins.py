"""Many-to-one lookup joins."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.frames import distinct_periods

Lookup = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` many-to-one to `table` on `keys` and an optional `condition`.

    Join keys are compared with null-safe equality.

    No broadcast hint is set: Spark broadcasts the table if it is under the size threshold and
    shuffles otherwise. Adaptive query execution can split a skewed key of `rows` across tasks only
    if no other operator reuses the join's two shuffles. A plain equi-join shares them with an
    adjacent aggregate on the same key, whereas a null-safe join never does.
    """
    if how in ("left", "inner"):
        duplicate_cols = sorted(set(rows.columns) & set(table.columns) - set(keys))
        if duplicate_cols:
            raise ValueError(
                f"Both sides of the lookup have the columns {duplicate_cols}"
            )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], join: Lookup = lookup
) -> DataFrame:
    """Join facts to `dimensions`, keyed by join column, without dropping or duplicating rows.

    As with SQL's `LEFT JOIN ... USING`, each join moves its key to the first column.
    """
    for key, dimension in dimensions.items():
        facts = join(facts, dimension, [key]).selectExpr(key, f"* EXCEPT ({key})")
    return facts


def lookup_as_of(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *,
    backdate: bool = False,
) -> DataFrame:
    """As-of join each row to the latest version of its key on or before `date_col`.

    Unmatched rows get nulls. `history` must have one row per key and date. With `backdate`, a key's
    first version also applies to all earlier dates.

    `rows` is scanned once and goes through a single equi-join. Versions are binned by the years in
    which they are valid, so a row is compared with at most one year of versions, regardless of the
    length of its key's history.
    """
    years = F.lit(distinct_periods(history, F.year(date_col))).cast("array<int>")

    def year_bin(column: str) -> Column:
        """Return a date's bin index, counting only the years in which a version starts."""
        return F.size(F.filter(years, lambda year: year <= F.year(column)))

    window = Window.partitionBy(*keys).orderBy(date_col)
    is_backdated = F.lit(backdate) & F.lag(date_col).over(window).isNull()
    binned = (
        history.withColumn("_since", F.when(~is_backdated, F.col(date_col)))
        .withColumn("_until", F.lead(date_col).over(window))
        .withColumn("_last_era", F.nvl2("_until", year_bin("_until"), F.size(years)))
        .withColumn("_era", F.explode(F.sequence(year_bin("_since"), "_last_era")))
        .drop(date_col, "_last_era")
    )
    in_range = F.expr(
        f"{date_col} IS NOT NULL AND ({date_col} < _since OR {date_col} >= _until) IS NOT TRUE"
    )
    joined = lookup(
        rows.withColumn("_era", year_bin(date_col)),
        binned,
        [*keys, "_era"],
        condition=in_range,
    )
    return joined.drop("_era", "_since", "_until")
