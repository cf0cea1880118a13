"""Statistical fitting methods missing from Spark MLlib, built on aggregates, joins and windows."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.blocks import BLOCK_COLUMN, Blocks
from civiclake.operators.frames import sum_by
from civiclake.operators.joins import Lookup, lookup
from civiclake.workspace import materialize, materialize_and_measure

# A feature is collinear if the fraction of its variance unexplained by the others is below this.
_COLLINEARITY_TOLERANCE = 1e-10

MAX_CELLS_PER_TASK = 1_000_000


def least_squares(
    df: DataFrame, keys: Sequence[str], label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit a linear regression per group in a single pass. The input must not contain nulls.

    Returns `count`, `intercept`, a coefficient column named after each feature, and `r_squared`.
    The estimates are null if the solution is not unique or the label is constant.

    Only covariances are shuffled. Each group's normal equations are then solved by Gauss-Jordan
    elimination, which needs no pivoting on a covariance matrix.
    """
    columns = [*feature_cols, label_col]
    y = len(feature_cols)
    indices = range(y + 1)
    pairs = list(combinations_with_replacement(indices, 2))
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.expr(" AND ".join(f"min({name}) < max({name})" for name in columns)).alias(
            "solvable"
        ),
        *[F.expr(f"avg({columns[i]}) AS mean_{i}") for i in indices],
        *[
            F.expr(f"covar_pop({columns[i]}, {columns[j]}) AS cov_{i}_{j}")
            for i, j in pairs
        ],
    )
    passthrough_cols = [name for name in moments.columns if name != "solvable"]
    equations = moments.selectExpr(
        "*",
        *[
            f"cov_{min(i, j)}_{max(i, j)} AS a_{i}_{j}"
            for i in indices
            for j in indices
        ],
    )
    for p in range(y):
        pivot_row = {
            j: f"try_divide(a_{p}_{j}, a_{p}_{p})" for j in range(p + 1, y + 1)
        }
        equations = equations.selectExpr(
            *passthrough_cols,
            f"solvable AND a_{p}_{p} > {_COLLINEARITY_TOLERANCE} * cov_{p}_{p} AS solvable",
            *[f"{pivot_row[j]} AS a_{p}_{j}" for j in pivot_row],
            *[
                f"a_{i}_{j} - a_{i}_{p} * {pivot_row[j]} AS a_{i}_{j}"
                for i in indices
                for j in pivot_row
                if i != p
            ],
        )
    estimates = {
        "intercept": " - ".join(
            [f"mean_{y}", *[f"a_{i}_{y} * mean_{i}" for i in range(y)]]
        ),
        **{feature_cols[i]: f"a_{i}_{y}" for i in range(y)},
        "r_squared": f"1 - try_divide(a_{y}_{y}, cov_{y}_{y})",
    }
    return equations.selectExpr(
        *keys,
        "count",
        *[f"IF(solvable, {sql}, NULL) AS {name}" for name, sql in estimates.items()],
    )


def additive_effects(
    cells: DataFrame, factors: Sequence[str], shrinkage: float, iterations: int
) -> dict[str, DataFrame]:
    """Model deviations from a mean as the sum of one effect per factor, using backfitting.

    `cells` has one row per combination of factor levels, with the observation `count` and summed
    `deviation`. It is read many times and should be materialized. Each iteration updates the
    factors in order. An effect is the mean residual of its observations, shrunk by adding
    `shrinkage` pseudo-observations with zero residual. Returns a DataFrame per factor with its
    levels and their `<factor>_effect`.

    The cells are shuffled once, by the highest-cardinality factor. That factor's effects are then
    computed within each partition, and only their sums per level of the other factors are shuffled.
    """
    n_cells, *cardinalities = cells.agg(
        F.count("*"), *map(F.approx_count_distinct, factors)
    ).first()
    block_factor = factors[cardinalities.index(max(cardinalities))]
    coarse = [factor for factor in factors if factor != block_factor]
    cells_per_core = math.ceil(
        max(n_cells, 1) / cells.sparkSession.sparkContext.defaultParallelism
    )
    blocks = Blocks(
        cells, block_factor, coarse, min(cells_per_core, MAX_CELLS_PER_TASK)
    )
    margins = materialize(
        sum_by(cells.select(*coarse, "count", "deviation"), coarse), "margins"
    )
    effects, fitted_df, explained_df = {}, None, None
    with blocks.cached(coarse):
        for factor in list(factors) * iterations:
            other_effects = {
                other: effects[other] for other in effects if other != factor
            }
            if factor == block_factor:
                fitted_df = _fit_factor_in_blocks(
                    blocks, block_factor, other_effects, shrinkage
                )
                explained_df = (
                    _explained_per_value(fitted_df, coarse) if coarse else None
                )
                continue
            residuals = _with_residuals(margins, other_effects, lookup).select(
                factor, "count", "residual"
            )
            if explained_df:
                explained_by_level = explained_df.filter(f"by_{factor}")
                residuals = residuals.union(
                    explained_by_level.selectExpr(factor, "0", "-explained")
                )
            effect = F.expr(
                f"sum(residual) / (sum(count) + {shrinkage}D) AS {factor}_effect"
            )
            effects[factor] = materialize(
                residuals.groupBy(factor).agg(effect), "effects"
            )
        if fitted_df:
            effect = F.max("effect").alias(f"{block_factor}_effect")
            effects[block_factor] = materialize(
                fitted_df.groupBy(block_factor).agg(effect), "effects"
            )
    return effects


def _with_residuals(
    cells: DataFrame, effects: Mapping[str, DataFrame], join: Lookup
) -> DataFrame:
    """Add a `residual` column: each cell's deviation minus the count-weighted `effects`."""
    joined_df = cells
    for factor, effect_df in effects.items():
        joined_df = join(joined_df, effect_df, [factor])
    residual = " - ".join(
        ["deviation", *[f"count * {factor}_effect" for factor in effects]]
    )
    return joined_df.selectExpr(*cells.columns, f"{residual} AS residual")


def _fit_factor_in_blocks(
    blocks: Blocks,
    factor: str,
    other_effects: Mapping[str, DataFrame],
    shrinkage: float,
) -> DataFrame:
    """Return every cell with the updated `effect` of the factor the blocks are partitioned by."""
    cells = _with_residuals(blocks.rows, other_effects, blocks.lookup)
    window = Window.partitionBy(BLOCK_COLUMN, factor)
    effect = F.sum("residual").over(window) / (
        F.sum("count").over(window) + float(shrinkage)
    )
    if not blocks.has_split_keys:
        return cells.withColumn("effect", effect)
    cross_block_effect = F.expr(
        f"sum(residual) / (sum(count) + {shrinkage}D) AS effect"
    )
    split_key_effects = (
        cells.filter(blocks.is_split).groupBy(factor).agg(cross_block_effect)
    )
    cells = lookup(
        cells, F.broadcast(materialize(split_key_effects, "effects")), [factor]
    )
    return cells.withColumn("effect", F.coalesce("effect", effect))


def _explained_per_value(fitted_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Sum the count-weighted `effect` per factor level as `explained`, flagged `by_<factor>`."""
    flags = [(F.grouping(factor) == 0).alias(f"by_{factor}") for factor in factors]
    by_level = fitted_df.groupingSets([[factor] for factor in factors], *factors)
    return materialize(
        by_level.agg(F.expr("sum(count * effect) explained"), *flags), "explained"
    )


def rake(
    cells: DataFrame,
    stratum: str,
    attributes: Sequence[str],
    iterations: int,
    limit: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Weight each stratum to the overall attribute distribution by iterative proportional fitting.

    `cells` has one row per stratum and combination of attribute values, with its `count`. The
    result adds a per-observation `weight`. A stratum's weights sum to its count; the shares of
    attribute values missing from a stratum are redistributed over its remaining values.
    """
    counts, n_cells = materialize_and_measure(cells, "raking-cells", F.count("*"))
    cells = counts
    for name in attributes:
        margins = counts.groupBy(stratum, name).agg(F.sum("count").alias("here"))
        margins = margins.withColumn(
            "overall", F.sum("here").over(Window.partitionBy(name))
        )
        scale_factors = margins.groupBy(stratum).agg(
            F.expr("sum(here) / sum(overall) AS scale")
        )
        targets = lookup(margins, scale_factors, [stratum]).selectExpr(
            stratum, name, f"overall * scale AS {name}_target"
        )
        cells = lookup(cells, targets, [stratum, name])
    cells = cells.withColumn("weight", F.lit(1.0))
    weight_sum = F.expr("sum(weight * count)")
    if n_cells <= limit:
        # Each stratum fits in one task, so the steps below need no further shuffle.
        cells = cells.repartition(stratum)
    for name in list(attributes) * iterations:
        keys = [stratum, name]
        numerator = F.expr(f"weight * {name}_target")
        if n_cells <= limit:
            cells = cells.withColumn(
                "weight", numerator / weight_sum.over(Window.partitionBy(*keys))
            )
        else:
            totals = cells.groupBy(*keys).agg(weight_sum.alias("reached"))
            cells = lookup(cells, totals, keys).withColumn(
                "weight", numerator / F.col("reached")
            )
            cells = materialize(cells.drop("reached"), "raking-cells")
    return cells.select(*counts.columns, "weight")
