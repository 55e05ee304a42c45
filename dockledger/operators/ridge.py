"""Ridge regression on categorical factors, with one additive effect per factor level.

Spark aggregates the rows into the normal equations, a sparse co-occurrence matrix of levels, and solves them with
the conjugate gradient variant of Chronopoulos and Gear (1989). The matrix is partitioned and cached on the executors.
Each iteration shuffles only vectors and computes its inner products during materialization, so the driver receives
just three scalars. Not even the vector of effects has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from dockledger.operators.joins import join_lookups, hint_shuffle_join
from dockledger.operators.reshape import explode_rows
from dockledger.sources.scratch import materialize

# Maximum absolute difference between any fitted effect and the exact solution.
TOLERANCE = 1e-9
ENTRIES_PER_PART = 250_000

_INDEX_COLUMNS = ("row", "column")


def _normal_equations(
    cells: DataFrame, factors: Sequence[str], mean: float, penalty: float
) -> DataFrame:
    """Build the normal equations as a ``weight`` per ``row`` and ``column``, with each ``target`` on the diagonal."""
    features = {factor: concat(lit(f"{factor}="), factor) for factor in factors}
    entries = explode_rows(
        {"row": features[row], "column": features[column]}
        for row in factors
        for column in factors
    )
    return (
        cells.select("rows", "total", entries)
        .groupBy("row", "column")
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum("total") - mean * F.sum("rows")).alias("target"),
        )
        .withColumn(
            "weight", col("rows") + when(_on_diagonal(), float(penalty)).otherwise(0.0)
        )
    )


def _on_diagonal() -> Column:
    return col("row") == col("column")


def _partition_matrix(equations: DataFrame, num_partitions: int) -> DataFrame:
    """Partition the matrix, assigning each entry to the ``part`` of the less frequent of its two levels.

    A rare level's value is then needed in few partitions, and a frequent level's entries are spread over all of them.
    """
    diagonal = equations.where(_on_diagonal())
    sizes = {
        axis: hint_shuffle_join(
            diagonal.select(axis, col("rows").alias(f"{axis}_size"))
        )
        for axis in _INDEX_COLUMNS
    }
    entries = join_lookups(
        equations.select(*_INDEX_COLUMNS, "weight"), sizes, struct(*_INDEX_COLUMNS)
    )
    rarer_level = when(col("row_size") < col("column_size"), col("row")).otherwise(
        col("column")
    )
    partition_id = pmod(xxhash64(rarer_level), lit(num_partitions)).cast("int")
    return materialize(
        entries.select(*_INDEX_COLUMNS, "weight", partition_id.alias("part"))
    ).repartitionById(num_partitions, "part")


def _multiply_matrix_vector(
    matrix: DataFrame, num_partitions: int, state: DataFrame, vector: Column
) -> DataFrame:
    """Add the matrix-vector ``product`` to ``state``, sending each value only to its ``needed_in`` partitions."""
    values = state.select(
        explode("needed_in").alias("part"),
        col("row").alias("column"),
        vector.alias("value"),
    )
    terms = matrix.join(
        values.repartitionById(num_partitions, "part").hint("shuffle_hash"),
        ["part", "column"],
    )
    products = terms.groupBy("row").agg(
        F.sum(col("weight") * col("value")).alias("product")
    )
    return state.drop("product").join(hint_shuffle_join(products), "row")


def _solve(equations: DataFrame, max_residual: float) -> DataFrame:
    num_partitions = 1 + equations.count() // ENTRIES_PER_PART
    matrix = _partition_matrix(equations, num_partitions).persist()
    try:
        routing = matrix.groupBy(col("column").alias("row")).agg(
            collect_set("part").alias("needed_in")
        )
        initial_state = equations.where(_on_diagonal()).select(
            "row",
            col("weight").alias("scale"),
            col("target").alias("residual"),
            *[lit(0.0).alias(name) for name in ("effect", "direction", "image")],
        )
        return _iterate(
            matrix,
            num_partitions,
            materialize(initial_state.join(hint_shuffle_join(routing), "row")),
            max_residual,
        )
    finally:
        matrix.unpersist()


def _iterate(
    matrix: DataFrame, num_partitions: int, state: DataFrame, max_residual: float
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradient until the residual norm is at most ``max_residual``.

    ``product`` is the matrix times the preconditioned residual; ``image`` is the matrix times the search direction.
    """
    residual = col("residual")
    product = col("product")
    scaled = residual / col("scale")
    inner_products = {
        "energy": residual * scaled,
        "curvature": product * scaled,
        "squares": residual * residual,
    }
    sums = [F.sum(term).alias(name) for name, term in inner_products.items()]
    prev_energy, step_size = math.inf, 1.0
    while True:
        metrics = Observation()
        state = materialize(
            _multiply_matrix_vector(matrix, num_partitions, state, scaled).observe(
                metrics, *sums
            )
        )
        energy, curvature, squared_norm = map(metrics.get.get, inner_products)
        if math.sqrt(squared_norm or 0) <= max_residual:
            return state.select("row", "effect")
        beta, prev_energy = energy / prev_energy, energy
        step_size = energy / (curvature - beta * energy / step_size)
        direction = scaled + beta * col("direction")
        image = product + beta * col("image")
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * image,
        }
        state = state.withColumns({"direction": direction, "image": image, **updates})


def fit_additive_effects(
    df: DataFrame, factors: Sequence[str], target: str, penalty: float
) -> DataFrame:
    """Fit one ``effect`` per ``factor`` and level (``member``), with its ``rows`` and the overall target ``mean``.

    The effects minimize the squared error on the mean-centred target plus an L2 term weighted by ``penalty``. Rows
    with a null factor or target are excluded.
    """
    cells = df.dropna(subset=[*factors, target]).groupBy(*factors)
    cells = materialize(
        cells.agg(count("*").alias("rows"), F.sum(target).alias("total"))
    )
    mean = cells.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0
    equations = materialize(_normal_equations(cells, factors, mean, penalty))
    tokens = split("row", "=", 2)
    return (
        equations.where(_on_diagonal())
        .join(hint_shuffle_join(_solve(equations, penalty * TOLERANCE)), "row")
        .select(
            tokens[0].alias("factor"),
            tokens[1].alias("member"),
            "rows",
            "effect",
            lit(mean).alias("mean"),
        )
    )
