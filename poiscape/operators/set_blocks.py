"""Block Jacobi preconditioner that speeds up the search for the additive constant.

The constant that makes Jaccard distances Euclidean is determined by the smallest eigenvalue of the
multidimensional scaling (MDS) matrix. Many eigenvalues cluster near it, so an unpreconditioned
solver converges very slowly. However, its eigenvector contrasts category sets that differ by one or
two labels, and those mostly fall in the same small block. Solving each block's dense submatrix
against the residuals therefore gives a search direction close to that eigenvector. The choice of
blocks affects only the search directions, never the result.

With more blocks, more of those contrasts cross block boundaries. To compensate, the sets with the
most weight in the current eigenvectors form a *core* that is solved together with every block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import jaccard_of_sizes
from poiscape.functions.vectors import as_lists, as_matrix
from poiscape.operators.skew import lookup, with_row_index

# Sets per block, giving a 32 MB matrix. With multiple blocks, half of each is the core.
BLOCK_SETS = 2_048
# Each block is solved with a constant about this far above the one that makes its matrix singular.
_MARGIN = 0.02


class SetBlocks:
    """Materialized category sets, split into blocks.

    ``points`` has the columns ``set_id``, ``n``, ``categories`` and ``block``.
    """

    def __init__(self, sets: DataFrame) -> None:
        sets, n_sets = sets.select("set_id", "n", "categories"), sets.count()
        self._n_core = BLOCK_SETS // 2 if n_sets > BLOCK_SETS else 0
        n_non_core = BLOCK_SETS - self._n_core
        self._n_blocks = math.ceil(n_sets / n_non_core)
        if self._n_core:
            block = F.floor(F.col("position") / n_non_core).alias("block")
            self.points = _order_by_rarest_labels(sets).select(*sets.columns, block)
        else:
            self.points = sets.withColumn("block", F.lit(0))

    def solve(
        self, points: DataFrame, width: int, constant: float, share: Column
    ) -> DataFrame:
        """Replace the last ``width`` entries of ``terms`` with their preconditioned values.

        The points with the largest ``share`` form the core. Every block adds a correction to them.
        """
        residuals = F.slice("terms", -width, width).alias("residuals")
        df = points.select(
            "block", "set_id", "n", "categories", residuals, share.alias("share")
        )
        core = df.orderBy(F.desc("share"), "set_id").limit(self._n_core).toArrow()

        def solve_block(block: pa.Table) -> pa.Table:
            return _solve_with_core(block, core.cast(block.schema), constant)

        # Blocks are small but slow to solve, so the task count must not depend on data size.
        blocks = df.repartition(self._n_blocks, "block").groupBy("block")
        partials = blocks.applyInArrow(solve_block, "set_id long, part array<double>")
        total = F.array(*(F.sum(F.col("part")[i]) for i in range(width)))
        solved = points.join(
            partials.groupBy("set_id").agg(total.alias("solved")), "set_id"
        )
        leading_terms = F.slice("terms", 1, F.size("terms") - width)
        return solved.withColumn("terms", F.concat(leading_terms, "solved")).drop(
            "solved"
        )


def _order_by_rarest_labels(sets: DataFrame) -> DataFrame:
    """Add a ``position`` that groups sets by rare labels, since the core links only common ones."""
    exploded = sets.withColumn("label", F.explode_outer("categories"))
    with_counts = lookup(exploded, exploded.groupBy("label").count(), ["label"])
    rarity = F.sort_array(F.collect_list(F.struct("count", "label"))).alias("rarity")
    return with_row_index(with_counts.groupBy(*sets.columns).agg(rarity), ["rarity"])


def _solve_with_core(block: pa.Table, core: pa.Table, constant: float) -> pa.Table:
    """Solve a block together with the core and return its partial solution as ``part``.

    The core-only solution is subtracted from every block but the first, so it is counted once.
    """
    non_core = block.filter(
        pc.invert(pc.is_in(block["set_id"], core["set_id"].combine_chunks()))
    )
    combined = pa.concat_tables([core, non_core]).combine_chunks()
    n_core = len(core)
    residuals = as_matrix(combined["residuals"])
    weights = combined["n"].to_numpy()
    similarities = _compute_similarity_matrix(combined["categories"])
    if n_core:
        # Searching the core is faster, and the full block rarely needs a much larger constant.
        core_inputs = similarities[:n_core, :n_core], weights[:n_core]
        constant = (
            _find_definite_constant(*core_inputs, constant, short_steps=True)
            - _MARGIN / 2
        )
    constant = _find_definite_constant(
        similarities, weights, constant, short_steps=n_core > 0
    )
    matrix = _build_mds_matrix(similarities, weights, constant + _MARGIN / 2)
    solution = np.linalg.solve(matrix, residuals)
    if block["block"][0].as_py() > 0:
        solution[:n_core] -= np.linalg.solve(
            matrix[:n_core, :n_core], residuals[:n_core]
        )
    return pa.table(
        {
            "set_id": combined["set_id"],
            "part": as_lists(solution / weights[:, np.newaxis]),
        }
    )


def _compute_similarity_matrix(sets: pa.ChunkedArray) -> np.ndarray:
    exploded = pa.table(
        {"label": pc.list_flatten(sets), "row": pc.list_parent_indices(sets)}
    )
    overlap = np.zeros((len(sets), len(sets)))
    for indices in (
        exploded.group_by("label").aggregate([("row", "list")])["row_list"].to_numpy()
    ):
        overlap[np.ix_(indices, indices)] += 1
    return jaccard_of_sizes(
        overlap, overlap.diagonal()[:, np.newaxis], overlap.diagonal()
    )


def _build_mds_matrix(
    similarities: np.ndarray, weights: np.ndarray, constant: float
) -> np.ndarray:
    """Build the MDS matrix for distances shifted by the additive constant."""
    matrix = similarities * (1 + constant - similarities / 2)
    matrix[np.diag_indices_from(matrix)] += constant**2 / 2 / weights
    return matrix


def _find_definite_constant(
    similarities: np.ndarray, weights: np.ndarray, constant: float, *, short_steps: bool
) -> float:
    """Find a near-minimal value above ``constant`` that makes the MDS matrix positive definite."""

    def is_positive_definite(candidate: float) -> bool:
        try:
            np.linalg.cholesky(_build_mds_matrix(similarities, weights, candidate))
        except np.linalg.LinAlgError:
            return False
        return True

    low, high = constant, constant + _MARGIN / 2
    while not is_positive_definite(high):
        low = high
        high = high + 3 * (high - constant) if short_steps else 2 * high + 1
    while high - low > 2 * _MARGIN:
        middle = (low + high) / 2
        low, high = (low, middle) if is_positive_definite(middle) else (middle, high)
    return high
