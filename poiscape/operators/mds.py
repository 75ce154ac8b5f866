"""Classical multidimensional scaling (MDS) of category sets and pair tables, as input to k-means.

The fit uses every point without materializing the distance matrix. Both entry points forward
additional options to :func:`scale`.

When most pairs share the same maximum distance, MDS decomposes a centred sparse matrix. Its extreme
eigenvectors are found with LOBPCG (Knyazev 2001), which only needs products of that matrix with a
block of vectors. Each vector has one value per point and stays in a DataFrame; only inner products
are collected to the driver. The matrix is bucketed by the join key, so an iteration shuffles only
the vectors. For large pair tables the vectors are bucketed too, packed into the blocks of
:mod:`poiscape.operators.link_blocks`.

The search subspace is spanned by the current Ritz vectors, the previous search directions, and the
residuals (the ``fresh`` vectors). Each vector is stored with its *image*, the matrix-vector product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import jaccard_of_sizes
from poiscape.functions.vectors import as_lists, as_matrix
from poiscape.operators import link_blocks
from poiscape.operators.encoders import SEED
from poiscape.operators.graphs import symmetrize_edges
from poiscape.operators.overlaps import OverlapSums
from poiscape.operators.set_blocks import SetBlocks
from poiscape.operators.skew import BucketedRows
from poiscape.workspace import as_table, discard, materialize, run_concurrently

DIMENSIONS = 2
# Convergence threshold for an axis's residual norm, relative to the largest eigenvalue.
TOLERANCE = 0.01
MAX_ITERATIONS = 300

# Extra search vectors speed up convergence when eigenvalues are clustered.
_EXTRA_VECTORS = 6
# In a large graph every vector is sent over every link, so more vectors cost more than they save.
_EXTRA_VECTORS_IN_BLOCKS = 2
# At or above this tolerance, blocks store and send vectors as float32. Sums still use float64.
_SINGLE_PRECISION_TOLERANCE = 1e-3
# Norms and eigenvalues below this fraction of the largest are treated as rounding error.
_NOISE_THRESHOLD = 1e-7
# The additive constant has converged if its rate of change over the window, extrapolated over the
# lookahead iterations, would not raise it by more than the tolerance.
_CONVERGENCE_WINDOW = 3
_LOOKAHEAD_ITERATIONS = 12

# Takes a key and named vector columns. Returns the key, then each matrix times each vector.
Product = Callable[[DataFrame, Sequence[str]], DataFrame]
# Takes the points, a number of trailing terms, the additive constant and each point's weight in the
# vectors that determine it. Replaces those terms with preconditioned search directions.
Preconditioner = Callable[[DataFrame, int, float, Column], DataFrame]


def encode_mds(
    sets: DataFrame,
    dimensions: int = DIMENSIONS,
    *,
    add_constant: bool = False,
    **options: float,
) -> DataFrame:
    """Add ``coordinates`` and ``features`` whose distances approximate 1 - Jaccard similarity.

    Each set is weighted by its POI count ``n``. Disjoint sets are at distance 1, so the matrix
    products reduce to sums over overlapping sets, computed without enumerating pairs.
    """

    def similarity(power: int, *sizes: Column) -> Column:
        distance = 1 - jaccard_of_sizes(*sizes)
        return 1 - (distance if power == 1 else distance**power)

    sums, blocks = run_concurrently(
        sets.sparkSession,
        lambda: OverlapSums(sets),
        lambda: SetBlocks(sets) if add_constant else None,
    )
    points, solve = (
        (blocks.points, blocks.solve) if blocks else (sets.select("set_id", "n"), None)
    )
    kernels = {
        f"power{power}": partial(similarity, power)
        for power in _distance_powers(add_constant)
    }

    def multiply(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
        return sums.of_each(vectors, kernels, **{name: F.col(name) for name in names})

    embedding = scale(
        points, "set_id", multiply, dimensions, add_constant, solve, **options
    )
    return sets.join(embedding.drop("n"), "set_id")


def mds_from_pairs(
    pairs: DataFrame,
    dimensions: int = DIMENSIONS,
    *,
    missing_distance: float = 1.0,
    add_constant: bool = False,
    **options: float,
) -> DataFrame:
    """Embed the endpoints, as ``poi_id``, of distinct (``src``, ``dst``, ``distance``) rows."""
    similarities = {
        f"power{power}": missing_distance**power - F.col("distance") ** power
        for power in _distance_powers(add_constant)
    }
    pairs = as_table(pairs.select("src", "dst", "distance"))
    if 2 * (n_pairs := pairs.count()) > link_blocks.BLOCK_LINKS:
        diagonals = [
            missing_distance**power for power in _distance_powers(add_constant)
        ]
        return _scale_in_blocks(
            pairs, n_pairs, similarities.values(), diagonals, dimensions, **options
        )

    links = symmetrize_edges(pairs)
    self_loops = links.select("src").distinct().select("src", "src", F.lit(0.0))
    links = materialize(links.union(self_loops))
    discard(pairs)
    points = links.filter(F.col("src") == F.col("dst")).select(
        F.col("src").alias("poi_id"), F.lit(1).cast("long").alias("n")
    )
    matrix = BucketedRows(
        links.withColumns(similarities).drop("distance"), "dst", salt_by=F.col("src")
    )

    def multiply(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
        joined = matrix.join(vectors.withColumnRenamed("poi_id", "dst"))
        sums = [
            F.sum(F.col(power) * F.col(name)).alias(power + name)
            for power in similarities
            for name in names
        ]
        return joined.groupBy(F.col("src").alias("poi_id")).agg(*sums)

    return scale(points, "poi_id", multiply, dimensions, add_constant, **options)


def _distance_powers(add_constant: bool) -> tuple[int, ...]:
    return (2, 1) if add_constant else (2,)


def xy_columns() -> list[Column]:
    """Return the first two ``coordinates`` as columns ``x`` and ``y``."""
    return [F.col("coordinates")[0].alias("x"), F.col("coordinates")[1].alias("y")]


class NotConvergedError(RuntimeError):
    """MDS did not reach its tolerance within the iteration limit."""


class _Estimate(NamedTuple):
    """Result of one iteration. The matrices are linear transforms of a point's ``terms``.

    ``candidates`` are the additive constants implied by the smallest eigenvalues, largest first.
    ``axis_error`` measures the residuals of the axes; ``error`` also includes that of the constant.
    """

    constant: float
    candidates: np.ndarray
    error: float
    axis_error: float
    coordinates: np.ndarray
    kept: np.ndarray
    fresh: np.ndarray


def scale(
    points: DataFrame,
    key: str,
    multiply: Product,
    dimensions: int = DIMENSIONS,
    add_constant: bool = False,
    precondition: Preconditioner | None = None,
    *,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Run classical MDS on points weighted by ``n``.

    The result has columns ``key``, ``n``, ``coordinates``, ``features`` and ``added_constant``.

    With m the maximum distance, ``multiply`` applies the matrix of m^2 - distance^2. With
    ``add_constant`` it also applies that of m - distance, and all distances are first increased by
    the smallest constant that makes them Euclidean (Cailliez 1983). The same iterations estimate
    that constant from the smallest eigenvalue, whose slow convergence ``precondition`` can speed up.

    With preconditioning, that eigenvalue retains a residual that grows with the point weights. The
    residual lies along the leading eigenvectors, where it barely affects the constant, so a
    preconditioned search also stops once both the axes and the constant itself have converged.
    """
    n_products = len(_distance_powers(add_constant))
    width = dimensions + _EXTRA_VECTORS * n_products
    names = [f"fresh{index}" for index in range(width)]
    noise = [F.xxhash64(key, F.lit(seed), F.lit(name)) / 2.0**63 for name in names]
    state = _centre_vectors(
        points.withColumn("terms", F.array(F.lit(1.0), *noise)), width
    )
    vector_cols = [
        term.alias(name) for name, term in zip(names, _weighted_last_terms(width))
    ]
    trailing_vectors = (
        F.col("n") * F.col("terms")[width - rank] for rank in range(_EXTRA_VECTORS)
    )
    influence = sum(
        value * value / rank for rank, value in enumerate(trailing_vectors, start=1)
    )

    superseded: list[DataFrame] = []
    candidate_history: list[np.ndarray] = []
    for _ in range(max_iterations):
        images = multiply(state.select(key, *vector_cols), names)
        images = images.select(key, F.array(*images.columns[1:]).alias("images"))
        with_images = state.join(images, key).withColumn(
            "terms", F.concat("terms", "images")
        )
        state = materialize(with_images.drop("images"))
        discard(*superseded)
        superseded = [state]

        estimate = _solve_rayleigh_ritz(
            _compute_gram_matrix(state), width, n_products, dimensions
        )
        if estimate.error <= tolerance or _has_converged(
            estimate, candidate_history, tolerance
        ):
            embedding = state.select(
                key, "n", _times(estimate.coordinates).alias("coordinates")
            )
            return _with_features(embedding, estimate.constant)
        state = state.withColumn(
            "terms", _times(np.hstack([estimate.kept, estimate.fresh]))
        )
        if add_constant and precondition:
            candidate_history.append(estimate.candidates)
            state = precondition(state, _EXTRA_VECTORS, estimate.constant, influence)
            superseded.append(materialize(state))
            state = _centre_vectors(superseded[-1], _EXTRA_VECTORS)
    raise NotConvergedError(f"scaling did not converge in {max_iterations} iterations")


def _scale_in_blocks(
    pairs: DataFrame,
    n_pairs: int,
    similarities: Iterable[Column],
    diagonals: Sequence[float],
    dimensions: int,
    *,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Run a blockwise :func:`scale` on a large persisted pair table, discarding it once read."""
    # A pair with one null endpoint still defines a point, but contributes no similarity.
    has_both_endpoints = F.col("src").isNotNull() & F.col("dst").isNotNull()
    endpoints = {"src": F.coalesce("src", "dst"), "dst": F.coalesce("dst", "src")}
    edges = pairs.withColumns(
        {**endpoints, "distance": F.when(has_both_endpoints, F.col("distance"))}
    )
    edges = edges.dropna(subset="src")
    weights = list(map(F.zeroifnull, similarities))
    dtype = np.float32 if tolerance >= _SINGLE_PRECISION_TOLERANCE else np.float64
    blocks = link_blocks.LinkBlocks(edges, n_pairs, weights, diagonals, dtype)
    discard(pairs)

    width = dimensions + _EXTRA_VECTORS_IN_BLOCKS * len(diagonals)
    state = blocks.random_state(width, seed)
    totals = _compute_block_gram_matrix(state)[0]
    transform = np.eye(1 + width)
    transform[0, 1:] = -totals[1:] / totals[0]
    for _ in range(max_iterations):
        superseded = state
        state = blocks.advance(state, transform, width)
        discard(*set(superseded.tables) - set(state.tables))
        estimate = _solve_rayleigh_ritz(
            _compute_block_gram_matrix(state), width, len(diagonals), dimensions
        )
        if estimate.error <= tolerance:
            embedding = blocks.values(state, estimate.coordinates).toDF(
                "poi_id", "coordinates"
            )
            discard(*state.tables)
            embedding = embedding.select(
                "poi_id", F.lit(1).cast("long").alias("n"), "coordinates"
            )
            return _with_features(embedding, estimate.constant)
        transform = np.hstack([estimate.kept, estimate.fresh])
    raise NotConvergedError(f"scaling did not converge in {max_iterations} iterations")


def _with_features(embedding: DataFrame, constant: float) -> DataFrame:
    features = array_to_vector("coordinates")
    return embedding.withColumns(
        {"features": features, "added_constant": F.lit(constant)}
    )


def _has_converged(
    estimate: _Estimate, history: Sequence[np.ndarray], tolerance: float
) -> bool:
    """Return whether the axes converged and no candidate is projected to exceed the constant."""
    if len(history) <= _CONVERGENCE_WINDOW or estimate.axis_error > tolerance:
        return False
    rate = (
        np.abs(estimate.candidates - history[-_CONVERGENCE_WINDOW])
        / _CONVERGENCE_WINDOW
    )
    extrapolated = np.max(estimate.candidates + _LOOKAHEAD_ITERATIONS * rate)
    return extrapolated - estimate.constant <= tolerance * (1 + estimate.constant)


def _weighted_last_terms(width: int) -> list[Column]:
    return [F.col("n") * F.element_at("terms", index) for index in range(-width, 0)]


def _centre_vectors(state: DataFrame, width: int) -> DataFrame:
    """Subtract the weighted mean from each of the last ``width`` vectors."""
    means = state.agg(
        *(F.sum(term) / F.sum("n") for term in _weighted_last_terms(width))
    ).first()
    padding = F.array_repeat(F.lit(0.0), F.size("terms") - width)
    shifts = F.concat(padding, F.lit([mean or 0.0 for mean in means]))
    return state.withColumn(
        "terms", F.zip_with("terms", shifts, lambda term, shift: term - shift)
    )


def _times(matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(terms: pa.Array) -> pa.Array:
        return as_lists(as_matrix(terms) @ matrix)

    return multiply("terms")


def _compute_gram_matrix(state: DataFrame) -> np.ndarray:
    """Compute the weighted Gram matrix of the terms over all points."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (as_matrix(batch["terms"]), batch["n"].to_numpy()) for batch in batches
        )
        total = sum((terms.T * weights) @ terms for terms, weights in blocks)
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    return _collect_summed_matrix(
        state.mapInArrow(sum_partition, "cell long, value double")
    )


def _compute_block_gram_matrix(state: link_blocks.IterationState) -> np.ndarray:
    return _collect_summed_matrix(
        state.products.select(F.posexplode("products").alias("cell", "value"))
    )


def _collect_summed_matrix(cells: DataFrame) -> np.ndarray:
    values = cells.groupBy("cell").sum("value").toArrow().sort_by("cell")[1].to_numpy()
    return values.reshape(2 * [round(len(values) ** 0.5)])


def _solve_rayleigh_ritz(
    gram: np.ndarray, width: int, n_products: int, dimensions: int
) -> _Estimate:
    """Find the best solution within the span of the current vectors (Rayleigh-Ritz).

    The terms are a constant 1, then the retained vectors and their images, then the new vectors and
    their images. Each vector is represented here as a column of coefficients for those terms.
    """
    terms = np.eye(len(gram))
    n_blocks = 1 + n_products
    intercept, retained, new = np.hsplit(
        terms, [1, max(len(gram) - n_blocks * width, 1)]
    )
    blocks = list(
        map(np.hstack, zip(np.hsplit(retained, n_blocks), np.hsplit(new, n_blocks)))
    )
    basis = _orthonormalize(blocks[0].T @ gram @ blocks[0])
    candidates = np.zeros(_EXTRA_VECTORS)
    if not basis.size:
        return _Estimate(
            0.0, candidates, 0.0, 0.0, np.zeros((len(gram), dimensions)), retained, new
        )

    vectors, *images = (block @ basis for block in blocks)
    image, constant = images[0] / 2, 0.0
    if n_products > 1:
        candidates = _find_singular_constants(
            *(vectors.T @ gram @ block for block in images)
        )
        constant = float(candidates[0])
        image = image + constant * images[1] + constant**2 / 2 * vectors
    eigvals, eigvecs = np.linalg.eigh(vectors.T @ gram @ image)
    # The largest eigenvalues give the axes. The smallest, which the constant shifts to 0, is last.
    ranking = np.arange(len(eigvals))[::-1]
    n_largest = dimensions + (width - dimensions) // n_products
    selected = np.delete(
        ranking, slice(n_largest, max(len(eigvals) - width, 0) + n_largest)
    )
    eigvals, eigvecs, spectral_radius = (
        eigvals[selected],
        eigvecs[:, selected],
        np.abs(eigvals).max() or 1.0,
    )

    residuals = image @ eigvecs - vectors @ eigvecs * eigvals
    residuals -= intercept * (gram[0] @ residuals / gram[0, 0])
    residual_norms = np.sqrt(np.abs(np.sum(residuals * (gram @ residuals), axis=0)))
    error = axis_error = residual_norms[:dimensions].max() / max(
        spectral_radius, _NOISE_THRESHOLD
    )
    if n_products > 1:
        error = max(error, 2 * residual_norms[-1] / (1 + constant) ** 2)

    axis_scales = np.sqrt(
        np.where(
            eigvals > _NOISE_THRESHOLD * max(spectral_radius, _NOISE_THRESHOLD),
            eigvals,
            0.0,
        )
    )
    ritz_vectors = _pad_columns(basis @ eigvecs, width)
    directions = ritz_vectors * (np.arange(len(ritz_vectors)) >= width)[:, np.newaxis]
    return _Estimate(
        constant,
        candidates,
        error,
        axis_error,
        coordinates=_pad_columns(vectors @ eigvecs * axis_scales, dimensions),
        kept=np.hstack(
            [
                intercept,
                *(block @ np.hstack([ritz_vectors, directions]) for block in blocks),
            ]
        ),
        fresh=_pad_columns(residuals / spectral_radius, width),
    )


def _pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width)))[:, :width]


def _orthonormalize(gram: np.ndarray) -> np.ndarray:
    """Return orthonormal basis coefficients, dropping near-zero and linearly dependent vectors."""
    norms = np.sqrt(gram.diagonal())
    inv_norms = np.divide(
        1, norms, out=np.zeros_like(norms), where=norms > _NOISE_THRESHOLD
    )
    eigvals, eigvecs = np.linalg.eigh(gram * np.outer(inv_norms, inv_norms))
    return (
        inv_norms[:, np.newaxis]
        * eigvecs[:, eigvals > _NOISE_THRESHOLD]
        / np.sqrt(eigvals[eigvals > _NOISE_THRESHOLD])
    )


def _find_singular_constants(squared: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """Return the largest few c that make ``squared + 2 c linear + c^2`` singular, or else 0."""
    identity = np.eye(len(linear))
    roots = np.linalg.eigvals(
        np.block([[0 * identity, identity], [-squared, -2 * linear]])
    )
    real_roots = np.append(
        roots.real[np.abs(roots.imag) < _NOISE_THRESHOLD], np.zeros(_EXTRA_VECTORS)
    )
    return np.sort(real_roots)[::-1][:_EXTRA_VECTORS]
