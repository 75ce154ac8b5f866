"""Word2Vec embeddings for labels, treating each POI's category set as one sentence.

The model is skip-gram with negative sampling (Mikolov et al. 2013). Its objective depends on the
sentences only through pairwise label co-occurrence counts (Levy and Goldberg 2014). Spark
aggregates these counts over all POIs, so the training cost is independent of the number of POIs.

The counts are partitioned into tiles of bounded size. In each pass, a task trains the vectors of
one tile, and a label that occurs in several tiles gets the weighted mean of its vectors. The model
stays distributed throughout, so the vocabulary can be of any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.vectors import as_lists, as_matrix, mean_vector
from poiscape.operators.encoders import SEED
from poiscape.operators.skew import salted_lookup
from poiscape.workspace import as_table, discard

# Approximate number of distinct label pairs per tile.
TILE_PAIRS = 250_000

# Maximum number of a tile's contexts drawn as negative samples per step, shared by all its words.
_NOISE_CONTEXTS = 512
# The negative sampling distribution is proportional to label frequency raised to this power.
_NOISE_POWER = 0.75


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters, independent of the input data and the cluster.

    A label's contexts are up to ``window`` other labels in its set, which covers most sets in full.
    Each pair has ``negatives`` negative samples. A pass runs ``steps`` Adam updates on every tile.
    """

    size: int = 100
    window: int = 10
    negatives: int = 5
    passes: int = 2
    steps: int = 25
    step_size: float = 0.05
    seed: int = SEED


class LabelVectors:
    """Label embeddings trained on materialized category sets, each representing ``n`` POIs.

    A label's embedding is the mean of its word and context vectors. A label that never co-occurs
    with another keeps its random initial vector.
    """

    def __init__(
        self, sets: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> None:
        self._size = config.size
        pairs = as_table(count_co_occurrences(sets, config.window))
        trained = (
            _train_vectors(pairs, config)
            .groupBy("label")
            .agg(self._mean().alias("vector"))
        )
        exploded = sets.select("n", F.explode("categories").alias("label"))
        labels = exploded.groupBy("label").agg(
            F.sum("n").alias("n_venues"), F.count("*").alias("count")
        )
        vector = F.coalesce("vector", _random_vector(config, F.col("label")))
        self._table = as_table(
            labels.join(trained, "label", "left").withColumn("vector", vector)
        )
        discard(pairs)

    def _mean(self) -> Column:
        return mean_vector("vector", self._size)

    def encode(self, sets: DataFrame) -> DataFrame:
        """Add ``features`` to distinct sets: the mean embedding of their in-vocabulary labels."""
        exploded = sets.withColumn("label", F.explode("categories"))
        embedded = salted_lookup(exploded, self._table, "label")
        return embedded.groupBy(*sets.columns).agg(
            array_to_vector(self._mean()).alias("features")
        )

    def table(self) -> DataFrame:
        """Return each ``label`` with its venue count ``n_venues`` and its ``vector``."""
        return self._table.drop("count")


def count_co_occurrences(sets: DataFrame, window: int) -> DataFrame:
    """Return the POI count ``n`` for each ``word`` and ``context`` pair.

    Sets are unordered, so their labels are permuted by hash. A label's contexts are the labels
    that follow it in a circular window.
    """
    size, index = F.size("categories"), F.col("place")
    sort_keys = F.transform("categories", lambda label: F.xxhash64(label, "set_id"))
    permuted = F.sort_array(F.arrays_zip(sort_keys, "categories"))["categories"]
    sentences = sets.filter(size > 1).select(
        "n", size.alias("size"), permuted.alias("ring")
    )
    offsets = F.sequence(F.lit(1), F.least(F.col("size") - 1, F.lit(window)))
    contexts = F.transform(
        offsets, lambda offset: F.col("ring")[(index + offset) % F.col("size")]
    )
    return (
        sentences.select("*", F.posexplode("ring").alias("place", "word"))
        .select("n", "word", F.explode(contexts).alias("context"))
        .groupBy("word", "context")
        .agg(F.sum("n").alias("n"))
    )


def _random_vector(config: TrainingConfig, *seeds: Column) -> Column:
    scale = 1 / math.sqrt(config.size) / 2**63
    indices = F.sequence(F.lit(1), F.lit(config.size))
    return F.transform(
        indices, lambda i: F.xxhash64(*seeds, i, F.lit(config.seed)) * scale
    )


def _train_vectors(pairs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Train a word and a context ``vector`` for each ``label``, distinguished by ``is_word``."""
    grid_size = math.ceil(math.sqrt(pairs.count() / TILE_PAIRS)) or 1
    row, column = (F.pmod(F.xxhash64(name), grid_size) for name in ("word", "context"))
    tiled = pairs.withColumn("tile", row * grid_size + column)

    roles = F.stack(F.lit(2), "word", F.lit(True), "context", F.lit(False))
    tile_labels = (
        tiled.select("tile", roles).distinct().toDF("tile", "label", "is_word")
    )
    replicas = tile_labels.withColumn(
        "vector", _random_vector(config, F.col("label"), F.col("is_word"))
    )
    schema = (
        "tile long, label string, is_word boolean, vector array<double>, weight double"
    )
    for _ in range(config.passes):
        tiles = replicas.groupBy("tile").cogroup(tiled.groupBy("tile"))
        trained = tiles.applyInArrow(
            lambda vectors, counts: _train_tile(vectors, counts, config), schema
        )
        model = trained.groupBy("label", "is_word").agg(
            F.collect_list("tile").alias("tiles"),
            mean_vector("vector", config.size, F.col("weight")).alias("vector"),
        )
        replicas = model.select(
            F.explode("tiles").alias("tile"), "label", "is_word", "vector"
        )
    return model


def _train_tile(model: pa.Table, pairs: pa.Table, config: TrainingConfig) -> pa.Table:
    """Maximise the objective on one tile with Adam, and add each vector's ``weight`` in it."""
    model = model.sort_by([("is_word", "descending"), ("label", "ascending")])
    pairs = pairs.sort_by([("word", "ascending"), ("context", "ascending")])
    n_words = pc.sum(model["is_word"]).as_py()
    labels = model["label"].combine_chunks()
    objective = SkipGram(
        pc.index_in(pairs["word"], labels[:n_words]).to_numpy(),
        pc.index_in(pairs["context"], labels[n_words:]).to_numpy(),
        pairs["n"].to_numpy(),
        config.negatives,
    )
    vectors = as_matrix(model["vector"]).astype(np.float32)
    rng = np.random.default_rng(config.seed)
    moment1 = 0
    moment2 = 0
    for step in range(1, config.steps + 1):
        negative_ids = rng.permutation(len(labels) - n_words)[:_NOISE_CONTEXTS]
        grad = objective.gradient(vectors[:n_words], vectors[n_words:], negative_ids)
        # Adam decay rates from Kingma and Ba 2015.
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        step_size = config.step_size * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        vectors += step_size * moment1 / (np.sqrt(moment2) + 1e-9)
    trained = model.drop_columns("vector").append_column(
        "vector", as_lists(vectors.astype(float))
    )
    return trained.append_column("weight", pa.array(objective.weights))


class SkipGram:
    """The skip-gram objective with negative sampling.

    It is the sum over pairs of n * (log sigmoid(w.c) + negatives * E[log sigmoid(-w.noise)]).
    """

    def __init__(
        self,
        words: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        negatives: int,
    ) -> None:
        self._words = words
        self._contexts = contexts
        self._counts = counts.astype(np.float32)
        word_counts = np.bincount(words, counts)
        context_counts = np.bincount(contexts, counts)
        self.weights = np.concatenate([word_counts, context_counts])
        self._draws = negatives * word_counts
        self._noise_shares = (
            context_counts**_NOISE_POWER / (context_counts**_NOISE_POWER).sum()
        )

    def gradient(
        self, words: np.ndarray, contexts: np.ndarray, negative_ids: np.ndarray
    ) -> np.ndarray:
        """Return each vector's gradient divided by its weight, for words and then contexts.

        The negative term over all contexts is estimated from those in ``negative_ids``.
        """
        word_vecs = words[self._words]
        context_vecs = contexts[self._contexts]
        pos_coef = (
            self._counts * _sigmoid(-np.einsum("ij,ij->i", word_vecs, context_vecs))
        )[:, np.newaxis]
        grads = _sum_by_group(self._words, pos_coef * context_vecs), _sum_by_group(
            self._contexts, pos_coef * word_vecs
        )

        expected = np.outer(
            self._draws,
            self._noise_shares[negative_ids] * len(contexts) / len(negative_ids),
        )
        neg_coef = expected.astype(np.float32) * _sigmoid(
            words @ contexts[negative_ids].T
        )
        grads[0][:] -= neg_coef @ contexts[negative_ids]
        grads[1][negative_ids] -= neg_coef.T @ words
        return np.vstack(grads) / self.weights[:, np.newaxis]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the rows in each group. Group ids must be contiguous and start at 0."""
    order = group_ids.argsort(kind="stable")
    group_indices = np.split(order, np.bincount(group_ids).cumsum()[:-1])
    return np.stack([rows[indices].sum(axis=0) for indices in group_indices])
