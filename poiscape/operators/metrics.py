"""Score clusterings against classes. Without other ground truth, a POI's class is its set label.

All scores are aggregated from the *cells* of a contingency table, which hold the item count ``n``
for each ``cluster_id`` and ``label``. Item pairs are never enumerated. ``group_cols`` names the
columns that identify a clustering, so any number of clusterings can be scored at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import format_category_set
from poiscape.operators.skew import lookup, tiled_join
from poiscape.workspace import materialize

# Weight of recall relative to precision in the F-score.
BETA = 1.5
RUN_KEY = ("run_name",)


def build_contingency_table(
    members: DataFrame, group_cols: Sequence[str] = RUN_KEY, weight: Column | int = 1
) -> DataFrame:
    """Count members by ``cluster_id`` and set label. Each row counts as ``weight`` members."""
    label = format_category_set(F.col("categories")).alias("label")
    return members.groupBy(*group_cols, "cluster_id", label).agg(
        F.sum(F.lit(weight)).alias("n")
    )


def with_marginal_totals(
    cells: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add the marginal totals ``cluster_size``, ``label_total`` and ``n_pois`` to each cell."""
    table = cells = materialize(cells)
    marginals = {
        "cluster_size": [*group_cols, "cluster_id"],
        "label_total": [*group_cols, "label"],
        "n_pois": group_cols,
    }
    for name, keys in marginals.items():
        table = lookup(table, cells.groupBy(*keys).agg(F.sum("n").alias(name)), keys)
    return table


def _pair_count(count: Column) -> Column:
    """Return ``count`` choose 2 as a decimal, since a long overflows at 4.3 billion items."""
    decimal_count = count.cast("decimal(16, 0)")
    return (decimal_count * (decimal_count - 1) / 2).cast("decimal(32, 0)")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _f_score(beta: float) -> Column:
    tp, fp, fn = (F.col(name).cast("double") for name in ("tp", "fp", "fn"))
    weighted_tp = (1 + beta**2) * tp
    return F.when(tp > 0, weighted_tp / (weighted_tp + beta**2 * fn + fp))


def compute_scores(
    cells: DataFrame, group_cols: Sequence[str] = RUN_KEY, beta: float = BETA
) -> DataFrame:
    """Compute all scores for each clustering. Select the ones you need; Spark prunes the rest.

    * ``n_pois``, ``n_clusters``, ``n_majority`` and ``purity``;
    * ``cluster_entropy``, ``label_entropy``, ``mutual_information`` (in nats) and ``nmi``, which
      is normalized by the arithmetic mean of the entropies and is 1 if both are 0;
    * the pair counts ``tp``, ``fp``, ``fn`` and ``tn`` as exact decimals, ``rand_index``,
      ``pair_precision``, ``pair_recall`` and ``f_score``. Ratios over zero pairs are null.
    """
    purity = {"purity": F.col("n_majority") / F.col("n_pois")}
    ratios = purity | _information_scores() | _pair_scores(beta)
    return _aggregate_cells(cells, group_cols).withColumns(ratios).drop("joint_entropy")


def _aggregate_cells(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate counts and entropies from the cells and both marginals, without a join."""
    n = F.col("n")
    size = F.col("size")
    is_cluster = F.col("is_cluster")
    marginals = cells.groupingSets(
        [[*group_cols, "cluster_id"], [*group_cols, "label"]],
        *group_cols,
        "cluster_id",
        "label",
    ).agg(
        (F.grouping("label") == 1).alias("is_cluster"),
        F.sum(n).alias("size"),
        F.max(n).alias("largest"),
        F.sum(_pair_count(n)).alias("cell_pairs"),
        F.sum(n * F.log(n)).alias("cell_logs"),
    )

    def sum_over_clusters(value: Column) -> Column:
        return F.sum(F.when(is_cluster, value))

    def sum_over_labels(value: Column) -> Column:
        return F.sum(F.when(~is_cluster, value))

    total = sum_over_clusters(size)
    tp = sum_over_clusters(F.col("cell_pairs"))

    def entropy(sum_n_log_n: Column, n_groups: Column) -> Column:
        return F.when(n_groups > 1, F.log(total) - sum_n_log_n / total).otherwise(0.0)

    n_clusters = F.count_if(is_cluster)
    n_labels = F.count_if(~is_cluster)
    return marginals.groupBy(*group_cols).agg(
        total.alias("n_pois"),
        n_clusters.alias("n_clusters"),
        sum_over_clusters(F.col("largest")).alias("n_majority"),
        entropy(sum_over_clusters(size * F.log(size)), n_clusters).alias(
            "cluster_entropy"
        ),
        entropy(sum_over_labels(size * F.log(size)), n_labels).alias("label_entropy"),
        (F.log(total) - sum_over_clusters(F.col("cell_logs")) / total).alias(
            "joint_entropy"
        ),
        tp.alias("tp"),
        (sum_over_clusters(_pair_count(size)) - tp).alias("fp"),
        (sum_over_labels(_pair_count(size)) - tp).alias("fn"),
    )


def _information_scores() -> dict[str, Column]:
    entropy_sum = F.col("cluster_entropy") + F.col("label_entropy")
    upper_bound = F.least("cluster_entropy", "label_entropy")
    mutual_info = F.least(
        F.greatest(entropy_sum - F.col("joint_entropy"), F.lit(0.0)), upper_bound
    )
    return {
        "mutual_information": mutual_info,
        "nmi": F.when(entropy_sum > 0, 2 * mutual_info / entropy_sum).otherwise(1.0),
    }


def _pair_scores(beta: float) -> dict[str, Column]:
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    n_pairs = _pair_count(F.col("n_pois"))
    return {
        "tn": n_pairs - tp - fp - fn,
        "rand_index": _safe_divide(n_pairs - fp - fn, n_pairs),
        "pair_precision": _safe_divide(tp, tp + fp),
        "pair_recall": _safe_divide(tp, tp + fn),
        "f_score": _f_score(beta),
    }


def majority_f_score(
    cells: DataFrame, group_cols: Sequence[str] = RUN_KEY, beta: float = BETA
) -> DataFrame:
    """Compute a more lenient ``f_score``, with its ``tp``, ``fp`` and ``fn``.

    A same-class pair split across two clusters is a false negative only if its class is the most
    frequent in at least one of them, with ties broken by the smallest label. A class's false
    negatives are therefore all its split pairs minus those between its non-majority cells.
    """
    n, is_majority = F.col("n"), F.col("leads")
    cells = materialize(cells)
    top_cell = F.min(F.struct((-n).alias("deficit"), "label"))
    majority_cells = cells.groupBy(*group_cols, "cluster_id").agg(
        top_cell["label"].alias("label"),
        (-top_cell["deficit"]).alias("n"),
        F.lit(True).alias("leads"),
        _pair_count(F.sum(n)).alias("together"),
    )

    def sum_all(value: Column) -> Column:
        return F.sum(F.when(is_majority.isNull(), value))

    def sum_non_majority(value: Column) -> Column:
        return F.sum(F.when(is_majority, -value).otherwise(value))

    split_pairs, non_majority_split_pairs = (
        _pair_count(sum_func(n)) - sum_func(_pair_count(n))
        for sum_func in (sum_all, sum_non_majority)
    )
    class_counts = (
        cells.unionByName(majority_cells, allowMissingColumns=True)
        .groupBy(*group_cols, "label")
        .agg(
            sum_all(_pair_count(n)).alias("tp"),
            F.sum("together").alias("together"),
            (split_pairs - non_majority_split_pairs).alias("fn"),
        )
    )
    counts = class_counts.groupBy(*group_cols).agg(
        F.sum("tp").alias("tp"),
        (F.sum("together") - F.sum("tp")).alias("fp"),
        F.sum("fn").alias("fn"),
    )
    return counts.withColumn("f_score", _f_score(beta))


def compute_run_agreement(members: DataFrame) -> DataFrame:
    """Compare every pair of runs on their shared members using :func:`compute_scores`.

    Cost scales with the number of members times the number of runs each one appears in.
    """
    assignments = materialize(members.select("poi_id", "run_name", "cluster_id"))
    left = assignments.toDF("poi_id", "run_a", "cluster_id")
    right = assignments.toDF("poi_id", "run_b", "label")
    group_cols = ["run_a", "run_b"]
    shared = tiled_join(left, right, ["poi_id"]).filter(F.col("run_a") < F.col("run_b"))
    return compute_scores(
        shared.groupBy(*group_cols, "cluster_id", "label").agg(F.count("*").alias("n")),
        group_cols,
    )
