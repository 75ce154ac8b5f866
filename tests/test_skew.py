"""Check that the skew helpers match the plain operations and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from poiscape.operators import graphs, skew
from poiscape.workspace import as_table
from tests.support import (
    NO_BROADCAST_OR_AQE,
    assert_same_rows,
    make_df,
    sql_settings,
    collect_tuples,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_skewed_df(spark, n_rows, value_col):
    """Build a DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, n_rows, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {value_col}")


def get_max_partition_fraction(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "broadcast_keys", [100, 0], ids=["few hot keys", "too many to broadcast"]
)
def test_tiled_join_matches_plain_join(spark, crowded, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    left = make_skewed_df(spark, 200, "a")
    right = make_skewed_df(spark, 40, "b")
    left = left.union(left)
    assert_same_rows(
        skew.tiled_join(left, right, ["key"]), collect_tuples(left.join(right, "key"))
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    joined = skew.tiled_join(
        make_skewed_df(spark, 9_000, "a"), make_skewed_df(spark, 9_000, "b"), ["key"]
    )
    assert get_max_partition_fraction(joined) < 0.3


def test_non_broadcast_lookup_splits_skewed_partition(spark):
    df = make_skewed_df(spark, 300_000, "a").withColumn(
        "payload", F.sha2(F.col("a").cast("string"), 256)
    )
    small_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with sql_settings(spark, small_cluster_conf):
        joined = skew.lookup(df, df.groupBy("key").count(), ["key"])
        assert (
            get_max_partition_fraction(
                joined.filter(F.length("payload") + F.col("count") > 0)
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_salts_hot_and_null_keys_without_aqe(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "SALT_ROWS", 400)
    keys = [(0, None, i)[i % 3] for i in range(30_000)]
    df = make_df(spark, "a long, key int", enumerate(keys)).repartition(64)
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with sql_settings(spark, NO_BROADCAST_OR_AQE):
        joined = skew.lookup(df, lookup_df, ["key"], how)
        actual = joined.withColumn("task", F.spark_partition_id()).toArrow()
    matched = [
        (a, key, -key) for a, key in enumerate(keys) if key is not None and key % 2 == 0
    ]
    unmatched = [(a, key, None) for a, key in enumerate(keys) if key is None or key % 2]
    expected = {"left": matched + unmatched, "left_anti": unmatched}.get(how, matched)
    assert_same_rows(
        actual.drop_columns("task"), [row[: len(joined.columns)] for row in expected]
    )
    assert max(Counter(actual["task"].to_pylist()).values()) < 0.3 * len(expected)


def test_row_index_follows_sort_order_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 2_000)
    with sql_settings(spark, NO_COALESCING):
        indexed = skew.with_row_index(
            make_df(spark, "value long", zip(values)), ["value"]
        )
    assert indexed.rdd.getNumPartitions() > 1
    assert_same_rows(indexed.select("position", "value"), enumerate(sorted(values)))


def test_next_row_crosses_block_boundaries_but_not_groups(spark, crowded):
    df = spark.range(100).selectExpr("id div 35 AS user", "id AS time")
    actual = skew.with_next_row(df, ["user"], ["time"]).select("time", "next.time")
    assert_same_rows(
        actual.toDF("a", "b"), [(t, t + 1) for t in range(99) if t not in (34, 69)]
    )


def test_connected_components_converge_over_multiple_passes_with_small_batches(
    spark, monkeypatch
):
    ids = random.Random(2).sample(range(-(2**61), 2**61), 900)
    chain = ids[:600]
    star = ids[600:800]
    pairs = ids[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], x) for x in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    monkeypatch.setattr(graphs, "BATCHES_PER_MERGE", 1)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        components = graphs.connected_components(
            make_df(spark, "src long, dst long", edges)
        )
    groups = components.groupBy("component").agg(F.sort_array(F.collect_list("vertex")))
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert_same_rows(groups.drop("component"), [(sorted(group),) for group in expected])


def test_salted_and_bucketed_joins_match_plain_join_and_spread_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SALT_ROWS", 100)
    df = make_skewed_df(spark, 60_000, "a").repartition(64)
    lookup_df = as_table(df.groupBy("key").count())
    with sql_settings(
        spark, NO_COALESCING | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plain_join = df.join(lookup_df, "key")
        assert get_max_partition_fraction(plain_join) > 1 / 3
        bucketed = skew.BucketedRows(df, "key", salt_by=F.col("a"))
        for joined in (
            skew.salted_lookup(df, lookup_df, "key"),
            bucketed.join(lookup_df),
        ):
            assert joined.select(plain_join.columns).toArrow().sort_by(
                "a"
            ).to_pydict() == (plain_join.toArrow().sort_by("a").to_pydict())
            assert get_max_partition_fraction(joined) < 0.2
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
