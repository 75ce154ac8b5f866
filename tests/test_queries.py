"""Tests comparing each exact query with its reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from poiscape.plans import clustering, clusters, mobility, rdf, sites
from tests.awkward import write_tables
from tests.support import assert_same_rows, everything_crowded, run_sql
from tests.twins import REFERENCE_SQL

QUERIES_WITHOUT_SQL = [
    rdf.approx_graph_profile,
    mobility.approx_dwell_quantiles,
    clustering.category_word_vectors,
    clustering.encode_word2vec,
    clustering.mds_from_pairs,
    clustering.kmeans_vectors,
    clustering.kmeans_choose_k,
    clustering.pic_pair_graph,
    clustering.kmeans_pair_graph,
    clustering.compare_clusterings,
    clustering.cluster_dumps_to_csv,
    clustering.export_poi_features,
    clusters.venue_silhouettes,
    rdf.validate_facts,
    sites.advise_sites_from_dumps,
    sites.predict_site_footfall,
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@contextmanager
def started(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Run a test class's selected queries concurrently, as one query leaves most cores idle."""
    items = [item for item in request.session.items if item.cls is request.cls]
    queries = [item.callspec.params["query"] for item in items]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def plans_checked(spark: SparkSession) -> Iterator[None]:
    """Fail a query if its final or intermediate physical plans contain an unscalable operator."""

    def with_plan_check(action: Callable, get_df: Callable[..., DataFrame]) -> Callable:
        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            assert not [name for name in UNSCALABLE_OPERATORS if name in plan], plan
            return action(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                df_class, name, with_plan_check(getattr(df_class, name), lambda df: df)
            )
        for name in ("parquet", "save"):
            action = with_plan_check(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, action)
        yield


@pytest.fixture(scope="class")
def on_sample(request, spark, sample_dir):
    with plans_checked(spark), started(request, spark, sample_dir) as results:
        yield results


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_dir):
    with (
        everything_crowded(),
        plans_checked(spark),
        started(request, spark, awkward_dir) as results,
    ):
        yield results


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_dir):
    with started(request, spark, empty_dir) as results:
        yield results


class TestSampleData:
    @parametrize_queries(REFERENCE_SQL)
    def test_matches_sql(self, query, on_sample, sample_dir):
        expected = run_sql(sample_dir, REFERENCE_SQL[query])
        assert expected.num_rows > 0
        assert_same_rows(on_sample[query].result(), expected)


class TestAwkwardDataWithHotKeys:
    @parametrize_queries(REFERENCE_SQL)
    def test_matches_sql(self, query, on_awkward, awkward_dir):
        expected = run_sql(awkward_dir, REFERENCE_SQL[query])
        assert expected.num_rows > 0
        assert_same_rows(on_awkward[query].result(), expected)


class TestEmptyTables:
    @parametrize_queries(REFERENCE_SQL)
    def test_matches_sql(self, query, on_empty, empty_dir):
        assert_same_rows(
            on_empty[query].result(), run_sql(empty_dir, REFERENCE_SQL[query])
        )

    @parametrize_queries(QUERIES_WITHOUT_SQL)
    def test_returns_no_rows(self, query, on_empty):
        assert on_empty[query].result().num_rows == 0
