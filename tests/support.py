"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poiscape.operators import overlaps, point_tree, skew, visit_pairs
from poiscape.sources import cluster_json
from poiscape.sources.tables import SCHEMAS

# Disable auto-broadcast joins and AQE so Spark cannot avoid shuffles or mitigate skew on its own.
NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@contextmanager
def everything_crowded() -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the hot-key code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "TILE_PAIRS", 50)
        patch.setattr(skew, "SALT_ROWS", 20)
        patch.setattr(skew, "BLOCK_ROWS", 7)
        patch.setattr(skew, "_is_broadcast", lambda _: False)
        patch.setattr(point_tree, "LEAF_POINTS", 4)
        patch.setattr(visit_pairs, "BUSY_VISITS", 50)
        patch.setattr(visit_pairs, "MANY_PLACES", 5)
        patch.setattr(overlaps, "NARROW_LABELS", 3)
        patch.setattr(overlaps, "PAIRED_LABELS", 5)
        patch.setattr(cluster_json, "PAGE_ENTRIES", 5)
        yield


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Collect shuffle records written per exchange by checkpoint and toArrow calls in the block."""
    counts: list[int] = []

    def collect_shuffle_metrics(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_shuffle_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_shuffle_metrics(node.plan())
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        for index in range(node.children().size()):
            collect_shuffle_metrics(node.children().apply(index))

    def instrument_action(action):
        def wrapper(df, *args):
            result = action(df, *args)
            collect_shuffle_metrics(df._jdf.queryExecution().executedPlan())
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                dataframe_cls, name, instrument_action(getattr(dataframe_cls, name))
            )
        with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            yield counts


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files under a directory, in path order."""
    texts = (path.read_bytes().decode() for path in sorted(output_dir.rglob("part-*")))
    return [line for text in texts for line in text.split("\n")[:-1]]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""

    def normalize_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [column.to_pylist() for column in table.columns]
    return [tuple(map(normalize_timestamp, row)) for row in zip(*columns)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.10g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
        expected = collect_tuples(expected)
    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def haversine(
    start: Sequence[float], end: Sequence[float], radius: float = 6_371_000
) -> float:
    """Return the great-circle distance in metres between two (lat, lon) points."""
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(start, end, strict=True)
    )
    scale = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    return (
        2
        * radius
        * math.asin(math.sqrt(min(1.0, sin_half_dlat**2 + scale * sin_half_dlon**2)))
    )
