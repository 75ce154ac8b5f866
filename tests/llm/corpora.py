"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.task_files import create_file
from tests.support import make_df

Row = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key row words hash count position fingerprint shard slot first rank masked".split()
)


def generate_prose(seed: int, n_words: int, kinds: int = 5_000) -> str:
    """Generate text that passes the quality filters and shares no passage across seeds."""
    rng = random.Random(seed)
    letters = str.maketrans("0123456789", "taeolnisru")
    words = (
        str(10_000 + rng.randrange(kinds)).translate(letters) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "and"]) if i % 9 == 4 else w for i, w in enumerate(words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS: list[Row] = [
    (-7, generate_prose(1, 80)),
    (0, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r "),
    (3, "One"),
    (4, "ÉTÉ Été\u00a0été\u2003x \x1c \x85 😀 e\u0301 \x00 ΟΔΟΣ İ"),
    (5, generate_prose(1, 80)),
    (5, generate_prose(1, 80)),
    (6, generate_prose(2, 70)),
    (6, generate_prose(2, 70) + "\n" + generate_prose(3, 60)),
    (None, generate_prose(2, 70)),
    (None, generate_prose(4, 90)),
    (None, None),
    (2**62, generate_prose(5, 30_000) + "\r\n" + generate_prose(1, 80)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that have conflicting or dotted names."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*arrow_table.to_pydict().values()))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_flaky_create_file(marker_dir: Path) -> Callable:
    """Return a ``create_file`` that commits a corrupt file and fails on a task's first attempt."""

    @contextmanager
    def flaky_create_file(directory: str, name: str):
        task_context = TaskContext.get()
        if task_context and task_context.attemptNumber() == 0:
            with create_file(directory, name) as file:
                file.write(b"made-up rubbish")
            (marker_dir / f"lost-{name}").touch()
            raise OSError("the executor is lost")
        with create_file(directory, name) as file:
            yield file

    return flaky_create_file
