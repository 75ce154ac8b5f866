import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from poiscape.llm.pieces import PIECE_MODEL, decode_pieces
from poiscape.workspace import as_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_TEXT = generate_prose(50, 30)
# Fake credential for testing.
SECRET = "Zx81Lq0PmA7vTt52"
ROWS = [
    (1, generate_prose(1, 200)),
    (1, generate_prose(1, 200)),
    (2, generate_prose(1, 200).replace(" ", "\n", 3)),
    (3, generate_prose(3, 20_000)),
    (4, generate_prose(3, 20_000) + " and more"),
    (5, "buy now " * 60),
    (6, None),
    (7, ""),
    (8, f"{generate_prose(8, 500)} {BENCHMARK_TEXT}"),
    (9, f"{generate_prose(9, 100)} password={SECRET}"),
    (None, generate_prose(10, 100)),
]


def write_tables(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = input_df = write_tables(spark, tmp_path, ROWS)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = as_table(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        rows = docs_df.collect()
        assert all(row.n_chars == len(row.text) and row.key == "key" for row in rows)
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in rows))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 8, 9],
        [0, 1, 3, 8, 9],
        [0, 1, 3, 9],
        [0, 1, 3, 9],
    ]


@pytest.mark.parametrize("number, n_rows", list(enumerate([8, 8, 14, 14, 14])))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, number, n_rows
):
    docs_df = write_tables(spark, tmp_path, EDGE_CASE_ROWS)
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, str(tmp_path))
    assert len(result_df.collect()) == n_rows
    assert result_df.dtypes == docs_df.dtypes or number == 4


@pytest.mark.parametrize("rows", [ROWS, []], ids=["some", "none"])
def test_pipeline_output_decodes_to_cleaned_corpus(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), get_tokenizer_path(PIECE_MODEL)
    )
    expected = {
        (i, text.replace(SECRET, "[REDACTED]"))
        for i, text in rows
        if i in (None, 1, 3, 9)
    }
    assert_same_rows(decoded_df, expected)
