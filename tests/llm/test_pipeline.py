import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.failures import losing_executors
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_prose,
)
from tillhouse.session import materialize

BANNER = "Subscribe to the newsletter and never miss a story again"


def write_documents(spark, data_dir, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_stages_produce_expected_output_under_executor_loss(spark, tmp_path):
    # The email address is synthetic test data.
    rows = [
        *edge_case_documents(),
        *((i, f"{generate_prose(i, 80)}\n{BANNER}") for i in range(6)),
        (10, generate_prose("original", 300)),
        (11, replace_random_words(generate_prose("original", 300), 1, 2)),
        (12, f"{generate_prose('private', 60)} jo@example.com"),
        (13, generate_prose("junk", 60).replace(" ", " ### ")),
    ]
    docs = source_df = write_documents(spark, tmp_path, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        with losing_executors(spark, seconds=0.5):
            docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == source_df.dtypes

    output_rows = docs.collect()
    expected_ids = [0, 1, 2, 3, 4, 5, 10, 12, -6, -8, -9, -9, None, 2**63 - 1]
    assert sorted((row.doc_id for row in output_rows), key=str) == sorted(
        expected_ids, key=str
    )
    assert [row.doc_id for row in output_rows if BANNER in row.text] == [5]
    assert all(
        "example.com" not in row.text and row.n_chars == len(row.text)
        for row in output_rows
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert pieces_df.filter("piece = 0").count() == len(expected_ids)


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], []),
        ([(1, None), (2, generate_prose(2, 50)), (3, generate_prose(2, 50))], [2]),
    ],
)
def test_run_packs_filtered_and_deduplicated_documents(spark, tmp_path, rows, packed):
    write_documents(spark, tmp_path, rows)
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == packed
