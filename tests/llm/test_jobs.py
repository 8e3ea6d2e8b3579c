import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, read_rows, collect_rows
from tillhouse.llm import jobs, sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.rule_verdicts, sql.QUALITY_RULES_SQL),
        (jobs.embedding_components, sql.EMBEDDING_COMPONENTS_SQL),
        (jobs.repeated_lines, sql.REPEATED_LINES_SQL),
    ],
    ids=["rules", "embeddings", "lines"],
)
def test_job_matches_reference_sql(spark, larger_sample_dir, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.register(
            table, pq.read_table(f"{larger_sample_dir}/{table}.parquet")
        )
    result = connection.sql(statement)
    expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(job(spark, larger_sample_dir), expected)


@pytest.mark.parametrize(
    ("job", "finding"),
    [
        (
            jobs.license_labels,
            "base_labels = 'mit' AND n_base = 1 AND first_word = last_word",
        ),
        (jobs.dropout_encodings, "lossless AND n_tokens > 1000"),
        (
            jobs.repeated_substrings,
            "n_removed = n_bytes AND kept_sha256 = sha2('', 256)",
        ),
        (jobs.surrogate_texts, "n_replaced > 0 AND text NOT LIKE '%example.com%'"),
        (jobs.near_duplicates, "NOT kept AND class_id < doc_id"),
    ],
)
def test_job_returns_one_row_per_document_and_flags_a_minority(
    spark, sample_dir, job, finding
):
    rows = collect_rows(
        job(spark, sample_dir).selectExpr("doc_id", f"{finding} AS found")
    )
    doc_ids = [row["doc_id"] for row in read_rows(sample_dir, "documents")]
    assert sorted(row["doc_id"] for row in rows) == sorted(doc_ids)
    assert 0 < sum(bool(row["found"]) for row in rows) < len(doc_ids) / 2


def test_predicts_quality_of_held_out_documents(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(larger_sample_dir, "labels")
    }
    scored_rows = jobs.quality_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for quality in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert (
            sum(row.predicted == quality for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )
