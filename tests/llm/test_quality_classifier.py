import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, edge_case_documents, generate_prose
from tillhouse.llm.quality_classifier import fit, score_quality, extract_text_features

# Synthetic corruptions used to generate low-quality test documents.
CORRUPTIONS = [
    lambda text: text.upper(),
    lambda text: text.replace(" ", " ## "),
    lambda text: " ".join(word for word in text.split() for _ in range(3)),
]


def generate_mixed_corpus(n_rows, good_tenths):
    texts = ((i, generate_prose(i, 40 + i % 97)) for i in range(n_rows))
    return [
        (i, text if i % 10 < good_tenths else CORRUPTIONS[i % 3](text))
        for i, text in texts
    ]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.mark.parametrize("good_tenths", [3, 8])
def test_learns_prior_and_negative_class_from_positive_labels_only(spark, good_tenths):
    trusted_df = create_documents_df(
        spark, [(i, generate_prose(-i, 40 + i % 97)) for i in range(1, 301)]
    )
    corpus_df = extract_text_features(
        create_documents_df(spark, generate_mixed_corpus(1000, good_tenths))
    )
    model = fit(extract_text_features(trusted_df), corpus_df, sample_rows=500)
    assert model.prior == pytest.approx(good_tenths / 10, abs=0.05)
    is_correct = (model.score() >= 0.5) == (F.col("doc_id") % 10 < good_tenths)
    assert corpus_df.filter(is_correct).count() >= 990


def test_excludes_held_out_rows_from_training_and_scores_edge_cases(spark):
    rows = [*generate_mixed_corpus(200, 7), *edge_case_documents()]
    held_out_rows = [(500 + i, generate_prose(i, 50).upper()) for i in range(100)]
    trusted_ids = [*range(0, 200, 10), 10, None, -1]
    is_held_out = F.col("doc_id").between(500, 599)
    baseline_scores = score_quality(
        create_documents_df(spark, rows), ids(spark, trusted_ids), is_held_out
    ).collect()
    scores_with_held_out = score_quality(
        create_documents_df(spark, rows + held_out_rows),
        ids(spark, [*trusted_ids, *range(500, 600)]),
        is_held_out,
    ).collect()
    assert len(baseline_scores) == len(rows) and set(baseline_scores) <= set(
        scores_with_held_out
    )
    assert all(0 <= row.score <= 1 for row in baseline_scores)
    assert {row.score for row in baseline_scores if row.doc_id in (-1, -2, -3)} == {0}


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    docs = create_documents_df(spark, [(1, generate_prose(1, 50)), (2, None)])
    assert dict(score_quality(docs, ids(spark, [])).collect()) == {1: 0.5, 2: 0}
    assert (
        score_quality(create_documents_df(spark, []), ids(spark, [1])).collect() == []
    )
