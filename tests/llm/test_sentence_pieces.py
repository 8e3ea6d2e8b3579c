import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_prose
from tillhouse.llm import piece_model
from tillhouse.llm.frames import get_tokenizer_path
from tillhouse.llm.jobs import PIECE_MODEL
from tillhouse.llm.sentence_pieces import decode, encode

TEXTS = st.lists(
    st.text("theaing  \n.é漢😀-=", max_size=200) | st.text(max_size=30), max_size=5
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return piece_model.PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def encode_texts(model, texts, dropout):
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)) << 50, dropout
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in [*texts, "thethe" * 60, " " * 150 + "a"]]
    assert encode_texts(model, texts, 0).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(TEXTS, st.floats(0, 1))
def test_every_segmentation_decodes_to_original_text(model, library, texts, dropout):
    texts = [*texts, "a▁ b"]
    ids = encode_texts(model, texts, dropout)
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [library.decode(sequence) for sequence in ids.to_pylist()] == texts


def test_vectorized_merges_match_per_segment_heap(model, monkeypatch):
    texts = [generate_prose(i, 300) + " " * 40 + "international" * 5 for i in range(4)]
    vectorized_ids = encode_texts(model, texts, 0.3)
    monkeypatch.setattr(piece_model, "_WIDTHS", (1,))
    assert encode_texts(model, texts, 0.3) == vectorized_ids


def test_dropout_token_count_matches_sentencepiece_sampling(model, library):
    text = "the international committee considered another interesting question " * 2000
    for dropout in (0.1, 0.5):
        sampled_ids = library.encode(text, enable_sampling=True, alpha=dropout)
        assert len(encode_texts(model, [text], dropout)[0]) == pytest.approx(
            len(sampled_ids), rel=0.04
        )


def test_edge_case_rows_round_trip(spark, path):
    encoded_df = encode(
        create_documents_df(spark, edge_case_documents()), path, dropout=0.3
    )
    expected = [
        {"doc_id": i, "text": text, "lossless": True}
        for i, text in edge_case_documents()
    ]
    decoded_df = encoded_df.select(
        "doc_id", decode("ids", path).alias("text"), "lossless"
    )
    assert_same_rows(decoded_df, expected)
    assert encode(create_documents_df(spark, []), path).collect() == []


def test_token_ids_depend_on_seed_and_doc_id_but_not_partitioning(spark, path):
    def get_token_ids_by_doc(partitions, seed):
        docs = create_documents_df(
            spark, [(i, generate_prose("same", 200)) for i in range(6)], partitions
        )
        return {
            row.doc_id: tuple(row.ids)
            for row in encode(docs, path, seed=seed).collect()
        }

    baseline = get_token_ids_by_doc(1, 0)
    repartitioned = get_token_ids_by_doc(4, 0)
    reseeded = get_token_ids_by_doc(1, 1)
    assert baseline == repartitioned
    assert len({*baseline.values(), *reseeded.values()}) == 12


def test_decode_skips_control_and_invalid_token_ids(spark, path, library):
    ids = [1, *library.encode("ok"), None, -5, 10**6, library.piece_to_id("<0xFF>"), 2]
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert df.select(decode("ids", path)).first()[0] == "ok�"
