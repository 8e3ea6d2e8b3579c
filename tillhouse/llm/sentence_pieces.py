"""SentencePiece encoding with BPE-dropout (Provilkov et al., 2020), and decoding.

Dropout exposes a model to multiple segmentations of the same word. It uses a keyed hash instead
of a random generator here, so token ids are deterministic across task retries and repartitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import slice_batches
from tillhouse.llm.frames import get_column_type
from tillhouse.llm.piece_model import PieceModel


def encode(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and whether its text round-trips (``lossless``).

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the
    document id, the position in the text and the two pieces; use a new seed for each epoch. Without
    dropout the ids match SentencePiece's, except that a literal U+2581 is preserved by encoding it
    as bytes rather than treating it as a space.

    Null text yields null ids and empty text an empty array. Duplicate rows get identical ids, and
    rows with a null ``doc_id`` are keyed by the seed alone.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = PieceModel(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = model.encode(batch["text"], np.asarray(batch["key"]), dropout)
            lossless = pc.equal(
                model.decode(ids), batch["text"].cast(pa.binary())
            ).fill_null(True)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    texts = docs.select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64(F.lit(seed).cast("long"), "doc_id").alias("key"),
    )
    schema = (
        f"doc_id {get_column_type(docs, 'doc_id')}, ids array<int>, lossless boolean"
    )
    return texts.mapInArrow(encode_batches, schema)


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode a column of token ids to text, returning null for null input.

    Null, control and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel(model_path)

    @F.arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return F.make_valid_utf8(decode_batch(ids).cast("string"))
