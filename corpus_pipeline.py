"""Pipeline that converts raw documents into packed training sequences.

spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import store
from tillhouse.llm.jobs import packing_layout, prepare_scan, get_surrogate_secret
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.minhash_dedup import drop_near_duplicates
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(prepare_scan(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents. Rows are kept even if no text remains."""
    return _to_documents(dedup_lines(prepare_scan(docs)))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster; also deduplicate identical rows and blank texts."""
    return drop_near_duplicates(prepare_scan(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates. Other texts, including nulls, are unchanged."""
    return _to_documents(
        replace_personal_data(prepare_scan(docs), get_surrogate_secret(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text yields only the EOS token."""
    return packing_layout(prepare_scan(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_copy),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _to_documents(result_df: DataFrame) -> DataFrame:
    """Flatten an operator's ``document`` struct and recompute ``n_chars`` if present."""
    docs = result_df.select("document.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
