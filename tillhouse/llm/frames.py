"""DataFrame helpers and SQL fragments shared by the corpus operators."""

import os
import string
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.session import freeing_shuffles, materialize


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and release its shuffle files immediately."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def bounded_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of ``columns``, regardless of partitioning."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*columns), 1) / 2.0**63
    # Without the filter, every task would send ``max_rows`` rows to the one that applies the limit.
    return (
        df.filter(hash_fraction <= 2 * max_rows / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def add_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add a ``key`` for joining results back to it.

    The join key is a struct of the id and a hash of the text, so it matches even when the id is
    null and distinguishes rows with the same id but different text.
    """
    # The lambda forces the hash to be computed once per document. Otherwise codegen would defer
    # it until first use and recompute it for every exploded row.
    text_hash_sql = "transform(array(text), whole -> xxhash64(whole))[0]"
    return docs.select(
        F.struct("*").alias("document"),
        F.expr(f"struct(doc_id, {text_hash_sql} AS version) AS key"),
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join findings (one narrow row per key) to full documents with a shuffle hash join.

    Findings grow with the corpus and are much larger in memory than on disk, so they are never
    broadcast. A shuffle hash join also avoids sorting the documents.
    """
    return lookup_join(docs, findings.hint("shuffle_hash"), join_key, how)


def merge_ranges(ranges: DataFrame, key_column: str) -> DataFrame:
    """Merge overlapping or adjacent ranges for each value of ``key_column``."""
    window = Window.partitionBy(key_column).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("is_apart", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("is_apart").over(window))
        .groupBy(key_column, "span")
        .agg(F.expr("min(start) AS start"), F.expr("max(stop) AS stop"))
        .drop("span")
    )


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that, unlike ``lower``, lowercases only ASCII letters."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a schema string."""
    return df.schema[column].dataType.simpleString()


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
