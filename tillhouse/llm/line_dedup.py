"""Remove boilerplate: lines that many documents share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import ascii_lower, join_findings, add_document_key, store
from tillhouse.operators.joins import lookup_join

_LINES = r"split(nvl(document.text, ''), '\n')"


def dedup_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove boilerplate and return each row as ``document``, with its original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A line of at
    least ``min_length`` code points that appears in at least ``min_documents`` documents is kept
    only in the document with the largest id. Remaining lines keep their order and original text.

    Null or empty text counts as one empty line and is unchanged. Rows with the same id count as
    one document, as do all rows with a null id, which sorts lowest. Every row is returned.
    """
    keyed_docs = add_document_key(docs)
    line_hashes = store(_hash_lines(keyed_docs, min_length), "lines")
    boilerplate = (
        line_hashes.select("hash", "key.doc_id")
        .distinct()
        .groupBy("hash")
        .agg(F.expr("count(*) AS documents"), F.expr("max(doc_id) AS keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    dropped_lines = (
        lookup_join(line_hashes, boilerplate, "hash", "inner")
        .filter("NOT key.doc_id <=> keeper")
        .groupBy("key")
        .agg(F.expr("collect_set(position) AS dropped"))
    )
    cleaned_text = F.expr(
        r"""if(dropped IS NULL, document.text, array_join(
            transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n'))"""
    )
    return (
        join_findings(keyed_docs, store(dropped_lines, "dropped-lines"), "key")
        .withColumn("lines", F.expr(_LINES))
        .select(
            F.col("document").withField("text", cleaned_text).alias("document"),
            F.expr("bigint(size(lines)) AS n_lines"),
            F.expr("bigint(nvl(array_size(dropped), 0)) AS n_dropped"),
        )
    )


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each long line, so counting does not shuffle text."""
    return (
        keyed_docs.selectExpr("key", f"posexplode({_LINES}) AS (position, line)")
        .withColumn("line", F.btrim("line", F.lit(" \t\n\v\f\r")))
        .filter(F.length("line") >= min_length)
        .selectExpr(
            "key",
            "position",
            f"unhex(left(sha2({ascii_lower('line')}, 256), 32)) AS hash",
        )
    )
