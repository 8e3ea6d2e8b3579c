"""Detect label spellings and price formats that distort the marts without failing any test."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.offers import AMOUNT_PATTERN, first_price
from tillhouse.functions.text import fold_case_and_accents, url_host
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ranking import first_row_per_group
from tillhouse.session import materialize


def find_label_variants(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Find spellings that differ from a label's most frequent one only in case or accents.

    ``dfs_by_column`` maps each label column to the DataFrame containing it. The marts group by
    exact value, so each variant ends up in a separate group from its ``usual_spelling``.
    """
    spellings = union_all(
        [
            df.selectExpr(f"'{name}' AS column_name", f"{name} AS spelling")
            for name, df in dfs_by_column.items()
        ]
    )
    counts = (
        spellings.dropna()
        .groupBy("column_name", "spelling")
        .agg(F.expr("count(*) AS row_count"))
    )
    counts = materialize(
        counts.withColumn("label", fold_case_and_accents("spelling")), "spellings"
    )
    label_keys = ["column_name", "label"]
    most_frequent = first_row_per_group(
        counts, label_keys, [F.desc("row_count"), F.asc("spelling")]
    ).selectExpr(
        *label_keys, "spelling AS usual_spelling", "row_count AS usual_row_count"
    )
    return (
        lookup_join(counts, most_frequent, label_keys)
        .filter("spelling != usual_spelling")
        .drop("label")
    )


def find_misparsed_page_prices(page_texts: DataFrame) -> DataFrame:
    """Count the amounts on each host's pages, and those where default and strict parsing differ."""
    amount = F.explode(F.regexp_extract_all("text", F.lit(AMOUNT_PATTERN), 0)).alias(
        "amount"
    )
    is_misparsed = ~first_price("amount").eqNullSafe(first_price("amount", strict=True))
    return (
        page_texts.withColumn("host", url_host("url"))
        .select("host", amount)
        .withColumn("misread", F.when(is_misparsed, F.col("amount")))
        .groupBy("host")
        .agg(
            F.expr("count(*) AS amounts"),
            F.expr("count(misread) AS misread_amounts"),
            F.expr("min(misread) AS example"),
        )
    )
