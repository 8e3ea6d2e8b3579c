"""Detect license names and notices by diagonal voting, in pure Spark SQL.

A word k-gram at position p in a document and position q in a template votes for the diagonal
p - q. All votes from a verbatim copy fall on one diagonal, and each inserted or deleted word
shifts the subsequent votes to an adjacent one (Lipman and Pearson, 1985).
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import ascii_lower, add_document_key
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.operators.joins import lookup_join
from tillhouse.session import create_small_df

# A word in lowercased text: a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Broadcast indexes of up to this many k-grams (about 30 MB); larger ones use a shuffle join.
MAX_BROADCAST_GRAMS = 250_000
_GRAM_SCHEMA = "template int, label string, length int, min_score double, place int, gram array<string>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_size: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``matches`` (the spans that match a template).

    Each match has the zero-based ``first_word`` and ``last_word`` of its span, the ``template``
    index, a ``label`` and a ``score``: the number of template words matched, divided by the length
    of the template or the span, whichever is longer. Matches are sorted by position and may
    overlap. ASCII case and punctuation are ignored.

    Null or empty text has no words and no matches. Every row is scanned independently and
    returned, including duplicates and rows with a null id.
    """
    keyed_docs = add_document_key(docs).selectExpr(
        "key", "nvl(document.text, '') AS text"
    )
    spans = _verify_spans(
        _merge_diagonals(
            _aggregate_diagonals(_find_gram_hits(keyed_docs, templates, gram_size))
        )
    )
    match_sql = "struct(first_word, last_word, template, label, score)"
    matches = spans.groupBy("key").agg(
        F.expr(f"sort_array(collect_list({match_sql})) AS matches")
    )
    word_counts = keyed_docs.selectExpr(
        "key", f"regexp_count(text, r'{_WORD_IN_ANY_CASE}') AS n_words"
    )
    return lookup_join(word_counts, matches, "key").selectExpr(
        "key.doc_id", "bigint(n_words) AS n_words", "nvl(matches, array()) AS matches"
    )


def _build_template_grams(templates: Sequence[Template], gram_size: int) -> list[dict]:
    """Return the k-grams of all templates. A template shorter than k words yields a single gram."""
    grams = []
    for template_index, template in enumerate(templates):
        words = re.findall(_WORD, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template for {template.label!r} has no words")
        width = min(gram_size, len(words))
        metadata = {
            "template": template_index,
            "length": len(words),
            **template._asdict(),
        }
        grams += [
            {**metadata, "place": offset, "gram": words[offset : offset + width]}
            for offset in range(len(words) - width + 1)
        ]
    return grams


def _build_gram_index(spark: SparkSession, grams: list[dict]) -> DataFrame:
    index = create_small_df(spark, grams, _GRAM_SCHEMA).selectExpr(
        "*", "xxhash64(size(gram), gram) AS hash"
    )
    return F.broadcast(index) if len(grams) <= MAX_BROADCAST_GRAMS else index


def _find_gram_hits(
    keyed_docs: DataFrame, templates: Sequence[Template], gram_size: int
) -> DataFrame:
    """Join each document's k-grams to their template positions by hash."""
    grams = _build_template_grams(templates, gram_size)
    widths = sorted({gram_size, *(len(gram["gram"]) for gram in grams)})
    slices_sql = ", ".join(
        f"slice(words, {i + 1}, size(words))" for i in range(gram_size)
    )
    word_exprs = [f"ahead['{i}']" for i in range(gram_size)]
    hashes_sql = ", ".join(
        f"xxhash64({width}, {', '.join(word_exprs[:width])})" for width in widths
    )
    return (
        keyed_docs.selectExpr(
            "key", f"regexp_extract_all({ascii_lower('text')}, r'{_WORD}', 0) AS words"
        )
        .selectExpr("key", f"posexplode(arrays_zip({slices_sql})) AS (position, ahead)")
        .selectExpr("*", f"explode(array({hashes_sql})) AS hash")
        .join(_build_gram_index(keyed_docs.sparkSession, grams), "hash")
        .withColumn(
            "is_equal",
            F.expr(f"slice(array({', '.join(word_exprs)}), 1, size(gram)) = gram"),
        )
    )


def _aggregate_diagonals(hits: DataFrame) -> DataFrame:
    """Collect the votes on each diagonal. Their number is bounded by the template's word count."""
    vote_sql = "struct(place, place + size(gram) - 1 AS last_place, is_equal)"
    return hits.groupBy(
        "key",
        "template",
        "label",
        "length",
        "min_score",
        F.expr("position - place AS diagonal"),
    ).agg(
        F.expr(f"collect_set({vote_sql}) AS votes"),
        F.expr("min(position) AS first_word"),
        F.expr("max(position + size(gram) - 1) AS last_word"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals whose gap is within the allowed number of word insertions or deletions."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    return (
        diagonals.withColumn("is_apart", gap > F.expr("length * (1 - min_score)"))
        .withColumn("span", F.count_if("is_apart").over(window))
        .groupBy("key", "template", "label", "length", "min_score", "span")
        .agg(
            F.expr("flatten(collect_set(votes)) AS votes"),
            F.expr("bigint(min(first_word)) AS first_word"),
            F.expr("bigint(max(last_word)) AS last_word"),
        )
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Score spans by template coverage, ignoring hash collisions, and filter by ``min_score``."""
    covered_words_sql = """size(array_distinct(flatten(transform(
        filter(votes, vote -> vote.is_equal), vote -> sequence(vote.place, vote.last_place)))))"""
    score = F.expr(
        f"{covered_words_sql} / greatest(length, last_word - first_word + 1)"
    )
    return spans.withColumn("score", score).filter("score >= min_score")
