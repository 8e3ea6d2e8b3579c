"""Find the exact best Jaccard match for each token set without an all-pairs comparison.

Short sets, which cover nearly all names, need no pairwise comparison. Two similar sets share a
subset that covers most of each, and a short set has few subsets that large. Of the catalogue
entries containing a subset, only the smallest can be the best match for that overlap, so the
catalogue is deduplicated to one entry per subset and used as a lookup table.

Long sets have too many subsets, so they use extended prefix filtering (Wang et al., 2012): with
tokens sorted by ascending frequency, the first k tokens shared by two similar sets fall within a
short prefix extended by k. A rare token is selective enough to be a join key by itself. Common
tokens are combined into multi-token signatures, which unrelated sets rarely share. Of the entries
with the same common tokens, only the smallest can be the best match on those tokens, so a large
group of near-duplicates yields a single candidate.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_row_per_group
from tillhouse.session import materialize

# Performance tuning only: these affect the search strategy, never the results.
MAX_SHORT_SET_SIZE = 9
MAX_RARE_TOKEN_FREQUENCY = 16
MAX_SIGNATURE_TOKENS = 5
MAX_SIGNATURES = 500


def find_best_matches(
    queries: DataFrame, catalogue: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the best ``match_id`` per ``query_id`` with similarity of at least ``threshold``.

    Ties are broken by lowest ``match_id``. In both inputs, ``tokens`` must be sorted, distinct and
    free of spaces. ``queries`` is read multiple times.
    """
    queries = queries.selectExpr("query_id", "tokens", "size(tokens) AS query_size")
    entries = catalogue.groupBy("tokens").agg(F.expr("min(match_id) AS match_id"))
    entries = materialize(
        entries.selectExpr("*", "size(tokens) AS match_size"), "catalogue"
    )
    overlaps = _short_set_overlaps(queries, entries, threshold).unionByName(
        _long_set_overlaps(queries, entries, threshold)
    )
    union_size = "(query_size + match_size - shared)"
    matches = overlaps.filter(
        f"shared * {threshold.denominator} >= {union_size} * {threshold.numerator}"
    ).selectExpr("query_id", "match_id", f"shared / {union_size} AS similarity")
    return first_row_per_group(
        matches, ["query_id"], [F.desc("similarity"), F.asc("match_id")]
    )


def _short_set_overlaps(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    entry_subsets = _candidate_subsets(entries, threshold).drop("shared")
    subset_index = first_row_per_group(
        entry_subsets, ["subset"], [F.asc("match_size"), F.asc("match_id")]
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would broadcast too much.
    joined = lookup_join(
        _candidate_subsets(queries, threshold),
        subset_index.hint("merge"),
        "subset",
        "inner",
    )
    return joined.select("query_id", "query_size", "match_id", "match_size", "shared")


def _candidate_subsets(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each short set into every ``subset`` large enough to be its overlap with a match."""

    def build_masks_sql(size: int) -> str:
        masks = (
            mask for mask in range(2**size) if mask.bit_count() >= threshold * size
        )
        return f"array({', '.join(map(str, masks))})"

    masks_by_size = ", ".join(
        build_masks_sql(size) for size in range(1, MAX_SHORT_SET_SIZE + 1)
    )
    return (
        token_sets.filter(f"size(tokens) BETWEEN 1 AND {MAX_SHORT_SET_SIZE}")
        .selectExpr(
            "*", f"explode(element_at(array({masks_by_size}), size(tokens))) AS mask"
        )
        .selectExpr(
            "* EXCEPT (tokens, mask)",
            "array_join(filter(tokens, (token, i) -> getbit(mask, i) = 1), ' ') AS subset",
            "bit_count(mask) AS shared",
        )
    )


def _long_set_overlaps(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute exact overlaps for candidate pairs in which at least one set is long."""
    size_filter = f"size(tokens) >= {math.ceil(threshold * (MAX_SHORT_SET_SIZE + 1))}"
    queries = queries.filter(size_filter)
    entries = entries.filter(size_filter)
    pairs = find_long_set_candidates(queries, entries, threshold)
    pairs = lookup_join(
        pairs, queries.withColumnRenamed("tokens", "query_tokens"), "query_id", "inner"
    )
    return lookup_join(pairs, entries, "match_id", "inner").selectExpr(
        "query_id",
        "query_size",
        "match_id",
        "match_size",
        "size(array_intersect(query_tokens, tokens)) AS shared",
    )


def find_long_set_candidates(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate id pairs covering every best match in which at least one set is long."""
    token_counts = (
        entries.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    sorted_queries = _sort_tokens_by_frequency(queries, "query_id", token_counts)
    sorted_entries = _sort_tokens_by_frequency(entries, "match_id", token_counts)

    common_tokens = (
        f"filter(tokens, token -> token.holders > {MAX_RARE_TOKEN_FREQUENCY}).token"
    )
    keyed_entries = sorted_entries.selectExpr(
        "*", f"array_join({common_tokens}, ' ') AS family"
    )
    smallest_entries = first_row_per_group(
        keyed_entries, ["family"], [F.size("tokens"), F.asc("match_id")]
    )
    width_sql = partial(_signature_width_sql, threshold=threshold)
    smallest_entries = smallest_entries.withColumn(
        "width", F.expr(width_sql("size(tokens)"))
    )
    entry_signatures = _rare_token_signatures(sorted_entries, "match", threshold).union(
        _common_token_signatures(smallest_entries, "match", threshold)
    )

    # Generate query signatures for every width that an entry of compatible size could use.
    num = threshold.numerator
    denom = threshold.denominator
    width_bounds = (
        width_sql(f"size(tokens) * {a} DIV {b}")
        for a, b in [(denom, num), (num, denom)]
    )
    queries_by_width = sorted_queries.selectExpr(
        "*", f"explode(sequence({', '.join(width_bounds)})) AS width"
    )
    query_signatures = _rare_token_signatures(sorted_queries, "query", threshold).union(
        _common_token_signatures(queries_by_width, "query", threshold)
    )

    # Short queries join only to long entries; long queries join to both short and long entries.
    is_long_values = (
        f"if(query_size > {MAX_SHORT_SET_SIZE}, array(true, false), array(true))"
    )
    candidates = lookup_join(
        query_signatures.selectExpr("*", f"explode({is_long_values}) AS is_long"),
        entry_signatures.selectExpr(
            "*", f"match_size > {MAX_SHORT_SET_SIZE} AS is_long"
        ).hint("merge"),
        ["signature", "is_long"],
        "inner",
    )
    can_meet_threshold = f"least(query_reach, match_reach) * {num + denom} >= (query_size + match_size) * {num}"
    return (
        candidates.filter(can_meet_threshold).select("query_id", "match_id").distinct()
    )


def _sort_tokens_by_frequency(
    token_sets: DataFrame, key: str, token_counts: DataFrame
) -> DataFrame:
    """Pair each set's ``tokens`` with their catalogue frequency and sort them rarest first."""
    tokens = lookup_join(
        token_sets.select(key, F.explode("tokens").alias("token")),
        token_counts,
        "token",
    )
    return tokens.groupBy(key).agg(
        F.expr(
            "sort_array(collect_list(struct(nvl(count, 0) AS holders, token))) AS tokens"
        )
    )


def _max_missing_tokens_sql(size: str, threshold: Fraction) -> str:
    """Build SQL for the maximum number of tokens a match can lack from a set of the given size."""
    max_distance = 1 - threshold
    return f"int(({size}) * {max_distance.numerator} DIV {max_distance.denominator})"


def _signature_width_sql(size: str, threshold: Fraction) -> str:
    """Build SQL for the largest signature width that keeps an entry within ``MAX_SIGNATURES``."""
    min_overlap = math.ceil(threshold * (MAX_SHORT_SET_SIZE + 1))
    terms = ["1"]
    for width in range(2, min(MAX_SIGNATURE_TOKENS, min_overlap) + 1):
        missing_limit = next(
            n for n in count() if math.comb(n + width, width) > MAX_SIGNATURES
        )
        terms.append(
            f"int({_max_missing_tokens_sql(size, threshold)} < {missing_limit})"
        )
    return " + ".join(terms)


def _rare_token_signatures(
    sorted_sets: DataFrame, side: str, threshold: Fraction
) -> DataFrame:
    """Build a signature for each rare token that could be the first one shared with a match."""
    prefix_tokens = _explode_prefix_positions(
        sorted_sets.withColumn("width", F.lit(1)), threshold
    )
    return _build_signatures(
        prefix_tokens.filter(f"holders <= {MAX_RARE_TOKEN_FREQUENCY}"), side
    )


def _common_token_signatures(
    sorted_sets: DataFrame, side: str, threshold: Fraction
) -> DataFrame:
    """Hash each combination of ``width`` common tokens that could start an overlap with a match."""
    combinations = _explode_prefix_positions(sorted_sets, threshold).filter(
        f"holders > {MAX_RARE_TOKEN_FREQUENCY}"
    )
    for num_tokens in range(1, MAX_SIGNATURE_TOKENS):
        next_positions = f"if(width > {num_tokens}, sequence(place + 1, spare + {num_tokens}), array(place))"
        combinations = combinations.selectExpr(
            "* EXCEPT (place)", f"explode({next_positions}) AS place"
        )
        combinations = combinations.withColumn(
            "signature", F.expr("xxhash64(signature, get(prefix, place))")
        )
    return _build_signatures(combinations, side)


def _explode_prefix_positions(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one row per prefix position (``place``); a match must share at least one such token."""
    prefix = "slice(tokens.token, 1, if(width > 1, spare + width, 0))"
    return (
        sorted_sets.withColumn(
            "spare", F.expr(_max_missing_tokens_sql("size(tokens)", threshold))
        )
        .selectExpr(
            "* EXCEPT (tokens)",
            "size(tokens) AS size",
            f"{prefix} AS prefix",
            "posexplode(slice(tokens, 1, spare + 1)) AS (place, first)",
        )
        .selectExpr(
            "* EXCEPT (first)", "first.holders", "xxhash64(first.token) AS signature"
        )
    )


def _build_signatures(df: DataFrame, side: str) -> DataFrame:
    """Select signatures with ``reach``, the maximum overlap if their tokens are the first shared."""
    max_overlap = f"width + size - place - 1 AS {side}_reach"
    return df.selectExpr(f"{side}_id", f"size AS {side}_size", "signature", max_overlap)
