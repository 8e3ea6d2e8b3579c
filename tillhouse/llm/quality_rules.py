"""Heuristic quality filters: thresholds on text statistics, implemented in plain Spark SQL.

The ratios follow Rae et al., "Scaling Language Models" (2021), appendix A. The rules need no
shuffles or UDFs, so they run in a single scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# The most common function words in English, German, Spanish, French and Portuguese, one line each.
STOP_WORDS = """
    the of and to a in is that for it with as was on by be at this are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la el que y en los del las un por con se no una su para es al lo como
    le les et du une est pour qui dans par pas sur au ce il ne plus avec
    o e do da em um uma os não com na dos
""".split()

# Metrics a rule can limit, over the counts from ``compute_text_stats``. Ratios are null for text
# without words.
RATIOS = {
    "words": "n_words",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "upper_case_share": "try_divide(n_upper, word_chars)",
    "stop_word_share": "try_divide(n_stop_words, n_words)",
    "stutter_share": "try_divide(n_stutters, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "bullet_line_share": "try_divide(n_bullet_lines, n_lines)",
    "ellipsis_line_share": "try_divide(n_ellipsis_lines, n_lines)",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of ``RATIOS``, for texts with at least ``from_words`` words."""

    ratio: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0

    def is_broken(self) -> Column:
        """Return whether a row's text statistics violate the rule; a null ratio always passes."""
        out_of_range = ~F.expr(RATIOS[self.ratio]).between(self.least, self.most)
        return F.coalesce(out_of_range, F.lit(False)) & (
            F.col("n_words") >= self.from_words
        )


# Language-independent rules that reject short or repetitive text.
BASE_RULES = (
    QualityRule("words", least=10),
    QualityRule("repeated_word_share", most=0.2),
)

RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=2, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("upper_case_share", most=0.5),
    QualityRule("stop_word_share", least=0.02, from_words=50),
    QualityRule("stutter_share", most=0.3),
    QualityRule("duplicate_line_share", most=0.45),
    QualityRule("bullet_line_share", most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", most=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the output of ``compute_text_stats`` with ``broken`` and ``kept`` columns added.

    ``broken`` lists the ratios that violate a rule, and ``kept`` is true if there are none. Each
    row is evaluated on its text alone, so null ids and duplicate rows have no effect. Null or
    empty text has no words, which violates the default length rule.
    """
    checks = [F.when(rule.is_broken(), rule.ratio) for rule in rules]
    violations = F.array_compact(F.array(*checks).cast("array<string>"))
    return compute_text_stats(docs, stop_words).withColumns(
        {"broken": violations, "kept": F.size(violations) == 0}
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, with their original columns."""
    return apply_rules(docs, rules).filter("kept").select("document.*")


def compute_text_stats(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each row as a ``document`` struct with counts over its full text (all 0 if null).

    Words are separated by ASCII whitespace, and blank lines are ignored. ``n_stutters`` counts
    words equal to the previous word, and ``n_repeat_words`` counts words covered by a 5-gram that
    occurs more than once in the text.
    """
    df = docs.select(F.struct("*").alias("document"), F.expr("nvl(text, '') AS text"))
    df = df.selectExpr(
        "*",
        f"regexp_extract_all(text, r'{_WORD_CHARACTER}+', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHARACTER}') AS lines",
    )
    stop_word_variants = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.expr("regexp_count(text, '[#*$%&|<>]')"),
        "n_upper": F.expr(r"regexp_count(text, r'\p{Lu}')"),
        "n_stop_words": F.size(
            F.filter("words", lambda word: word.isin(stop_word_variants))
        ),
        "n_stutters": F.expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
        "n_repeat_words": F.expr(f"""aggregate(
                transform(repeats, (at, i) -> least(get(repeats, i + 1) - at, {WINDOW_WORDS})),
                0, (total, covered) -> total + covered)"""),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.expr(
            r"size(filter(lines, line -> line RLIKE r'^\s*+[-*•]\s'))"
        ),
        "n_ellipsis_lines": F.expr(
            r"""size(filter(transform(lines, line -> btrim(line, ' \t\r')),
                line -> endswith(line, '...') OR endswith(line, '…')))"""
        ),
    }
    stats = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    # ``inline`` blocks predicate pushdown, so filtering on a count never recomputes the statistics.
    return _with_repeated_windows(df).select("document", F.inline(F.array(stats)))


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the ascending start positions of word n-grams that occur more than once."""
    ngrams = f"""transform(
        slice(words, {WINDOW_WORDS}, size(words)),
        (last, i) -> array_join(slice(words, i + 1, {WINDOW_WORDS}), ' '))"""
    sorted_ngrams = """if(
        size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (content, at) -> named_struct('content', content, 'at', at))))
    """
    repeat_starts = """sort_array(filter(ranked, (one, i) ->
        one.content IN (get(ranked, i - 1).content, get(ranked, i + 1).content)).at)"""
    for name, expr in {
        "windows": ngrams,
        "ranked": sorted_ngrams,
        "repeats": repeat_starts,
    }.items():
        df = df.withColumn(name, F.expr(expr))
    return df
