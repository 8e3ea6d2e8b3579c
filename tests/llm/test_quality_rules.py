import re
from collections import Counter

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_prose
from tillhouse.llm.quality_rules import QualityRule, apply_rules, drop_low_quality

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = generate_prose("rules", 100).split()

# Synthetic low-quality texts, keyed by the single rule that each one violates.
FAILING_TEXTS = {
    "words": "far too short",
    "repeated_word_share": " ".join(WORDS[:40] + WORDS[:40]),
    "mean_word_length": " ".join(word * 4 for word in WORDS[:20]),
    "symbols_per_word": " ".join(WORDS[:30]) + " #### $$$",
    "upper_case_share": " ".join(WORDS[:30]).upper(),
    "stop_word_share": " ".join(word for word in WORDS if len(word) > 4),
    "stutter_share": " ".join(f"{word} {word}" for word in WORDS[:20]),
    "duplicate_line_share": "\n".join(
        f"{word} a b\nmenu\nhome" for word in WORDS[:32:4]
    ).replace(" a b", ""),
    "bullet_line_share": "\n".join(
        f"- {line}" for line in generate_prose(1, 80, 8).split("\n")
    ),
    "ellipsis_line_share": generate_prose(2, 80, 8).replace(".", "..."),
}


def expected_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    values = [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]
    return {"doc_id": doc_id, **dict(zip(COUNT_COLUMNS, values))}


def test_counts_match_python_reference(spark):
    texts = [
        *FAILING_TEXTS.values(),
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "l\n l\nl\n\n\n",
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    result = apply_rules(create_documents_df(spark, rows)).select(
        "document.doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(result, [expected_counts(*row) for row in rows])


def test_each_rule_flags_its_failing_text_and_accepts_prose(spark):
    rows = list(enumerate([*FAILING_TEXTS.values(), generate_prose(3, 200)]))
    violations = {
        row.document.text: row.broken
        for row in apply_rules(create_documents_df(spark, rows)).collect()
    }
    assert violations == {text: [name] for name, text in FAILING_TEXTS.items()} | {
        generate_prose(3, 200): []
    }


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs = create_documents_df(
        spark, [(1, "a b"), (2, "a b c"), (3, "a b c d"), (4, None)]
    )
    assert [
        row.doc_id
        for row in drop_low_quality(docs, [QualityRule("words", 3, 3)]).collect()
    ] == [2]
    assert drop_low_quality(docs, []).count() == 4


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = create_documents_df(spark, edge_case_documents())
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = {-6: 1, -8: 2, -9: 2, None: 1, 2**63 - 1: 1}
    assert Counter(row.doc_id for row in filtered_df.collect()) == expected
    assert drop_low_quality(create_documents_df(spark, [])).count() == 0


def test_filter_tokenizes_once_without_python_udf_or_shuffle(spark, sample_dir):
    filtered_df = drop_low_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1
