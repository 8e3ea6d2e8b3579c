import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_prose
from tillhouse.llm.license_templates import BASE_PHRASES, NOTICES, PHRASES, Template
from tillhouse.llm.licenses import scan_licenses

MIT = next(notice for notice in NOTICES if notice.label == "mit")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(text, phrases):
    words = tokenize(text)
    return sorted(
        (start, phrase_index)
        for phrase_index, phrase in enumerate(
            tokenize(phrase.text) for phrase in phrases
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def test_phrase_positions_match_brute_force(spark):
    texts = [
        "MIT license",
        "mit_license, MIT\nLICENSE; mit mit license license",
        "The GNU Lesser General Public License and the Apache-License 2.0. CC BY-NC 4.0",
        "admit license mit licensed mit license MİT License general public",
        "general general public public license",
        "apache license " * 500,
    ]
    rows = [*edge_case_documents(), *enumerate(texts), (0, texts[0])]
    phrases = BASE_PHRASES + PHRASES
    actual = [
        {
            "id": doc_id,
            "n": n_words,
            "at": str([(m.first_word, m.template) for m in matches]),
        }
        for doc_id, n_words, matches in scan_licenses(
            create_documents_df(spark, rows), phrases
        ).collect()
    ]
    expected = [
        {
            "id": doc_id,
            "n": len(tokenize(text)),
            "at": str(find_phrase_positions(text, phrases)),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)


def test_edited_notice_matches_merge_across_alignment_diagonals(spark):
    words = tokenize(MIT.text)
    prefix = generate_prose(1, 20)
    texts = {
        "verbatim": words,
        "edited": [*words[:15], "two", "more", *words[15:30], *words[31:]],
        "twice": words + words,
        "fragment": words[:20],
        "scattered": [
            word if i % 5 else f"{generate_prose(i, 40)} {word}"
            for i, word in enumerate(words)
        ],
    }
    rows = [(i, f"{prefix} {' '.join(text)}") for i, text in enumerate(texts.values())]
    actual = {
        list(texts)[row.doc_id]: [
            (m.first_word, m.last_word, m.score) for m in row.matches
        ]
        for row in scan_licenses(create_documents_df(spark, rows), [MIT]).collect()
    }
    n_words = len(words)
    assert actual == {
        "verbatim": [(20, 19 + n_words, 1)],
        "edited": [(20, 20 + n_words, (n_words - 1) / (n_words + 1))],
        "twice": [(20, 19 + n_words, 1), (20 + n_words, 19 + 2 * n_words, 1)],
        "fragment": [],
        "scattered": [],
    }


def test_uses_no_python_udfs_and_handles_empty_inputs(spark):
    result_df = scan_licenses(create_documents_df(spark, [(1, "MIT License")]))
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(create_documents_df(spark, [(1, "MIT License")]), [])
        .first()
        .matches
        == []
    )
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(create_documents_df(spark, []), [Template("blank", "--")])
