from collections import defaultdict

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_prose
from tillhouse.llm.line_dedup import dedup_lines

BANNER = "Accept all cookies to keep reading this très long page"


def normalize_line(line):
    return line.strip(" \t\v\f\r").encode().lower().decode()


def brute_force_dedup_lines(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize_line(line)]
        return (
            len(normalize_line(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained_lines),
        }


def test_matches_brute_force(spark):
    variants = [
        BANNER,
        f" \t{BANNER}\r",
        BANNER.replace("cookies", "COOKIES"),
        BANNER.upper(),
    ]
    rows = [
        *edge_case_documents(),
        *(
            (i, f"{generate_prose(i, 40)}\n{variants[i % 4]}\n\nshort\n{BANNER}")
            for i in range(12)
        ),
        *((20 + i, "é" * 39 + "\n" + "é" * 40) for i in range(5)),
        *(
            (30 + i % 4, "Four documents hold this line, each of them twice")
            for i in range(8)
        ),
        (None, f"{BANNER}\nno id"),
        (3, f"same id\nother text\n{BANNER}"),
        (-20, BANNER),
    ]
    result_df = dedup_lines(create_documents_df(spark, rows))
    flattened_df = result_df.select(
        "document.doc_id", "document.text", "n_lines", "n_dropped"
    )
    assert_same_rows(flattened_df, list(brute_force_dedup_lines(rows)))


def test_preserves_columns_and_handles_empty_table(spark):
    docs = create_documents_df(spark, [])
    result_df = dedup_lines(docs).select("document.*")
    assert result_df.columns == docs.columns and result_df.count() == 0
