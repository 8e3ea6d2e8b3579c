"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, included to test for name collisions.
COLLIDING_COLUMNS = """document key words lines position hash digest data start stop node family bucket count
    signature score kept n_words length offset ids features label new item broken""".split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro sa tu vé ñu zö".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_prose(seed: object, n_words: int, words_per_line: int = 30) -> str:
    """Generate synthetic text that passes the quality rules, with no long overlap across seeds."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, empty, blank and very long texts, unusual characters, and null and duplicate IDs.
    """
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r"),
        (-4, "word"),
        (-5, "a b c\u0085 　 d\x00 \x1c e\r\n😀 漢字 ▁ İ K <|endoftext|> it's  \n"),
        (-6, generate_prose("long", 40_000)),
        (-7, "x" * 5000),
        (-8, generate_prose("twice", 90)),
        (-8, generate_prose("twice", 90)),
        (-9, generate_prose("one id", 70)),
        (-9, generate_prose("two texts", 80)),
        (None, generate_prose("no id", 60)),
        (None, None),
        (2**63 - 1, generate_prose("largest id", 50)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: F.lit("extra") for name in COLLIDING_COLUMNS} | {
        "a.b": F.lit(None).cast("int")
    }
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def find_connected_components(n_nodes: int, has_edge) -> list[set[int]]:
    """Return the connected component of each node in ``range(n_nodes)`` by checking all pairs."""
    components = [{i} for i in range(n_nodes)]
    for i in range(n_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components
