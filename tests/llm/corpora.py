"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "copies",
    "id_key",
    "text_key",
    "digest",
    "rank",
    "size",
    "kept",
    "rate",
    "words",
    "_spread",
    "a.b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[Row]:
    """Build rows with null and empty texts, unusual characters, a very long text and word, and null or duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "one"),
        (9005, f"É😀 ß   İ\x85x <|endoftext|> {prose('unicode', 70)}"),
        (9006, prose("long", long_text_words)),
        (9007, "x" * 20_000),
        (None, prose("no id", 80)),
        (None, prose("no id either", 80)),
        (9008, prose("reused", 80)),
        (9008, prose("reused again", 80)),
        (9009, prose("repeated", 80)),
        (9009, prose("repeated", 80)),
        (-5, prose("negative", 80)),
    ]


def documents(spark: SparkSession, rows: list[Row], parts: int = 3) -> DataFrame:
    """Build a DataFrame from `rows`, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_documents_retained(result: DataFrame, expected: list[Row]) -> None:
    """Assert that `result` contains exactly the expected documents, with their extra columns unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(result.collect()) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
