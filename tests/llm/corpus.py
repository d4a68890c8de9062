"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import assert_rows

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pi ro sa tu vé zö".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "x", "İstanbul ÉCOLE 漢字 😀 b c\x00d\x1ce"]


def words(
    random: Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    """Generate sentences of synthetic words with occasional English stop words."""
    separators = [" "] * 6 + [" the ", " of ", " and ", ". ", ".\n"]
    return "".join(
        word + random.choice(separators) for word in words(random, count)
    ).strip()


def mutate_text(random: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced or dropped."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = random.randrange(len(tokens))
        tokens[index : index + 1] = words(random, random.randint(0, 2))
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame, with extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.withColumns({name: lit("clash") for name in extra_columns})


def table(spark: SparkSession, data_dir: Path, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assert_corpus_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())
