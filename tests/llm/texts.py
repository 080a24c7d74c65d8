"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "12 34 !?",
    "no break spaces\x1cand\x85controls\x00 \x00 here",
    "İstanbul ΟΔΟΣ straße é ́x 日本語のテキスト 🙂🙂",
    "it's <|endoftext|> a<|startoftext|>b",
    "x" * 30_000,
    "same same same same same same\nline\nline\n\n \n \nline\r\n",
]

# Names that collide with the operators' output or intermediate columns.
_CONFLICTING_COLUMNS = """
    bucket content count digest ids keys kept label length level n_words node offset place rank receiver rest row
    score shingles size spans weight words _slice carried_0
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int, letters: str = "etaoinshrdlu") -> str:
    """Generate ``length`` random words that resemble clean text and contain no repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(length)
    )


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the DuckDB result of ``sql`` on the columns that the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert_rows_equal(actual_df.select(*expected.columns), expected.fetchall())
