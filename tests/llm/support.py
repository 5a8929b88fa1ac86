"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.crosscheck import duckdb_sql
from tests.support import make_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das mit sich des auf für".split(),
}
_SYLLABLES = "ba ke lo mi nu pre sta tho vé wen".split()

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two\twords ",
    "no\u00a0break\u2003or\x1fcut\x85here",
    "😀 İ ẞ \x00 é e\u0301 日本語",
    "x" * 70 + "a",
    "x" * 70 + "b",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key size group kept words row count rate n start copy_no identity a.b".split()
)


def generate_prose(seed: int, length: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with a language's common words."""
    rng, words = random.Random(seed), []
    for i in range(length):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else synthetic_word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    """Build a ``doc_id, text, lang, source`` DataFrame from rows that may omit trailing fields.

    Adds dummy columns whose names collide with the operators' internal columns.
    """
    df = make_df(spark, "doc_id long, text string, lang string, source string", rows)
    return with_dummy_columns(df, CLASHING_COLUMNS).coalesce(partitions)


def with_dummy_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select("*", *(F.lit(7).alias(name) for name in names))


def write_documents(
    output_dir: Path, docs: Sequence[tuple[int | None, str | None]]
) -> str:
    ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def read_sample_documents(data_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(
    data_dir: str, query_name: str, *extra_tables: str
) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", *extra_tables):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(duckdb_sql(query_name)).fetchall()
