"""Filter documents by an operator's results while shuffling as little text as possible."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.expressions import null_to_empty
from gridpanel.operators.ordered import add_row_numbers
from gridpanel.storage.scratch import Lookup


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``excluded_df``, preserving all columns."""
    excluded_ids_df = Lookup(excluded_df.select("doc_id").distinct()).join_side
    keyed_df = docs.filter("doc_id IS NOT NULL")
    return keyed_df.join(
        excluded_ids_df, keyed_df["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    )


def deduplicate_documents(
    docs: DataFrame, find_duplicates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop rows with a null id and the documents returned by ``find_duplicates``.

    If ids are not unique, each distinct ``(doc_id, text)`` pair gets a surrogate key, assigned in id
    order. Among rows with the same id and text, the one whose JSON representation sorts last is kept.
    """
    keyed_df = docs.filter("doc_id IS NOT NULL")
    if keyed_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return exclude_documents(docs, find_duplicates(docs))
    digest = F.sha2(null_to_empty("text"), 256).alias("digest")
    hashed_df = keyed_df.select("doc_id", digest, F.struct("*").alias("row"))
    deduped_df = hashed_df.groupBy("doc_id", "digest").agg(
        F.expr("max_by(row, to_json(row)) AS row")
    )
    numbered_df = add_row_numbers(deduped_df, ["doc_id", "digest"], "number")
    rekeyed_df = numbered_df.selectExpr("number AS doc_id", "row.text", "row")
    return exclude_documents(rekeyed_df, find_duplicates(rekeyed_df)).select("row.*")
