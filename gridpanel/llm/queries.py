"""Jobs of the form ``job(spark, data_dir)`` that run each operator with its production settings.

``data_dir`` holds the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``.
Results contain digests instead of text and token ids, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.decontamination import find_contamination
from gridpanel.llm.exact_dedup import find_exact_duplicates
from gridpanel.llm.expressions import nested_literal
from gridpanel.llm.jaccard_join import find_near_duplicates
from gridpanel.llm.language_model import train_language_model
from gridpanel.llm.mixing import mix_sources
from gridpanel.llm.packing import pack_sequences, explode_sequence_pieces
from gridpanel.llm.quality import evaluate_quality
from gridpanel.llm.secret_scan import scan_secrets
from gridpanel.llm.substring_dedup import remove_repeated_passages
from gridpanel.llm.token_counts import count_tokens
from gridpanel.llm.url_filter import UrlRule, classify_urls
from gridpanel.llm.whitening import fit_whitening, identity_error
from gridpanel.storage.files import Location
from gridpanel.storage.scratch import materialize

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and distance from typical text."""
    return evaluate_quality(read_documents(spark, data_dir))


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per packed document piece, with a checksum of its token ids."""
    tokenizer_path = _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    sequences_df = pack_sequences(docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences_df).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicates(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate password assignments, access keys and random-looking strings in each document."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir), annotate=True)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 10 = 0, true)")
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by similarity to URLs that match a rule."""
    pages_df = spark.read.parquet((Location(spark, data_dir) / "pages.parquet").pattern)
    return classify_urls(pages_df, URL_RULES)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    model_path = _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    over_limit = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return count_tokens(read_documents(spark, data_dir), model_path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams shared with benchmark items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings quantized to steps of 1/64, returning a row per vector and top component.

    Centering is exact, so adding a constant to the quantized values would not change the output.
    """
    embeddings_df = _read_table(spark, data_dir, "embeddings")
    whitening = fit_whitening(embeddings_df)
    whitened_df = materialize(whitening.apply(embeddings_df))
    components_df = whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    )
    return components_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        nested_literal(whitening.explained, "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{table}.parquet").pattern)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    """Return the file's path in ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + str(Path(os.environ['TOKENIZER_DIR']).resolve())}/{filename}"
