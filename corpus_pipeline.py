"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Outputs are checkpointed as Parquet in the
shared folder, so losing an executor only recomputes part of one stage. Every stage except the last
preserves its input schema, including any extra columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.exact_dedup import drop_exact_duplicates
from gridpanel.llm.jaccard_join import drop_near_duplicates
from gridpanel.llm.mixing import mix_sources
from gridpanel.llm.quality import drop_low_quality
from gridpanel.llm.queries import packing_manifest, read_documents
from gridpanel.storage.scratch import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and unnatural texts, including null and empty ones.

    Texts are evaluated without truncation. Rows with a null id are dropped. Duplicate rows get the
    same result, and if any row fails, all rows with that id are dropped.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties).

    Texts are compared without truncation, and nulls are treated as empty. Identical rows collapse
    to one, while different texts sharing an id are evaluated independently. Rows with a null id
    are dropped.
    """
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates.

    Texts are compared without truncation, and null or blank texts never match. Identical rows
    collapse to one, while different texts sharing an id are evaluated independently. Rows with a
    null id are dropped.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, upsampling small sources. Copies of a document keep its id.

    A null source or text is treated as empty. Text length counts toward the size of the source but
    does not affect sampling within it. Duplicate rows are sampled equally often, and their copies
    are adjacent in the output.
    """
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences, each copy separately, and return a manifest of chunk positions.

    A null or empty text yields only the end token, and long texts are split into as many chunks
    as needed. Chunks of equal length are packed in input order.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping at most two checkpoints at a time."""
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        docs = folder.read_parquet(result.schema)
        previous_folder = folder
    return docs
