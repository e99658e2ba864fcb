"""Training corpus pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return the `documents` schema, with `n_chars` recomputed, and ignore extra columns.
An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from clickcast.llm import bpe
from clickcast.llm.decontamination import mark_contaminated
from clickcast.llm.jaccard_join import drop_near_duplicates
from clickcast.llm.line_dedup import drop_common_lines
from clickcast.llm.quality_rules import apply_quality_rules
from clickcast.llm.queries import read_table
from clickcast.sources.scratch import ScratchTable


def _as_documents(df: DataFrame) -> DataFrame:
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are dropped. Each row is evaluated independently, on its text alone.
    """
    return _as_documents(apply_quality_rules(docs).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last one.

    All rows are retained, even if their text becomes empty. Rows with the same id count as one
    document, and null text remains null.
    """
    return _as_documents(drop_common_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Identical rows are deduplicated and null ids are dropped. Texts with no words never match.
    """
    return _as_documents(drop_near_duplicates(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Each row is evaluated independently, regardless of id. Null and empty texts are retained.
    """
    flagged_df = mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return _as_documents(flagged_df.filter(~col("contaminated")))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning (doc_id, n_tokens, tokens, decoded_sha256).

    `tokens` contains little-endian 32-bit token ids and is empty for null or empty text.
    """
    encoded_df = bpe.encode(docs, bpe.Tokenizer(), round_trip=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = ScratchTable(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch_table.replace(stage(spark, docs, sf_dir))
    return docs
