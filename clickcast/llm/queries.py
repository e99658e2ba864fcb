"""Queries that apply the corpus operators to warehouse tables. Each takes (spark, sf_dir).

Queries that can be expressed in SQL have a DuckDB reference query alongside, and the tests compare
the two results. Archives and models are written to a new folder under the shared directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    raise_error,
    sha1,
    sha2,
    when,
)

from clickcast.llm import bpe
from clickcast.llm.decontamination import mark_contaminated
from clickcast.llm.jaccard_join import jaccard_components
from clickcast.llm.kneser_ney import train_kneser_ney
from clickcast.llm.language_id import fit_language_model
from clickcast.llm.line_dedup import drop_common_lines
from clickcast.llm.quality_classifier import document_statistics, fit_quality_model
from clickcast.llm.quality_rules import apply_quality_rules
from clickcast.llm.substring_dedup import remove_repeated_passages
from clickcast.llm.warc import read_archives, write_archives
from clickcast.runtime import materialize, new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the id string mod `n_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizers."""
    docs = read_table(spark, sf_dir, "documents")
    return bpe.encode(docs, bpe.Tokenizer(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    df = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    return df.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_removed_lines", "lost_chars"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM ranked
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisits for duplicate payloads, and read the records back."""
    folder = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    # These archives were just written, so fail on any corruption instead of tolerating it.
    error_message = concat_ws(" ", "damage", lit("in"), "archive", lit("at"), "start")
    record_type = when(col("damage").isNull(), col("record_type"))
    is_response = col("record_type") == "response"
    size = when(is_response, length("payload")).otherwise(col("stated_bytes"))
    digest = when(is_response, sha1("payload")).otherwise(lower(F.hex("stated_digest")))
    return read_archives(spark, folder).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        record_type.otherwise(raise_error(error_message)).alias("record_type"),
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    marked = mark_contaminated(docs, benchmark)
    return marked.select("doc_id", "contaminated", "reparameterised", "item_ids")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report the removed spans."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    has_repeats = (col("removed_bytes") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "removed_bytes", "removed_spans", "text"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the common lines dropped from each document, and hash the remaining text."""
    cleaned = drop_common_lines(read_table(spark, sf_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of all documents, holding out a third of the labels from training."""
    held_out = in_fold(3, 1)
    statistics = materialize(
        document_statistics(read_table(spark, sf_dir, "documents"))
    )
    model = fit_quality_model(
        statistics, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(statistics).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding out a seventh of them from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_kneser_ney(
        docs.filter(~held_out), new_scratch_path(spark, "kneser-ney")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a fifth of them from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_language_model(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("similarity").alias("score"),
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles, and count their edges."""
    return jaccard_components(read_table(spark, sf_dir, "documents"))
