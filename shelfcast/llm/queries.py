"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    quality_rules,
    toxicity,
    url_filter,
)
from shelfcast.llm.shingles import JaccardSimilarity
from shelfcast.llm.token_pieces import tokenize_and_chunk
from shelfcast.llm.url_filter import ALLOW, BLOCK, UrlRule
from shelfcast.sources import folders
from shelfcast.sources.scratch import materialize, resolve_output_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a token classifier."""
    pages = read_table(spark, data_dir, "pages")
    segmented = materialize(
        url_filter.segment_urls(pages, url_filter.fit_segmenter(pages))
    )
    model = url_filter.fit_naive_bayes(
        segmented, url_filter.has_blocklisted_host_word()
    )
    classified = url_filter.classify_urls(segmented, URL_RULES, model)
    tokens = F.array_join("tokens", " ").alias("tokens")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_odds", tokens
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failure bits, then apply the current policy."""
    docs = read_table(spark, data_dir, "documents")
    metrics = quality_rules.write_quality_metrics(
        docs, resolve_output_path(spark, output_dir, "quality_ledger")
    )
    return quality_rules.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning line counts and a digest of the kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.keep_bitmaps(docs, min_chars=40, min_docs=5)
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(
        docs, benchmark, window=13, min_hit_percent=5
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard_join.near_copy_classes(
        docs, JaccardSimilarity(width=4, percent=85)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(fold=2, n_folds=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the masked language model on all documents and use it to score each one."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_documents(docs, lm_scoring.fit_masked_model(docs))


def sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its token ids.

    Set `with_ids` to include the `ids` column, which `packing.assemble_sequences` requires.
    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_and_chunk(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH, with_ids
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `sequence_layout` for all documents."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(fold=1, n_folds=3)
    model = language_id.fit_language_id_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, or false if it is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
