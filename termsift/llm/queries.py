"""The corpus-preparation queries over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import archives as web
from termsift.llm import byte_pairs, collocations, filter_audit, language_model, mixing, perplexity, quality_rules, sanitise, shingle_join
from termsift.plans.catalog import table
from termsift.session import scratch_location


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return shingle_join.link_similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, and whether the current quality policy keeps it."""
    ledger = quality_rules.rule_ledger(table(spark, folder, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes().alias("kept"),
        "failed_rules",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    mixed = mixing.schedule(table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken", F.size("turns").alias("n_turns"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and what they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.round_trips(table(spark, folder, "documents"), ranks)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document shows personal data, or words that reveal it."""
    found = sanitise.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, sanitise.KINDS),
        F.sha2(sanitise.listed(F.col("entities")).cast("binary"), 256).alias("base_sha256"),
        sanitise.listed(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the captures read back from the archives."""
    archives = scratch_location(spark, "archives")
    web.write_archives(table(spark, folder, "pages"), archives)
    return web.capture_histories(spark, archives)


def trusted_text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good and harmless."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return perplexity.classify(table(spark, folder, "documents"), trusted)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned from four fifths of them."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 1"
    return language_model.score_documents(table(spark, folder, "documents"), held_out=held_out)


def best_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.top_collocations(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, in every order of them."""
    return filter_audit.audit_filter_orders(table(spark, folder, "documents"), table(spark, folder, "labels"))
