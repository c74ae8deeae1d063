"""From raw documents to a tokenised training mix, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)``.  Its result is written
as Parquet to the shared checkpoint folder and read again as the next one's
``docs``, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import byte_pairs, mixing, quality_rules, sanitise, shingle_join
from termsift.plans.catalog import table
from termsift.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the current quality policy rejects."""
    return quality_rules.keep_good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by their shingles, keep the one with the smallest id.

    Rows that repeat an id are one document; rows without an id stay.
    """
    groups = shingle_join.link_similar_documents(docs)
    first = stored(groups.where("doc_id = component_id").select("doc_id").distinct(), "documents-to-keep")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by what they are."""
    return sanitise.sanitise_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, in serving order."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids of the vocabulary in the folder ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_documents(docs, ranks)
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", generalise_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
