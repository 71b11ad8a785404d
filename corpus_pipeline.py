"""From raw documents to training tokens: five stages, each over all that the one before it kept."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.bpe import bpe_round_trip
from parcelmart.llm.decontamination import without_contaminated
from parcelmart.llm.near_duplicates import without_near_duplicates
from parcelmart.llm.quality import learn_quality, quality_column
from parcelmart.llm.queries import KEEP_QUALITY
from parcelmart.llm.secret_scan import redact_secrets
from parcelmart.llm.texts import bound_batches, read_table, stored
from parcelmart.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, doesn't reject."""
    net = learn_quality(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return bound_batches(docs).where(quality_column(F.col("text"), net) >= KEEP_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (3-word shingles, 3 bits)."""
    return without_near_duplicates(docs, "doc_id", "text", words=3, max_bits=3)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, "text", read_table(spark, sf_dir, "benchmark"), "text")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date."""
    hidden = redact_secrets(docs, "text", work_folder(spark, "secret-ledger"))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return bpe_round_trip(docs, "doc_id", "text", vocabulary, keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``; each result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
