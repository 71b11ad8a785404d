"""The corpus operators applied to a folder of Parquet tables with production parameters.

Every function takes ``(spark, root)`` and reads whole tables ``<root>/<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.bpe import bpe_round_trip
from parcelmart.llm.context_mixing import score_texts
from parcelmart.llm.decontamination import contaminated
from parcelmart.llm.languages import language_column, learn_languages
from parcelmart.llm.licenses import PHRASES, find_licenses
from parcelmart.llm.near_duplicates import near_duplicate_groups
from parcelmart.llm.quality import learn_quality, quality_column
from parcelmart.llm.secret_scan import scan_versions
from parcelmart.llm.sequence_files import in_key_order, read_sequences, text_ids, write_sequences
from parcelmart.llm.texts import bound_batches, read_table, stored
from parcelmart.llm.token_alignment import aligned_tokens, with_link_counts
from parcelmart.llm.warc import read_records, with_revisits, write_bundles
from parcelmart.session import work_folder

KEEP_QUALITY = 0.3


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), "doc_id", "text", words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger: counts, digest and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_versions(docs, "text", work_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("findings").alias("spans"),
    )


def bpe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document under the byte-level vocabulary of 50,000 merges."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return bpe_round_trip(read_table(spark, root, "documents"), "doc_id", "text", vocabulary)


def _fold(key: str, folds: int) -> Column:
    """Fold of a row by the checksum of its key, the same in every run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of two folds in three."""
    docs = read_table(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    filters = learn_languages(docs.where(~held_out), "doc_id", "text", "lang")
    found = bound_batches(docs).select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item with at most one edit in ten characters."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return contaminated(docs, "doc_id", "text", benchmark, "item_id", "text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    net = learn_quality(docs, labels.where(_fold("doc_id", 5) != 0), "doc_id", "text", "quality")
    scored = bound_batches(docs).select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), quality_column(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC bundles, repeated payloads as revisits, and report what reads back."""
    pages = with_revisits(read_table(spark, root, "pages").select("page_id", "url", "html"), "page_id", "html", least=1000)
    folder = work_folder(spark, "archive")
    index = write_bundles(
        pages.select(F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"), F.col("refers_to").cast("string")),
        folder,
    )
    return read_records(index, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document: phrases with their places, and notices found by similarity."""
    found = find_licenses(read_table(spark, root, "documents"), "doc_id", "text")
    places = F.concat(*[F.col(f"starts.{label}") for label in PHRASES])
    named = F.array_compact(F.array(*[F.when(F.size(f"starts.{label}") > 0, F.lit(label)) for label in PHRASES]))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, "notices")).alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.col("containment")).alias("score"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six folds in seven."""
    docs = read_table(spark, root, "documents").withColumn("held_out", _fold("doc_id", 7) == 2)
    return score_texts(docs, "doc_id", "text", "held_out")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to record files in id order, and report what reads back.

    Id 0 ends each document. ``start`` is the place of a document in the whole stream of ids.
    """
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    docs, folder = read_table(spark, root, "documents").select("doc_id", "text"), work_folder(spark, "token-ids")
    index = write_sequences(in_key_order(docs, "doc_id", "text"), "doc_id", "text", folder, text_ids(vocabulary, end_id=0), n_ids=50_257)
    return read_sequences(index, folder).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual each link is."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocabulary, pieces = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    tokens = aligned_tokens(read_table(spark, root, "documents"), "doc_id", "text", vocabulary, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    kept = stored(tokens.select(F.col("key").alias("doc_id"), "n_a", "n_b", digest.alias("groups_sha256"), "link_a", "link_b"), "aligned-tokens")
    # A group ends where two tokens end together, so there are as many groups as links.
    return with_link_counts(kept).select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
