"""Ready-made corpus jobs, each from ``(spark, folder)`` over the folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.decontamination import contained_items
from gaugeline.llm.lattice_model import score_documents
from gaugeline.llm.fingerprint_classes import fingerprint_classes
from gaugeline.llm.license_rules import license_matches
from gaugeline.llm.main_text import main_texts
from gaugeline.llm.packing import pack_sequences
from gaugeline.llm.quality_classifier import classify, fit, is_rejected
from gaugeline.llm.rule_ledger import passes, rule_ledger
from gaugeline.llm.similarity_join import similarity_classes
from gaugeline.llm.source_divergence import source_divergence
from gaugeline.llm.token_alignment import align_tokens, link_support
from gaugeline.llm.warc_archives import read_archives, write_archives
from gaugeline.session import materialize, new_work_dir

GOOD = "quality = 1 AND toxic = 0"  # what the labels call a document to keep


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in packed sequences of 2048 tokens."""
    packed = pack_sequences(_table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies, named by the smallest doc_id in it."""
    return similarity_classes(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule measurements and whether the standard policy keeps it."""
    ledger = rule_ledger(_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("standard-1").alias("kept"), "failures")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's classifier scores and whether it is kept."""
    docs = _table(spark, folder, "documents")
    scores = classify(docs, fit(docs, _table(spark, folder, "labels"), GOOD))
    return scores.withColumn("kept", ~is_rejected())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents show."""
    return license_matches(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"), text_col="text")
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives under the checkpoint folder and read them back."""
    archives = new_work_dir(spark, "archives")
    archives = archives if "://" in archives or archives.startswith("file:") else f"file://{archives}"
    written = materialize(write_archives(_table(spark, folder, "pages"), archives), "archive-list")
    return read_archives(written, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them, by id, is held out."""
    return score_documents(_table(spark, folder, "documents"), "crc32(CAST(doc_id AS string)) % 10 = 0", tokenizer_file())


def fingerprint_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its class of near copies."""
    return fingerprint_classes(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms each source prefers."""
    return source_divergence(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer's tokens correspond in each document."""
    aligned = align_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    found = link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
