"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder), where the folder holds the tables that a stage needs
besides the documents, and returns the documents it keeps with their own columns; the last
returns packed sequences. ``run`` writes each stage's result as Parquet and reads it back, so a
lost executor never costs more than the current stage.

Stages decide on rows, not on ids: documents without an id, and different documents under one id,
are each judged for themselves. ``docs`` has to be a written table, whose rows keep their order.
Null texts count as empty ones. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import queries
from gaugeline.llm.decontamination import contained_items
from gaugeline.llm.packing import pack_sequences
from gaugeline.llm.quality_classifier import classify, fit, is_rejected
from gaugeline.llm.rule_ledger import keep_passing
from gaugeline.llm.similarity_join import similarity_classes
from gaugeline.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of its column, which no other has."""
    key = "row_number"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.monotonically_increasing_id()), key


def _without(docs: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """Documents whose number is not in the first column of ``rows``, without that number."""
    hit = rows.select(F.col(rows.columns[0]).alias("hit")).distinct()
    return docs.join(hit, docs[key] == hit["hit"], "left_anti").drop(key)


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality rules; null and empty texts don't."""
    return keep_passing(docs, "standard-1")


def apply_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't reject; null and empty texts are judged as texts without words."""
    model = fit(docs, _table(spark, folder, "labels"), queries.GOOD)
    docs, key = _with_key(docs)
    return _without(docs, key, classify(docs, model, key).where(is_rejected()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first, of each class of near copies; null and empty texts are copies of nothing."""
    docs, key = _with_key(docs)
    return _without(docs, key, similarity_classes(docs, key).where(F.col("component_id") != F.col(key)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item; null and empty texts contain none."""
    docs, key = _with_key(docs)
    items = _table(spark, folder, "benchmark").withColumnRenamed("item_id", "item")
    return _without(docs, key, contained_items(docs, items, key, item_col="item"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document's pieces, with their places in packed sequences; null and empty texts are one end token."""
    # Earlier stages' workers may still hold memory, so packing keeps fewer words than it would alone.
    return pack_sequences(docs, queries.tokenizer_file(), kept_words=300_000)


STAGES = [
    ("quality_rules", apply_rules),
    ("quality_classifier", apply_classifier),
    ("near_copies", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
