"""Token totals by source, language and tokenizer version, maintained from signed changes.

Totals are never recounted. A batch of changes holds, for each group, the documents and tokens
that it adds or takes away: an insert counts up, a delete counts down, a revised document takes
its old count away and adds the new one. Sums of batches are the totals.

A batch has an id and its own folder. Committing it again, after a failure or by mistake,
replaces that folder with the same numbers, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.tokens import token_ids

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, group and n_tokens under a tokenizer; null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([len(ids) // 4 for ids in token_ids(batch.column(3), tokenizer_file)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts], ["id", "source", "lang", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), "source", "lang", F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, source string, lang string, n_tokens bigint")
            .withColumn("tokenizer", F.lit(version)))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two sets of counted documents, added up by group.

    Both are summed with opposite signs, so inserts, deletes, revised counts and moves between
    groups need no join, and repeated rows count as often as they occur. Unchanged groups drop out.
    """
    def signed(counts: DataFrame, sign: int) -> DataFrame:
        return counts.select(*GROUP, F.lit(sign).cast("bigint").alias("documents"), (F.col("n_tokens") * sign).alias("tokens"))

    return (signed(before, -1).unionByName(signed(after, 1)).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))


def commit(changes: DataFrame, folder: str, batch_id: int) -> None:
    """Store a batch of changes; the same batch id again replaces what it stored."""
    changes.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each group that still has any, over all committed batches."""
    schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch int"
    return (spark.read.schema(schema).parquet(folder).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))
