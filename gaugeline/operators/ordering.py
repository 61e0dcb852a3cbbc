"""Global numbering without moving a whole table into one task.

A window with no ``PARTITION BY`` sorts the whole table in a single task. Instead the
table is range-partitioned by the sort key, each row takes its position inside its
partition from ``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower 33 bits), and each partition's offset comes from a table with one row
per partition. A tie-breaker on the input position keeps sort keys unique, so even a run
of identical rows spreads over several range partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.session import materialize

_LOW_BITS = 33


def _sorted_with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows in order, each with its partition and its index inside the partition.

    Both steps are written once under the checkpoint folder: the input so that
    range sampling and the sort read it once and its positions are fixed, and the sorted
    result so that the per-partition counts and the rows they number are the same rows.
    """
    staged = materialize(df.withColumn("_input_pos", F.monotonically_increasing_id()), "order-input")
    ordered = staged.orderBy(*order, F.col("_input_pos"))
    mid = F.monotonically_increasing_id()
    positioned = (ordered.withColumn("_mid", mid)
                  .withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS))
                  .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))))
    return materialize(positioned, "order-positions")


def _partition_offsets(positioned: DataFrame, weight: Column) -> DataFrame:
    """Exclusive running total of ``weight`` per range partition: one row per partition."""
    per_part = positioned.groupBy("_part").agg(F.sum(weight).alias("_part_total"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_part", F.coalesce(F.sum("_part_total").over(running), F.lit(0))
                           .cast("long").alias("_offset"))


def number_rows(df: DataFrame, order: list[Column], out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1..n in the given order; rows tied on the order keep their input order."""
    positioned = _sorted_with_position(df, order)
    offsets = _partition_offsets(positioned, F.lit(1))
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.col("_offset") + F.col("_local") + 1).drop(
        "_input_pos", "_mid", "_part", "_local", "_offset")


def rank_rows(df: DataFrame, keys: list[str], out: str = "rank") -> DataFrame:
    """Add SQL ``RANK()`` over ``keys`` ascending: equal keys share the smallest position.

    Rows are first counted per distinct key, so a key held by many rows is one group row.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    positioned = _sorted_with_position(groups, [F.col(k).asc() for k in keys])
    offsets = _partition_offsets(positioned, F.col("_n"))
    within = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (positioned.join(F.broadcast(offsets), "_part")
              .withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
              .select(*keys, (F.col("_offset") + F.col("_before") + 1).cast("long").alias(out)))
    return df.join(ranked, [df[k].eqNullSafe(ranked[k]) for k in keys]).select(
        df["*"], ranked[out])
