"""Finding periods in which a series lacks valid readings although its usual rhythm would give some.

A series may hold a large share of all points, so no step gathers one: points are ordered within
a series and month, and months are joined up through one small row each. Interval lengths are
counted before the usual one is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators import points as P
from gaugeline.session import materialize

GAP_FACTOR = 1.5  # an interval is a gap when it is longer than so many usual ones


def _seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("decimal(20,6)")


def _ranked(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid points with their rank in their month and the time since the valid point before, and each month's last point."""
    month = Window.partitionBy("InfluxIdentifier", "month")
    in_time = month.orderBy("DateTime")
    marked = P.with_validity(points.where(F.col("DateTime").isNotNull()), catalog).select(
        "InfluxIdentifier", "DateTime", "valid", F.trunc(F.col("DateTime").cast("date"), "month").alias("month"))
    ranked = marked.withColumn("rank", F.row_number().over(in_time)).withColumn("n", F.count(F.lit(1)).over(month))
    before = F.last(F.when(F.col("valid"), F.struct("DateTime", "rank")), ignorenulls=True)
    # Lengths and counts repeat, so they take less space than the time and rank of the point before.
    return (ranked.withColumn("before", before.over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.col("valid") | (F.col("rank") == F.col("n")))
            .withColumns({"since": F.col("DateTime") - F.col("before.DateTime"), "n_invalid": F.col("rank") - F.col("before.rank") - 1})
            .drop("before"))


def _intervals(ranked: DataFrame) -> DataFrame:
    """The time between successive valid points of a series, and the invalid points in it."""
    valid = F.col("valid")
    within = ranked.where(valid & F.col("since").isNotNull()).select(
        "InfluxIdentifier", (F.col("DateTime") - F.col("since")).alias("gap_start"), F.col("DateTime").alias("gap_end"),
        F.col("n_invalid").cast("long"))

    months = ranked.groupBy("InfluxIdentifier", "month").agg(
        F.max("n").alias("n"),
        F.min(F.when(valid, F.col("DateTime"))).alias("first_time"), F.min(F.when(valid, F.col("rank"))).alias("first_rank"),
        F.max(F.when(valid, F.col("DateTime"))).alias("last_time"), F.max(F.when(valid, F.col("rank"))).alias("last_rank"))
    earlier = Window.partitionBy("InfluxIdentifier").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    placed = months.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    last = F.when(F.col("last_time").isNotNull(),
                  F.struct(F.col("last_time").alias("time"), (F.col("offset") + F.col("last_rank")).alias("place")))
    across = (placed.withColumn("before", F.last(last, ignorenulls=True).over(earlier))
              .where(F.col("first_time").isNotNull() & F.col("before").isNotNull())
              .select("InfluxIdentifier", F.col("before.time").alias("gap_start"), F.col("first_time").alias("gap_end"),
                      (F.col("offset") + F.col("first_rank") - F.col("before.place") - 1).alias("n_invalid")))
    return within.unionByName(across).withColumn("seconds", _seconds(F.col("gap_start"), F.col("gap_end")))


def _usual(intervals: DataFrame) -> DataFrame:
    """Per series, the shortest interval length that at least half of its intervals don't exceed."""
    lengths = intervals.groupBy("InfluxIdentifier", "seconds").agg(F.count(F.lit(1)).alias("n"))
    series = Window.partitionBy("InfluxIdentifier")
    up_to = F.sum("n").over(series.orderBy("seconds"))
    return (lengths.withColumn("up_to", up_to).withColumn("total", F.sum("n").over(series))
            .where(F.col("up_to") * 2 >= F.col("total"))
            .groupBy("InfluxIdentifier").agg(F.min("seconds").alias("usual")))


def series_gaps(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Intervals between valid points that are longer than 1.5 times the series' usual interval.

    ``points`` holds one point per series and time. ``n_invalid`` counts the points that arrived
    in the gap without a usable value, so 0 means that nothing arrived. The time before a series'
    first valid point and after its last is no gap, and two valid points alone show no rhythm.
    """
    # Both the usual length and the gaps need the intervals: order the points once.
    intervals = _intervals(materialize(_ranked(points, catalog), "ranked-points"))
    return (intervals.join(_usual(intervals), "InfluxIdentifier").where(F.col("seconds") > F.col("usual") * F.lit(GAP_FACTOR).cast("decimal(2,1)"))
            .select("InfluxIdentifier", "gap_start", "gap_end", F.col("seconds").cast("double").alias("gap_seconds"),
                    F.col("usual").cast("double").alias("usual_seconds"), "n_invalid"))
