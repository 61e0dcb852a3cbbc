"""Operators over stored points: marks, first and last points, range reads, profiles.

A store point is (InfluxIdentifier, DateTime, DataValue, UTCOffset), one per series and time.
A NaN or NULL value is stored but does not count as data for marks, first and last points.
Aggregates per series keep primitive buffers, so Spark runs them as hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.observations import is_number

POINT_COLUMNS = ["InfluxIdentifier", "DateTime", "DataValue", "UTCOffset"]


def series_end_time(points: DataFrame) -> DataFrame:
    """Time and value of the last point with a value, per series."""
    return (points.where(is_number("DataValue")).groupBy("InfluxIdentifier")
            .agg(F.max("DateTime").alias("last_entry"),
                 F.max_by("DataValue", "DateTime").alias("last_value")))


def series_start_time(points: DataFrame) -> DataFrame:
    """Time and value of the first point with a value, per series."""
    return (points.where(is_number("DataValue")).groupBy("InfluxIdentifier")
            .agg(F.min("DateTime").alias("first_entry"),
                 F.min_by("DataValue", "DateTime").alias("first_value")))


def marks(points: DataFrame) -> DataFrame:
    """High-water mark per series: the time of its last point that has a value."""
    return (points.where(is_number("DataValue")).groupBy("InfluxIdentifier")
            .agg(F.max("DateTime").alias("mark")))


def series_range(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Points of requested series strictly between optional bounds, once per request.

    ``requests`` has (InfluxIdentifier, start, end); a NULL bound is open. The identifier
    equality is a join key, and the bounds are range conditions evaluated on the join.
    """
    r = requests.select(F.col("InfluxIdentifier").alias("_rid"),
                        F.col("start").cast("timestamp_ntz").alias("start"),
                        F.col("end").cast("timestamp_ntz").alias("end"))
    cond = ((points["InfluxIdentifier"] == r["_rid"])
            & (r["start"].isNull() | (points["DateTime"] > r["start"]))
            & (r["end"].isNull() | (points["DateTime"] < r["end"])))
    return points.join(r, cond).select(*POINT_COLUMNS, "start", "end")


def series_profile(points: DataFrame) -> DataFrame:
    """Per series: points, points with a value, first and last time, least and greatest value."""
    valid = is_number("DataValue")
    value = F.when(valid, F.col("DataValue"))
    return points.groupBy("InfluxIdentifier").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if(valid).alias("n_valid"),
        F.min("DateTime").alias("first_time"), F.max("DateTime").alias("last_time"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def stale_store_series(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored series that no catalog row names (exact, case-sensitive match)."""
    per_series = points.groupBy("InfluxIdentifier").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("DateTime").alias("last_time"))
    named = catalog.select("InfluxIdentifier").where(F.col("InfluxIdentifier").isNotNull()).distinct()
    return per_series.join(named, "InfluxIdentifier", "left_anti")


def month_of(time: str) -> Column:
    """The month that holds a time, as its first day."""
    return F.trunc(F.col(time).cast("date"), "month")


def _by_time(rows: DataFrame, *aggregates: Column, partitions: int | None = None) -> DataFrame:
    """Aggregates per series and time, with the ``month`` of the time and its ``period``, if rows have one.

    Rows meet by series and month: neighbours in a source stay together, which keeps the shuffle
    small, and a long series still spreads over many tasks. For aggregates of structs each task
    sorts its rows once, which may spill, and holds no table of them. Spark merges partitions that
    are small when shuffled, though their sort may not be; with ``partitions`` there are so many.
    """
    by = ["InfluxIdentifier", "month"] if partitions is None else [partitions, "InfluxIdentifier", "month"]
    met = rows.withColumn("month", month_of("DateTime")).repartition(*by)
    return met.groupBy(*(c for c in ("period",) if c in rows.columns), "month", "InfluxIdentifier", "DateTime").agg(*aggregates)


def in_store_order(points: DataFrame) -> DataFrame:
    """One point per (series, time) of points with their ``period``, as ``collapse_repeats`` has them.

    Each task's points are in the order of period, month, series and time, from the sort that resolved them.
    """
    greatest = _by_time(points, F.max(F.struct("DataValue", "UTCOffset")).alias("_greatest"))
    return (greatest.sortWithinPartitions("period", "month", "InfluxIdentifier", "DateTime")
            .select("InfluxIdentifier", "DateTime", "_greatest.DataValue", "_greatest.UTCOffset", "period"))


def _one_per_time(rows: DataFrame, *first: str, partitions: int | None = None) -> DataFrame:
    """The greatest row per series and time, by the columns ``first``, then value, then offset; NULL ranks lowest.

    There always is one. Asking for it keeps the sort for readers that use only series and times; without
    an aggregate, each task would hold a hash table of all its times.
    """
    return (_by_time(rows, F.max(F.struct(*first, "DataValue", "UTCOffset")).alias("_greatest"), partitions=partitions)
            .where(F.col("_greatest").isNotNull())
            .select("InfluxIdentifier", "DateTime", "_greatest.DataValue", "_greatest.UTCOffset", "month"))


def resolve_current(loads: DataFrame, partitions: int | None = None) -> DataFrame:
    """Current points of a store made of loads: one per (series, time).

    The newest load wins; within a load the greatest value, then the greatest offset.
    """
    return _one_per_time(loads, "load_id", partitions=partitions).select(*POINT_COLUMNS)


def collapse_repeats(points: DataFrame) -> DataFrame:
    """One point per (series, time) within a batch: greatest value, then greatest offset."""
    return _one_per_time(points).select(*POINT_COLUMNS)


def overlay(older: DataFrame, newer: DataFrame, with_month: bool = False) -> DataFrame:
    """Points of both, one per (series, time); a newer point replaces an older one.

    Of several newer points at one time the greatest value counts, then the greatest offset. With
    ``with_month`` they keep the month by which they were gathered.
    """
    points = _one_per_time(older.select(*POINT_COLUMNS, F.lit(0).alias("load_id"))
                           .unionByName(newer.select(*POINT_COLUMNS, F.lit(1).alias("load_id"))), "load_id")
    return points if with_month else points.select(*POINT_COLUMNS)


def with_validity(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Points with ``valid``: the value is a number and none of the series' no-data values.

    A series' no-data values are those that any of its catalog rows gives.
    """
    nodata = (catalog.where(F.col("InfluxIdentifier").isNotNull()).groupBy("InfluxIdentifier")
              .agg(F.collect_set("NoDataValue").alias("nodata")))  # a few values per series
    missing = F.coalesce(F.array_contains("nodata", F.col("DataValue")), F.lit(False))
    return (points.join(nodata, "InfluxIdentifier", "left")
            .withColumn("valid", is_number("DataValue") & ~missing).drop("nodata"))


def daily_summaries(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per series and day: points, valid points, and their least, mean and greatest value.

    Days are those of the stored local time. A day without valid points keeps its row.
    """
    value = F.when(F.col("valid"), F.col("DataValue"))
    if "month" not in points.columns:
        points = points.withColumn("month", month_of("DateTime"))
    # With the month, points that were gathered by it (see ``overlay``) need no further shuffle.
    return (with_validity(points, catalog)
            .groupBy("InfluxIdentifier", "month", F.to_date("DateTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_points"), F.count_if("valid").alias("n_valid"),
                 F.min(value).alias("min_value"), F.avg(value).alias("mean_value"), F.max(value).alias("max_value"))
            .drop("month"))


def stored_extents(points: DataFrame) -> DataFrame:
    """Per series: how many points are stored, whatever their values, and their first and last time."""
    return points.groupBy("InfluxIdentifier").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("DateTime").alias("first_time"), F.max("DateTime").alias("last_time"))


def changed_points(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Source points that the store lacks ('added') or holds with another value or offset ('changed').

    Of several source points at one time the greatest value counts, then the greatest offset.
    """
    both = source.select(*POINT_COLUMNS, F.lit(True).alias("is_source")).unionByName(
        stored.select(*POINT_COLUMNS, F.lit(False).alias("is_source")))
    point = F.struct("DataValue", "UTCOffset")
    met = _by_time(both, F.max(F.when(F.col("is_source"), point)).alias("new"), F.max(F.when(~F.col("is_source"), point)).alias("old"))
    same = F.col("new.DataValue").eqNullSafe(F.col("old.DataValue")) & F.col("new.UTCOffset").eqNullSafe(F.col("old.UTCOffset"))
    return (met.where(F.col("new").isNotNull() & (F.col("old").isNull() | ~same))
            .select("InfluxIdentifier", "DateTime", F.when(F.col("old").isNotNull(), "changed").otherwise("added").alias("change"),
                    "new.DataValue", "new.UTCOffset", F.col("old.DataValue").alias("old_value"), F.col("old.UTCOffset").alias("old_offset")))
