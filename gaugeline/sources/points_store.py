"""The points store: an append-only Parquet table of loads.

Layout under the store folder:

* ``points/load_id=N/period=P/``: the points written by load ``N``, one per series and time, by
  year, and sorted by month, series and time inside, so that series and time filters skip data;
* ``load_marks/load_id=N/``: per series, the time of the last point with a value in load ``N``;
* ``withdrawn/load_id=N/``: series whose points in an earlier load don't count from load ``N`` on;
* ``loads/``: one row per load (id, kind, row count, rows without a value, time written).

A write never rewrites another load. Re-writing load ``N`` (a retried task or a replayed
streaming batch) replaces only that load's folder, so it is idempotent. The current
store is resolved on read: per (series, time) the newest load wins, and within a load the
greatest value, then the greatest offset. Only years that several loads hold need resolving, and
a read of a time range opens only its years. ``compact`` adds a load that holds all current
points and ``delete_all`` one that holds none; from then on older loads are not read, and their
folders may be removed to free space.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeline import schemas
from gaugeline.operators import points as P
from gaugeline.operators.observations import is_number

LOADED_POINTS = T.StructType(schemas.POINTS.fields + [T.StructField("load_id", T.LongType(), True),
                                                      T.StructField("period", T.DateType(), True)])

MARKS = T.StructType([
    T.StructField("InfluxIdentifier", T.StringType(), True),
    T.StructField("mark", T.TimestampNTZType(), True),
])

WITHDRAWN = "InfluxIdentifier string, withdrawn bigint"

LOAD_LOG = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("n_points", T.LongType(), True),
    T.StructField("n_invalid", T.LongType(), True),
    T.StructField("withdraws", T.BooleanType(), True),
    T.StructField("written_at", T.TimestampNTZType(), True),
])

_REPLACES_OLDER = ("compacted", "delete_all")


def period_of(time: Column | str) -> Column:
    """The year that holds a time, as its first day; times that are null have one, too."""
    time = F.col(time) if isinstance(time, str) else time
    return F.coalesce(F.trunc(time.cast("date"), "year"), F.lit(_dt.date(1000, 1, 1)))


def _local(time: _dt.datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")


class PointsStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.points_path = f"{self.path}/points"
        self.log_path = f"{self.path}/loads"

    # ------------------------------------------------------------------ creation

    @classmethod
    def create(cls, spark: SparkSession, path: str, initial: DataFrame | None = None,
               kind: str = "initial") -> "PointsStore":
        """Create a store, optionally holding ``initial`` points as load 0.

        Fails if the folder already holds a store.
        """
        store = cls(spark, path)
        spark.createDataFrame([], LOAD_LOG).write.mode("error").parquet(store.log_path)
        spark.createDataFrame([], LOADED_POINTS).write.partitionBy("load_id", "period").parquet(store.points_path)
        if initial is not None:
            store.append(initial, kind=kind, load_id=0)
        return store

    # ------------------------------------------------------------------ reads

    def load_log(self) -> DataFrame:
        """One row per load; a replayed load keeps its latest entry."""
        log = self.spark.read.schema(LOAD_LOG).parquet(self.log_path)
        latest = F.max(F.struct("written_at", "kind", "n_points", "n_invalid", "withdraws")).alias("_e")
        return log.groupBy("load_id").agg(latest).select(
            "load_id", "_e.kind", "_e.n_points", "_e.n_invalid", "_e.withdraws", "_e.written_at")

    def _log_rows(self) -> list:
        # The load log has one row per load: small by construction.
        return self.load_log().orderBy("load_id").collect()

    def next_load_id(self) -> int:
        rows = self._log_rows()
        return (max(r["load_id"] for r in rows) + 1) if rows else 0

    def _files(self) -> DataFrame:
        return self.spark.read.schema(LOADED_POINTS).parquet(self.points_path)

    def _first_load(self, log: list) -> int:
        """The newest load that replaces all older ones; 0 without one."""
        return max((r["load_id"] for r in log if r["kind"] in _REPLACES_OLDER), default=0)

    def _withdrawn(self, log: list) -> DataFrame | None:
        """Series and loads (InfluxIdentifier, load_id) whose points don't count any more."""
        first = self._first_load(log)
        paths = [f"{self.path}/withdrawn/load_id={r['load_id']}" for r in log if r["withdraws"] and r["load_id"] >= first]
        if not paths:
            return None
        return (self.spark.read.schema(WITHDRAWN).parquet(*paths).where(F.col("withdrawn") >= first)
                .select("InfluxIdentifier", F.col("withdrawn").alias("load_id")).distinct())

    def _in_use(self, log: list) -> DataFrame:
        files = self._files().where(F.col("load_id") >= F.lit(self._first_load(log)))
        withdrawn = self._withdrawn(log)
        return files if withdrawn is None else files.join(withdrawn, ["InfluxIdentifier", "load_id"], "left_anti")

    def loads(self) -> DataFrame:
        """The points of all loads in use, with their ``load_id`` and ``period``."""
        return self._in_use(self._log_rows())

    def load(self, load_id: int) -> DataFrame:
        """The points of one load (partition pruning reads only its folder)."""
        return self._files().where(F.col("load_id") == F.lit(load_id)).select(*P.POINT_COLUMNS)

    def periods(self, first: int = 0) -> dict[int, set[_dt.date]]:
        """The years that each load from ``first`` on touches, logged or not, by its folders."""
        found: dict[int, set[_dt.date]] = {}
        for file in self._files().inputFiles():
            parts = dict(p.split("=", 1) for p in file.split("/") if p.startswith(("load_id=", "period=")))
            if int(parts["load_id"]) >= first:
                found.setdefault(int(parts["load_id"]), set()).add(_dt.date.fromisoformat(parts["period"]))
        return found

    def current(self, since: _dt.datetime | None = None, until: _dt.datetime | None = None,
                summarised: bool = False) -> DataFrame:
        """Current points, one per (series, time), optionally from ``since`` to ``until``, both included.

        The newest load wins. Points of years that only one load holds are returned as scanned.
        ``summarised`` is for readers that reduce the points to a few rows: loads are resolved in all
        of the session's shuffle partitions, which takes less memory a task, but would make many files.
        """
        log = self._log_rows()
        points = self._in_use(log)
        if since is not None:
            points = points.where((F.col("period") >= F.lit(since.date().replace(month=1, day=1))) & (F.col("DateTime") >= _local(since)))
        if until is not None:
            points = points.where((F.col("period") <= F.lit(until.date())) & (F.col("DateTime") <= _local(until)))
        held = Counter(p for years in self.periods(self._first_load(log)).values() for p in years)
        shared = F.col("period").isin([p for p, n in held.items() if n > 1])
        if max(held.values(), default=0) <= 1:
            return points.select(*P.POINT_COLUMNS)
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions")) if summarised else None
        resolved = P.resolve_current(points.where(shared), partitions)
        if min(held.values()) > 1:
            return resolved
        return points.where(~shared).select(*P.POINT_COLUMNS).unionByName(resolved)

    def marks(self) -> DataFrame:
        """Per series, the time of the last current point that has a value.

        When no load after the first stored a NaN or NULL value, a point with a value can
        only be replaced by another point with a value, so the marks over all loads equal
        the marks over the current points. Then the marks kept with each load are enough, and
        no point is read.
        """
        log = self._log_rows()
        first = self._first_load(log)
        rows = [r for r in log if r["load_id"] >= first and (r["n_points"] or 0) > 0]
        logged = set(self.periods(first)) <= {r["load_id"] for r in rows}
        if logged and all((r["n_invalid"] or 0) == 0 for r in rows[1:]):
            return self._marks_of_loads([r["load_id"] for r in rows], self._withdrawn(log))
        return P.marks(self.current())

    def _marks_of_loads(self, load_ids: list[int], withdrawn: DataFrame | None) -> DataFrame:
        if not load_ids:
            return self.spark.createDataFrame([], MARKS)
        base = f"{self.path}/load_marks"
        kept = (self.spark.read.schema(T.StructType([*MARKS.fields, T.StructField("load_id", T.LongType())]))
                .option("basePath", base).parquet(*[f"{base}/load_id={i}" for i in load_ids]))
        if withdrawn is not None:
            kept = kept.join(withdrawn, ["InfluxIdentifier", "load_id"], "left_anti")
        return kept.groupBy("InfluxIdentifier").agg(F.max("mark").alias("mark"))

    def snapshot_marks(self, label: str) -> DataFrame:
        """Write the current marks once and return them read back.

        Marks are lazy over the store's files; a snapshot keeps them fixed while the same
        run appends loads, and cuts the lineage of the aggregate that made them.
        """
        path = f"{self.path}/marks/{label}"
        self.marks().write.mode("overwrite").parquet(path)
        return self.read_marks(label)

    def read_marks(self, label: str) -> DataFrame:
        return self.spark.read.schema(MARKS).parquet(f"{self.path}/marks/{label}")

    # ------------------------------------------------------------------ writes

    def append(self, points: DataFrame, kind: str, load_id: int | None = None,
               withdraws: DataFrame | None = None, distinct: bool = False) -> DataFrame:
        """Write ``points`` as load ``load_id`` (next free id by default) and return them.

        Points repeated within the load are stored once: the greatest value, then offset. With
        ``distinct``, the caller vouches that none repeats, and they are written without a shuffle.
        ``withdraws`` names series and earlier loads (InfluxIdentifier, load_id) whose points don't
        count any more once this load is logged; what other loads hold at those times does again.

        The returned DataFrame reads the written files back, so later jobs see exactly the
        rows that were stored, not a re-evaluation of the lineage that produced them.
        """
        if load_id is None:
            load_id = self.next_load_id()
        # Row counts are observed while the load is written, without a second pass.
        seen = Observation(f"load-{load_id}")
        placed = points.select(*P.POINT_COLUMNS).withColumn("period", period_of("DateTime"))
        staged = (placed.sortWithinPartitions("period", P.month_of("DateTime"), "InfluxIdentifier", "DateTime") if distinct
                  else P.in_store_order(placed))
        # Each task writes the years it has: moving all points once more would only save files.
        (staged.observe(seen, F.count(F.lit(1)).alias("n"), F.count_if(~is_number("DataValue")).alias("bad"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("period").parquet(f"{self.points_path}/load_id={load_id}"))
        stats = seen.get
        written = self.load(load_id)
        P.marks(written).write.mode("overwrite").parquet(f"{self.path}/load_marks/load_id={load_id}")
        if withdraws is not None:
            (withdraws.select("InfluxIdentifier", F.col("load_id").alias("withdrawn")).write.mode("overwrite")
             .parquet(f"{self.path}/withdrawn/load_id={load_id}"))
        self._log(load_id, kind, stats.get("n", 0), stats.get("bad", 0), withdraws is not None)
        return written

    def reserve(self, load_id: int, kind: str) -> None:
        """Log a load before it is written, so that no other load takes its id."""
        self._log(load_id, kind, 0, 0)

    def _log(self, load_id: int, kind: str, n_points: int, n_invalid: int, withdraws: bool = False) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(int(load_id), kind, int(n_points or 0), int(n_invalid or 0), withdraws, now)]
        self.spark.createDataFrame(row, LOAD_LOG).coalesce(1).write.mode("append").parquet(self.log_path)

    def delete_all(self) -> DataFrame:
        """Remove every stored series: readers find an empty table of the same columns."""
        self._log(self.next_load_id(), "delete_all", 0, 0)
        return self.current()

    def compact(self) -> DataFrame:
        """Write all current points as one new load, which replaces the older ones for readers.

        Nothing is overwritten: until the new load is logged, readers use the older loads, so a
        compaction may stop at any point.
        """
        if len(self.periods(self._first_load(self._log_rows()))) <= 1:
            return self.current()
        return self.append(self.current(), kind="compacted", distinct=True)
