"""Keeping the points store in step with arriving source rows.

Progress lives in a streaming checkpoint folder, so a stopped stream resumes after its last
committed batch. Marks are snapshotted into that folder when the stream first starts; a
restart reuses them, so what is loaded does not depend on how arrivals were batched.

Each micro-batch is appended to the store as one load. The load id of a batch is recorded
before its points are written, so a replayed batch rewrites the same load (idempotent)
and load ids keep rising across restarts even when batch jobs append loads in between.

Spark keeps no state for either stream. What a batch has to know of earlier ones, it reads from
their loads and from small tables in the stream's folder, and only what its own series need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions import times
from gaugeline.operators import observations as O
from gaugeline.operators import points as P
from gaugeline.operators import waterml as W
from gaugeline.plans import sync as S
from gaugeline.sources.points_store import MARKS, PointsStore, period_of

BATCH_LOADS = "batch_id bigint, load_id bigint"
# Tables of the document stream, one partition for each batch.
DOCUMENTS = "url string, fetched_at timestamp_ntz, doc_id bigint, batch_id bigint"
DOCUMENT_POINTS = ("InfluxIdentifier string, url string, doc_id bigint, pos int, DateTime timestamp_ntz, "
                   "DataValue double, UTCOffset double, batch_id bigint")
FED_SERIES = "InfluxIdentifier string, load_id bigint, batch_id bigint"


class _StreamState:
    """Marks snapshot, batch-to-load mapping and per-batch tables kept beside the streaming checkpoint."""

    def __init__(self, spark: SparkSession, store: PointsStore, folder: str):
        self.spark, self.store, self.folder = spark, store, folder.rstrip("/")

    def table(self, name: str, schema: str) -> DataFrame:
        """A table of the stream, created empty when the stream first starts."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def create(self, name: str, schema: str, *partitions: str) -> None:
        """An empty table; one that is there already stays as it is."""
        (self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions)
         .parquet(f"{self.folder}/{name}"))

    def replace_batch(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows of a per-batch table, in place of those of an earlier attempt."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def marks(self) -> DataFrame:
        """The marks taken when the stream first started (taken now on a first start).

        A row written after the snapshot tells a complete snapshot from an interrupted one.
        """
        path = f"{self.folder}/marks"
        self.create("marks_taken", "taken int")
        if self.table("marks_taken", "taken int").isEmpty():
            self.store.marks().write.mode("overwrite").parquet(path)
            self.spark.createDataFrame([(1,)], "taken int").write.mode("append").parquet(f"{self.folder}/marks_taken")
        return self.spark.read.schema(MARKS).parquet(path)

    def batch_loads(self) -> DataFrame:
        """Which load each batch wrote: one row per batch."""
        return self.table("batch_loads", BATCH_LOADS)

    def load_for_batch(self, batch_id: int) -> int:
        """The load id of a batch: the recorded one on replay, else the next free one."""
        # The mapping has one row per committed batch: small.
        seen = self.batch_loads().where(F.col("batch_id") == batch_id).collect()
        if seen:
            return int(seen[0]["load_id"])
        load_id = self.store.next_load_id()
        used = self.batch_loads().agg(F.max("load_id")).first()[0]
        if used is not None:
            load_id = max(load_id, int(used) + 1)
        self.store.reserve(load_id, "stream")
        self.spark.createDataFrame([(int(batch_id), int(load_id))], BATCH_LOADS).write.mode(
            "append").parquet(f"{self.folder}/batch_loads")
        return load_id

    def earlier_loads(self, batch_id: int) -> list[int]:
        """Loads of the batches before this one."""
        return [r.load_id for r in self.batch_loads().where(F.col("batch_id") < batch_id).collect()]


def _with_earlier(store: PointsStore, batch: DataFrame, loads: list[int]) -> DataFrame:
    """A batch's points and what earlier loads of the stream hold at the same series and times.

    Only the batch's years of those loads are read.
    """
    years = [r[0] for r in batch.select(period_of("DateTime")).distinct().collect()]
    earlier = store.loads().where(F.col("load_id").isin(loads) & F.col("period").isin(years)).select(*P.POINT_COLUMNS)
    keys = batch.select("InfluxIdentifier", "DateTime").distinct()
    return batch.unionByName(earlier.join(keys, ["InfluxIdentifier", "DateTime"], "left_semi"))


def start_odm2_stream(spark: SparkSession, store: PointsStore, listed: DataFrame,
                      values_stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Stream ODM2 value rows into the store, resuming each listed series at its mark.

    The stream joins arrivals to the static table of listed series and marks and keeps rows in the
    delta that clean. Each batch is merged with the points that the stream's earlier loads hold at
    the same series and times: the greatest value, then offset, of all arrivals counts.
    """
    state = _StreamState(spark, store, folder)
    state.create("batch_loads", BATCH_LOADS)
    lm = listed.join(state.marks(), "InfluxIdentifier", "left").withColumn(
        "cut", times.truncate_to_second(F.col("mark")))
    rows = values_stream.join(lm, "ResultID")
    keep = ((F.col("cut").isNull() | (F.col("ValueDateTime") >= F.col("cut")))
            & O.is_clean("DataValue", "ValueDateTimeUTCOffset", "ValueDateTime"))
    points = rows.where(keep).select(
        "InfluxIdentifier", F.col("ValueDateTime").alias("DateTime"), "DataValue",
        F.col("ValueDateTimeUTCOffset").cast("double").alias("UTCOffset"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_id, loads = state.load_for_batch(batch_id), state.earlier_loads(batch_id)
        batch.persist()
        store.append(_with_earlier(store, batch, loads) if loads else batch, kind="stream_odm2", load_id=load_id)
        batch.unpersist()

    writer = points.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_written(spark: SparkSession, store: PointsStore, folder: str) -> DataFrame:
    """Points that a stream has written and not withdrawn: its newest load per (series, time)."""
    loads = _StreamState(spark, store, folder).batch_loads().select("load_id").distinct()
    return P.resolve_current(store.loads().join(loads, "load_id", "left_semi"))


def start_waterml_stream(spark: SparkSession, store: PointsStore, series: DataFrame,
                         payload_stream: DataFrame, folder: str,
                         available_now: bool = True) -> StreamingQuery:
    """Stream landed payloads into the store; the latest fetch of each URL counts.

    Each point is kept with the URL and the document that it came from. When a batch brings a newer
    fetch of a URL, the series that the URL feeds are put together again from the latest document of
    each of their URLs. The new load holds these series in full and withdraws what earlier loads of
    the stream hold of them. So the store is the same in whatever order and batches documents arrive.
    """
    state = _StreamState(spark, store, folder)
    state.create("batch_loads", BATCH_LOADS)
    for name, schema in (("documents", DOCUMENTS), ("document_points", DOCUMENT_POINTS), ("fed_series", FED_SERIES)):
        state.create(name, schema, "batch_id")
    marks = state.marks()
    wanted = series.select("url").distinct()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        until_now, before = F.col("batch_id") <= batch_id, F.col("batch_id") < batch_id
        load_id = state.load_for_batch(batch_id)
        mine = batch.join(wanted, "url", "left_semi")
        state.replace_batch("documents", mine.select("url", "fetched_at", "doc_id"), batch_id)
        newest = F.max(F.struct("fetched_at", "doc_id", "batch_id")).alias("d")
        latest = (state.table("documents", DOCUMENTS).where(until_now).groupBy("url").agg(newest)
                  .select("url", "d.doc_id", "d.batch_id").persist())
        fresh = latest.where(F.col("batch_id") == batch_id).select("url", "doc_id")

        annotated = S.waterml_annotated(series, W.parse_payloads(mine.join(fresh, ["url", "doc_id"], "left_semi")), marks)
        kept = annotated.where(F.col("in_delta") & F.col("clean"))
        state.replace_batch("document_points", kept.select(
            "InfluxIdentifier", "url", "doc_id", "pos", "DateTime", "DataValue", "UTCOffset"), batch_id)

        touched = series.join(fresh, "url").select("InfluxIdentifier").distinct().persist()
        urls = series.join(touched, "InfluxIdentifier", "left_semi").select("url").distinct()
        # The join on batch_id lets the scan open only the batches that brought these documents.
        documents = latest.join(urls, "url", "left_semi")
        points = (state.table("document_points", DOCUMENT_POINTS).where(until_now).join(documents, ["url", "doc_id", "batch_id"], "left_semi")
                  .join(touched, "InfluxIdentifier", "left_semi"))
        withdrawn = state.table("fed_series", FED_SERIES).where(before).join(touched, "InfluxIdentifier", "left_semi")
        store.append(S.latest_positions(points), kind="stream_waterml", load_id=load_id, withdraws=withdrawn)
        state.replace_batch("fed_series", touched.withColumn("load_id", F.lit(load_id).cast("bigint")), batch_id)
        touched.unpersist()
        latest.unpersist()

    writer = (payload_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
