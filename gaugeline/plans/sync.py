"""Incremental loads of source observations into the points store.

Each series resumes at its mark, the time of its last stored point with a value: rows at
or after the mark are loaded, older rows are not (ODM sources compare against the mark
truncated to whole seconds, WaterML documents at full precision). Rows whose value, offset
or time is missing are dropped, no-data sentinels are kept, and rows that share a series
and time collapse to one. The written load is read back, so the returned points and the
per-series report describe exactly what was stored.

All series run in one job: the listed series are joined to their marks first (one row per
series), and the large values table is joined once to that result. The same pass counts what it
meets, so a load, its counts and its failures read the source once. A load without a report,
and ``incremental_delta``, need no old rows: their scan starts at the least mark of the series that
have one, and only series without a mark are read in full.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import identifiers as ids
from gaugeline.functions import times
from gaugeline.operators import observations as O
from gaugeline.operators import points as P
from gaugeline.operators import waterml as W
from gaugeline.session import materialize
from gaugeline.sources.fetch import fetch_from_marks, fetch_payloads, land_payloads
from gaugeline.sources.points_store import PointsStore

ODM1_KEY = schemas.ODM1_KEY

COUNT_COLUMNS = ["source", "InfluxIdentifier", "n_source", "n_delta", "n_clean", "n_written"]
FAILURE_COLUMNS = ["source", "InfluxIdentifier", "reason"]
COUNTS_SCHEMA = ("source string, InfluxIdentifier string, n_source bigint, n_delta bigint, "
                 "n_clean bigint, n_written bigint, load_id bigint")
FEW_SERIES = 1000  # so many series without a mark are looked for by name in the source
MANY_SERIES = 100_000  # more series than this are too many to send to every task
FAILURES_SCHEMA = "source string, InfluxIdentifier string, reason string, load_id bigint"


@dataclass
class SyncResult:
    """What one incremental load wrote, and its per-series report."""

    written: DataFrame  # points written by this run, read back from the store
    counts: DataFrame  # load_counts: n_source >= n_delta >= n_clean >= n_written per series
    failures: DataFrame  # load_failures: one reason per failed series
    load_id: int


@dataclass
class FetchRun:
    """A load of freshly fetched documents."""

    load: SyncResult
    report: DataFrame  # per series: n_urls, n_failed, n_written, last_entry
    idle_urls: DataFrame  # URLs whose reply held no new values


# ---------------------------------------------------------------------------- helpers

def _with_cut(listed_marks: DataFrame, precise: bool) -> DataFrame:
    cut = F.col("mark") if precise else times.truncate_to_second(F.col("mark"))
    return listed_marks.withColumn("cut", cut)


def _for_join(series: DataFrame, listed: DataFrame) -> DataFrame:
    """``series``, one row for each of ``listed``, as the side of a join with values that is looked up.

    Many series are spread over the tasks as hash tables, which values stream past. Spark would
    sort the values by series instead, and one task would hold all values of the longest.
    """
    many = listed.limit(MANY_SERIES + 1).count() > MANY_SERIES
    return series.hint("shuffle_hash") if many else series


def _in_delta(time: Column) -> Column:
    return F.col("cut").isNull() | (time >= F.col("cut"))


def _delta_rows(values: DataFrame, listed_marks: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Values of listed series at or after their cut (all of those without one), with the cut.

    Series with a cut are read from the least cut on, which the scan can skip by. Series without one
    are read by a scan of their own; if they are few, it looks for their first key's values only.
    """
    bounds = listed_marks.agg(F.min("cut").alias("least"), F.count_if(F.col("cut").isNull()).alias("unmarked")).first()
    found = []
    if bounds["least"] is not None:
        marked = _for_join(listed_marks.where(F.col("cut").isNotNull()), listed_marks)
        least = F.lit(bounds["least"].isoformat()).cast("timestamp_ntz")
        found.append(values.where(F.col(time) >= least).join(marked, keys).where(F.col(time) >= F.col("cut")))
    if bounds["unmarked"] or not found:
        unmarked = listed_marks.where(F.col("cut").isNull())
        few = [r[0] for r in unmarked.select(keys[0]).distinct().limit(FEW_SERIES + 1).collect()]
        own = values.where(F.col(keys[0]).isin(few)) if len(few) <= FEW_SERIES else values
        found.append(own.join(_for_join(unmarked, listed_marks), keys))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def _met_rows(annotated: DataFrame) -> DataFrame:
    """Every source row of the listed series; of a row that isn't loaded only the flags are kept, for the counts."""
    loaded = F.coalesce(F.col("in_delta") & F.col("clean"), F.lit(False))
    return annotated.select("InfluxIdentifier", "in_delta", loaded.alias("loaded"),
                            *(F.when(loaded, F.col(c).cast(kind)).alias(c)
                              for c, kind in (("DateTime", "timestamp_ntz"), ("DataValue", "double"), ("UTCOffset", "double"))))


def _counts(source: str, listed: DataFrame, per_series: DataFrame, written: DataFrame) -> DataFrame:
    """load_counts of one load, zeros shown."""
    per_written = written.groupBy("InfluxIdentifier").agg(F.count(F.lit(1)).alias("n_written"))
    ids = listed.select("InfluxIdentifier").distinct()
    return (ids.join(per_series, "InfluxIdentifier", "left").join(per_written, "InfluxIdentifier", "left")
            .select(F.lit(source).alias("source"), "InfluxIdentifier",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ["n_source", "n_delta", "n_clean", "n_written"]]))


def _load(store: PointsStore, source: str, listed: DataFrame, annotate: Callable[[DataFrame], DataFrame],
          delta: Callable[[DataFrame], DataFrame], marks: DataFrame | None, collisions: DataFrame | None,
          load_id: int | None, write_report: bool) -> SyncResult:
    """One load of ODM values; ``annotate`` and ``delta`` turn marks into all rows or new rows."""
    if load_id is None:
        load_id = store.next_load_id()
    marks = store.snapshot_marks(f"load_id={load_id}") if marks is None else marks
    if write_report:
        met = materialize(_met_rows(annotate(marks)), "load")
        written = store.append(met.where("loaded"), kind=source, load_id=load_id)
    else:
        met = _met_rows(annotate(marks))  # read only if the caller uses the counts
        written = store.append(_points_from(delta(marks)), kind=source, load_id=load_id)
    per_series = met.groupBy("InfluxIdentifier").agg(
        F.count(F.lit(1)).alias("n_source"), F.count_if("in_delta").alias("n_delta"), F.count_if("loaded").alias("n_clean"))
    counts = _counts(source, listed, per_series, written)
    if write_report:
        return SyncResult(written, *_write_report(store, load_id, counts, lambda c: _failures(c, collisions)), load_id)
    return SyncResult(written, counts, _failures(counts, collisions), load_id)


def _failures(counts: DataFrame, collisions: DataFrame | None, extra: DataFrame | None = None) -> DataFrame:
    c = counts
    if extra is not None:
        c = c.join(extra, "InfluxIdentifier", "left")
    else:
        c = c.withColumn("fetch_failed", F.lit(False)).withColumn("parse_failed", F.lit(False))
    if collisions is not None:
        coll = collisions.select("InfluxIdentifier", F.lit(True).alias("collides"))
        c = c.join(coll, "InfluxIdentifier", "left")
    else:
        c = c.withColumn("collides", F.lit(False))
    waterml = F.col("source") == "waterml"
    reason = (F.when(F.coalesce(F.col("fetch_failed"), F.lit(False)), F.lit("fetch_failed"))
              .when(F.coalesce(F.col("parse_failed"), F.lit(False)), F.lit("parse_failed"))
              .when(F.coalesce(F.col("collides"), F.lit(False)), F.lit("id_collision"))
              .when((F.col("n_delta") > 0) & (F.col("n_clean") == 0), F.lit("all_rejected"))
              .when(waterml & (F.col("n_delta") == 0), F.lit("no_new_rows")))
    return c.select("source", "InfluxIdentifier", reason.alias("reason")).where(F.col("reason").isNotNull())


def _write_report(store: PointsStore, load_id: int, counts: DataFrame,
                  failures: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Persist the per-series report next to the load and return it read back.

    Failures are derived from the counts as written, not from their plan.
    """
    read = []
    for name, schema, columns in (("load_counts", COUNTS_SCHEMA, COUNT_COLUMNS), ("load_failures", FAILURES_SCHEMA, FAILURE_COLUMNS)):
        rows, path = failures(read[0]) if read else counts, f"{store.path}/reports/{name}"
        (rows.withColumn("load_id", F.lit(load_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))
        read.append(store.spark.read.schema(schema).parquet(path).where(F.col("load_id") == load_id).select(*columns))
    return read[0], read[1]


# ---------------------------------------------------------------------------- ODM2

def odm2_annotated(listed: DataFrame, values: DataFrame, marks: DataFrame) -> DataFrame:
    """Source rows of listed ODM2 series with their mark and delta and cleaning flags."""
    lm = _with_cut(listed.join(marks, "InfluxIdentifier", "left"), precise=False)
    return _odm2_flags(values.join(_for_join(lm, listed), "ResultID"))


def _odm2_flags(rows: DataFrame) -> DataFrame:
    return rows.select(
        "InfluxIdentifier", "ValueID", F.col("ValueDateTime").alias("DateTime"), "DataValue",
        F.col("ValueDateTimeUTCOffset").alias("UTCOffset"), "mark",
        _in_delta(F.col("ValueDateTime")).alias("in_delta"),
        O.is_clean("DataValue", "ValueDateTimeUTCOffset", "ValueDateTime").alias("clean"))


def incremental_delta(listed: DataFrame, values: DataFrame, marks: DataFrame) -> DataFrame:
    """Source rows of listed ODM2 series at or after their mark (all rows when unmarked)."""
    # One row per series, used by the bounds and the join.
    lm = materialize(_with_cut(listed.join(marks, "InfluxIdentifier", "left"), precise=False), "listed-marks")
    return _odm2_flags(_delta_rows(values, lm, ["ResultID"], "ValueDateTime")).select(
        "InfluxIdentifier", "ValueID", "DateTime", "DataValue", "UTCOffset", "mark")


def late_rows(listed: DataFrame, values: DataFrame, marks: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows older than their series' mark with no stored point at that time: never loaded."""
    a = odm2_annotated(materialize(listed, "listed"), values, marks)
    late = a.where(F.col("mark").isNotNull() & ~F.col("in_delta"))
    have = stored.select("InfluxIdentifier", "DateTime").distinct()
    return late.join(have, ["InfluxIdentifier", "DateTime"], "left_anti").select(
        "InfluxIdentifier", "ValueID", F.col("DateTime").alias("ValueDateTime"), "DataValue", "mark")


def _points_from(delta: DataFrame) -> DataFrame:
    kept = delta.where(O.is_clean("DataValue", "UTCOffset", "DateTime"))
    return kept.select("InfluxIdentifier", "DateTime", "DataValue", F.col("UTCOffset").cast("double").alias("UTCOffset"))


def sync_odm2(store: PointsStore, listed: DataFrame, values: DataFrame, *,
              marks: DataFrame | None = None, collisions: DataFrame | None = None,
              load_id: int | None = None, write_report: bool = True) -> SyncResult:
    """Copy each listed ODM2 series' new values into the store as one new load.

    ``listed`` has (ResultID, InfluxIdentifier), one row per series (``odm2_series``).
    """
    # One row per series, used by several actions: materialise it once.
    listed = materialize(listed, "listed")
    return _load(store, "odm2", listed, lambda m: odm2_annotated(listed, values, m), lambda m: incremental_delta(listed, values, m),
                 marks, collisions, load_id, write_report)


def sync_lag(odm2_listed: DataFrame, odm1_listed: DataFrame, odm2_values: DataFrame,
             odm1_values: DataFrame, marks: DataFrame) -> DataFrame:
    """Per listed series: the last source time with a value, the mark, and the gap in seconds.

    Source times are aggregated per series before they meet the marks (one row per series).
    """
    a = (odm2_values.where(O.is_number("DataValue")).join(odm2_listed, "ResultID")
         .groupBy("InfluxIdentifier").agg(F.max("ValueDateTime").alias("source_last")))
    b = (odm1_values.where(O.is_number("DataValue")).join(odm1_listed, ODM1_KEY)
         .groupBy("InfluxIdentifier").agg(F.max("LocalDateTime").alias("source_last")))
    ids2 = odm2_listed.select("InfluxIdentifier").distinct()
    ids1 = odm1_listed.select("InfluxIdentifier").distinct()
    per = (ids2.join(a, "InfluxIdentifier", "left")
           .unionByName(ids1.join(b, "InfluxIdentifier", "left")))
    return per.join(marks, "InfluxIdentifier", "left").select(
        "InfluxIdentifier", "source_last", "mark",
        F.expr("timestampdiff(SECOND, mark, source_last)").alias("lag_seconds"))


# ---------------------------------------------------------------------------- ODM1

def odm1_annotated(listed: DataFrame, values: DataFrame, marks: DataFrame) -> DataFrame:
    """Source rows of listed ODM1 series with their mark and delta and cleaning flags."""
    lm = _with_cut(listed.join(marks, "InfluxIdentifier", "left"), precise=False)
    rows = values.join(_for_join(lm, listed), ODM1_KEY)
    return rows.select(
        "InfluxIdentifier", F.col("LocalDateTime").alias("DateTime"), "DataValue", "UTCOffset",
        "mark", _in_delta(F.col("LocalDateTime")).alias("in_delta"),
        O.is_clean("DataValue", "UTCOffset", "LocalDateTime").alias("clean"))


def odm1_delta(listed: DataFrame, values: DataFrame, marks: DataFrame) -> DataFrame:
    """Source rows of listed ODM1 series at or after their mark (all rows when unmarked)."""
    lm = materialize(_with_cut(listed.join(marks, "InfluxIdentifier", "left"), precise=False), "listed-marks")
    return _delta_rows(values, lm, [*ODM1_KEY[1:], ODM1_KEY[0]], "LocalDateTime").select(
        "InfluxIdentifier", F.col("LocalDateTime").alias("DateTime"), "DataValue", "UTCOffset", "mark")


def sync_odm1(store: PointsStore, listed: DataFrame, values: DataFrame, *,
              marks: DataFrame | None = None, collisions: DataFrame | None = None,
              load_id: int | None = None, write_report: bool = True) -> SyncResult:
    """Copy every listed ODM1 series' new values into the store as one new load.

    ``listed`` has the six-column series key and InfluxIdentifier (``odm1_series``). Series
    of different databases that share an identifier load into it together.
    """
    listed = materialize(listed, "listed")
    return _load(store, "odm1", listed, lambda m: odm1_annotated(listed, values, m), lambda m: odm1_delta(listed, values, m),
                 marks, collisions, load_id, write_report)


# ---------------------------------------------------------------------------- WaterML

def gauge_series(catalog: DataFrame, organization: str = "USGS") -> DataFrame:
    """Distinct (identifier, trimmed data URL) of one organisation's catalog rows."""
    rows = catalog.where(F.col("SourceOrganization") == F.lit(organization))
    return rows.select("InfluxIdentifier", F.trim(F.col("GetDataURL")).alias("url")).distinct()


def latest_payloads(payloads: DataFrame, urls: DataFrame) -> DataFrame:
    """The latest fetch of each wanted URL (ties: larger doc_id), with its body.

    The choice is made on (url, fetched_at, doc_id) alone, so bodies are read only for the
    chosen documents.
    """
    wanted = urls.select("url").distinct()
    heads = payloads.select("url", "fetched_at", "doc_id").join(wanted, "url", "left_semi")
    best = heads.groupBy("url").agg(F.max(F.struct("fetched_at", "doc_id")).alias("_b")).select(
        F.col("_b.doc_id").alias("doc_id"))
    return payloads.join(best, "doc_id", "left_semi")


def waterml_annotated(series: DataFrame, parsed: DataFrame, marks: DataFrame) -> DataFrame:
    """Value rows of each gauge series' latest document with mark and flags.

    The body of a failed fetch is never loaded, even if it would parse.
    """
    parsed = parsed.where(~F.col("reason").eqNullSafe("fetch_failed"))
    docs = parsed.select("doc_id", "url")
    lm = _with_cut(series.join(marks, "InfluxIdentifier", "left"), precise=True)
    sd = lm.join(docs, "url")
    values = W.waterml_values_prefixed(parsed)
    rows = values.join(sd, "doc_id")
    return rows.select(
        "InfluxIdentifier", "url", "doc_id", "pos", "DateTime", "DataValue", "UTCOffset", "mark",
        (F.col("cut").isNull() | (F.col("DateTime") >= F.col("cut"))).alias("in_delta"),
        (F.col("DataValue").isNotNull() & F.col("DateTime").isNotNull()).alias("clean"))


def latest_positions(rows: DataFrame) -> DataFrame:
    """One point per (series, time) of documents' value rows: the one at the later position."""
    best = F.max(F.struct("pos", "doc_id", "DataValue", "UTCOffset"))
    return (rows.groupBy("InfluxIdentifier", "DateTime").agg(best.alias("_w"))
            .select("InfluxIdentifier", "DateTime", F.col("_w.DataValue").alias("DataValue"),
                    F.col("_w.UTCOffset").alias("UTCOffset")))


def waterml_status(series: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per gauge series: whether its fetch failed and whether its document failed to parse."""
    docs = parsed.select("url", "doc_id", "reason")
    s = series.join(docs, "url", "left")
    fetch_failed = F.col("doc_id").isNull() | (F.col("reason") == "fetch_failed")
    return s.groupBy("InfluxIdentifier").agg(
        F.max(fetch_failed).alias("fetch_failed"),
        F.max(F.col("reason").isNotNull() & ~fetch_failed).alias("parse_failed"))


def sync_waterml(store: PointsStore, series: DataFrame, payloads: DataFrame, *,
                 marks: DataFrame | None = None, collisions: DataFrame | None = None,
                 load_id: int | None = None, write_report: bool = True) -> SyncResult:
    """Load each gauge series' latest fetched document into the store as one new load.

    ``series`` has (InfluxIdentifier, url) with trimmed URLs (``gauge_series``).
    """
    series = materialize(series, "series")
    if load_id is None:
        load_id = store.next_load_id()
    marks = store.snapshot_marks(f"load_id={load_id}") if marks is None else marks
    # The parsed documents feed the load, the counts and the status: parse them once.
    parsed = materialize(W.parse_payloads(latest_payloads(payloads, series)).drop("sites"), "parsed")
    annotated = materialize(waterml_annotated(series, parsed, marks), "annotated")
    written = store.append(latest_positions(annotated.where(F.col("in_delta") & F.col("clean"))), kind="waterml", load_id=load_id)
    per_series = annotated.groupBy("InfluxIdentifier").agg(
        F.count(F.lit(1)).alias("n_source"), F.count_if("in_delta").alias("n_delta"),
        F.count_if(F.col("in_delta") & F.col("clean")).alias("n_clean"))
    counts = _counts("waterml", series, per_series, written)
    status = waterml_status(series, parsed)
    if write_report:
        return SyncResult(written, *_write_report(store, load_id, counts, lambda c: _failures(c, collisions, extra=status)), load_id)
    return SyncResult(written, counts, _failures(counts, collisions, extra=status), load_id)


def fetch_and_sync_waterml(store: PointsStore, series: DataFrame, landing: str,
                           fetch: Callable[[DataFrame], DataFrame] = fetch_payloads) -> FetchRun:
    """Fetch each gauge series' document from its mark on, land the replies and load them.

    Replies are written to a folder of this load under ``landing`` before they are parsed. A run
    that failed has logged no load, so the next one goes on in the same folder and asks only for
    what is missing. ``fetch`` turns series with URLs into replies.
    """
    load_id = store.next_load_id()
    marks = store.snapshot_marks(f"load_id={load_id}")
    landed = land_payloads(fetch_from_marks(series, marks), f"{landing.rstrip('/')}/load_id={load_id}", fetch)
    load = sync_waterml(store, series, landed, marks=marks, load_id=load_id)

    replies = landed.select("url", (F.col("status").eqNullSafe(200) & F.col("body").isNotNull()).alias("ok"))
    per_series = (series.join(replies, "url", "left").groupBy("InfluxIdentifier")
                  .agg(F.count_distinct("url").alias("n_urls"),
                       F.count_if(~F.coalesce("ok", F.lit(False))).alias("n_failed")))
    report = (per_series.join(load.counts.select("InfluxIdentifier", "n_written"), "InfluxIdentifier", "left")
              .join(store.marks().withColumnRenamed("mark", "last_entry"), "InfluxIdentifier", "left"))
    return FetchRun(load, report, _idle_urls(series, load))


def _idle_urls(series: DataFrame, load: SyncResult) -> DataFrame:
    """URLs none of whose series got a point from the load."""
    fed = load.counts.where("n_written > 0").select("InfluxIdentifier")
    return series.select("url").distinct().join(
        series.join(fed, "InfluxIdentifier", "left_semi").select("url"), "url", "left_anti")


def errors_by_series(series: DataFrame, payloads: DataFrame, marks: DataFrame) -> DataFrame:
    """All error reasons per gauge series: a failed latest document, or all rows lost.

    Reasons are distinct and sorted; the list per series is tiny (a handful of reasons).
    """
    parsed = W.parse_payloads(latest_payloads(payloads, series))
    docs = parsed.select("url", "doc_id", "reason")
    s = series.join(docs, "url", "left")
    doc_reason = (F.when(F.col("doc_id").isNull(), F.lit("fetch_failed"))
                  .otherwise(F.col("reason")))
    doc_errors = s.select("InfluxIdentifier", doc_reason.alias("error"))
    annotated = waterml_annotated(series, parsed, marks)
    lost = (annotated.groupBy("InfluxIdentifier", "url")
            .agg(F.count(F.lit(1)).alias("d"), F.count_if("clean").alias("c"))
            .where((F.col("d") > 0) & (F.col("c") == 0))
            .select("InfluxIdentifier", F.lit("all_rejected").alias("error")))
    errors = doc_errors.unionByName(lost).where(F.col("error").isNotNull())
    return errors.groupBy("InfluxIdentifier").agg(
        F.sort_array(F.collect_set("error")).alias("errors"))


# ---------------------------------------------------------------------------- whole system

@dataclass
class SystemRun:
    """One scheduled run: the refreshed catalog, the loads and one report for all series."""

    catalog: DataFrame  # the stored catalog after the refresh
    loaded: DataFrame  # points as each of the three loads wrote them, for uses that resolve repeats themselves
    counts: DataFrame
    failures: DataFrame
    store: PointsStore

    @cached_property
    def written(self) -> DataFrame:
        """The points written by the three loads, one per (series, time)."""
        return merge_loads(self.loaded, self.counts)


def merge_loads(loaded: DataFrame, counts: DataFrame) -> DataFrame:
    """The points of several loads, one per (series, time), chosen as within a load.

    A load repeats no point, so only series that several loads wrote, by their ``counts``, are sorted to
    find repeats. The counts can't tell who wrote points without a series, so these are, too.
    """
    name = F.col("InfluxIdentifier")
    shared = materialize(counts.groupBy(name.alias("shared")).agg(F.count_if(F.col("n_written") > 0).alias("n_loads"))
                         .where((F.col("n_loads") > 1) | F.col("shared").isNull()).select("shared"), "shared-series")
    looked_up, is_shared = _for_join(shared, shared), name.eqNullSafe(F.col("shared"))
    return (loaded.join(looked_up, is_shared, "left_anti")
            .unionByName(P.collapse_repeats(loaded.join(looked_up, is_shared, "left_semi"))))


def sync_all(spark, src, catalog_path: str, store: PointsStore, params=None) -> SystemRun:
    """Refresh the catalog, then load ODM1, ODM2 and WaterML series against the same marks.

    The catalog is written first. Marks are taken once, before any load, so the three
    loads see the store as it was when the run started; each is appended as its own load.
    """
    from gaugeline.operators import catalog as C
    from gaugeline.plans import refresh as R
    from gaugeline.sources import catalog_store

    params = params or C.CatalogParams()
    catalog_store.ensure_catalog(spark, catalog_path)
    C.assert_registered(src.odm1_series_catalog, src.networks)
    build = R.materialized_build(R.build_catalog(src, params))
    catalog = R.refresh_catalog(spark, src, catalog_path, params, build=build)
    collisions = materialize(C.identifier_collisions(build.lineage), "collisions")
    return _load_all(src, catalog, store, O.odm1_series(build.odm1), O.odm2_series(build.odm2, src.odm2_results),
                     gauge_series(build.gauges), collisions)


def sync_stored_catalog(src, catalog: DataFrame, store: PointsStore) -> SystemRun:
    """Run the three loads for the series of a catalog as it is stored, without rebuilding it.

    Series that the catalog no longer names, or doesn't name yet, load nothing.
    """
    return _load_all(src, catalog, store, O.odm1_series_from_catalog(catalog, src.networks),
                     O.odm2_series_from_catalog(catalog, src.odm2_results), gauge_series(catalog), None)


def _load_all(src, catalog: DataFrame, store: PointsStore, odm1_listed: DataFrame, odm2_listed: DataFrame,
              gauges_listed: DataFrame, collisions: DataFrame | None) -> SystemRun:
    """The three loads, each against the marks from before any of them."""
    first = store.next_load_id()
    marks = store.snapshot_marks(f"run={first}")
    odm1 = sync_odm1(store, odm1_listed, src.odm1_data_values, marks=marks, collisions=collisions, load_id=first)
    odm2 = sync_odm2(store, odm2_listed, src.odm2_values, marks=marks, collisions=collisions, load_id=first + 1)
    gauges = sync_waterml(store, gauges_listed, src.waterml_payloads, marks=marks, collisions=collisions,
                          load_id=first + 2)
    loaded = odm1.written.unionByName(odm2.written).unionByName(gauges.written)
    counts = odm1.counts.unionByName(odm2.counts).unionByName(gauges.counts)
    failures = odm1.failures.unionByName(odm2.failures).unionByName(gauges.failures)
    return SystemRun(catalog, loaded, counts, failures, store)


def backfill(spark, src, catalog_path: str, store: PointsStore, scratch: str, params=None) -> DataFrame:
    """Load every series in full and append what differs from the store as a new load.

    The sources are loaded into an empty store in ``scratch`` first, where no series has a mark.
    Returns the points added or changed. Stored points that no source has stay as they are.
    """
    full = sync_all(spark, src, catalog_path, PointsStore.create(spark, scratch), params)
    changes = materialize(P.changed_points(full.loaded, store.current()), "changes")
    store.append(changes, kind="backfill", distinct=True)
    return changes


def headed_series(parsed: DataFrame) -> DataFrame:
    """Store identifier of each headed values document (doc_id, InfluxIdentifier)."""
    identifier = ids.identifier_wof(F.col("site_code"), F.col("variable_code"), F.col("qc_id"),
                                    F.col("source_id"), F.col("method_id"))
    return W.waterml_series(parsed).select("doc_id", identifier.alias("InfluxIdentifier"))


def served_vs_stored(parsed: DataFrame, points: DataFrame) -> DataFrame:
    """Per headed document: its values that the store holds equally, with another value, or not at all."""
    headed = headed_series(parsed)
    stored = points.select("InfluxIdentifier", "DateTime", F.col("DataValue").alias("stored"), F.lit(True).alias("held"))
    values = (W.waterml_values(parsed).where(F.col("DataValue").isNotNull()).select("doc_id", "DateTime", "DataValue")
              .join(headed, "doc_id").join(stored, ["InfluxIdentifier", "DateTime"], "left"))
    held = F.col("held").isNotNull()
    equal = held & O.is_number("stored") & F.col("DataValue").eqNullSafe(F.col("stored"))
    found = values.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(equal).alias("n_equal"),
        F.count_if(held & ~equal).alias("n_different"), F.count_if(~held).alias("n_absent"))
    return headed.join(found, "doc_id", "left").na.fill(0, ["n_values", "n_equal", "n_different", "n_absent"])


def declared_vs_loaded(catalog: DataFrame, current_points: DataFrame) -> DataFrame:
    """Declared observation count of each catalog identifier against the points stored."""
    declared = (catalog.where(F.col("InfluxIdentifier").isNotNull()).groupBy("InfluxIdentifier")
                .agg(F.max("NumberObservations").alias("declared")))
    stored = current_points.groupBy("InfluxIdentifier").agg(F.count(F.lit(1)).alias("stored"))
    j = declared.join(stored, "InfluxIdentifier", "left")
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return j.select("InfluxIdentifier", F.col("declared").cast("long").alias("declared"),
                    stored_n.alias("stored"), (stored_n - F.col("declared")).cast("long").alias("diff"))
