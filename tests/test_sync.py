"""Incremental loads on hand-written rows with odd cases, and their properties."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeline.plans import jobs
from gaugeline.plans import sync as S
from gaugeline.session import new_work_dir
from gaugeline.sources.points_store import PointsStore
from gaugeline.sources.tables import Sources

T = dt.datetime(2024, 1, 1, 10, 0)
POINTS = "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"
VALUES = ("ValueID bigint, ResultID bigint, DataValue double, ValueDateTime timestamp_ntz, "
          "ValueDateTimeUTCOffset int")
NAN = float("nan")


def _rows(df):
    """Sorted rows with NaN spelled out, so equal stores compare equal."""
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _store(spark, rows):
    return PointsStore.create(spark, new_work_dir(spark, "t"), spark.createDataFrame(rows, POINTS))


def test_odm2_sync_resumes_at_truncated_mark_and_cleans(spark):
    store = _store(spark, [("uuid_a", T + dt.timedelta(microseconds=900000), 1.0, -7.0)])
    listed = spark.createDataFrame([(1, "uuid_a"), (2, "uuid_b")], "ResultID bigint, InfluxIdentifier string")
    values = spark.createDataFrame([
        (1, 1, 5.0, T - dt.timedelta(minutes=15), -7),   # before the mark: never loaded
        (2, 1, 6.0, T + dt.timedelta(microseconds=200000), -7),  # same second as the mark: kept
        (3, 1, NAN, T + dt.timedelta(minutes=15), -7),   # NaN: dropped
        (4, 1, -9999.0, T + dt.timedelta(minutes=30), -7),  # sentinel: kept as data
        (5, 2, 1.0, T, -7), (6, 2, 2.0, T, -6), (7, 2, 2.0, T, -8),  # repeats collapse
        (8, 3, 1.0, T, -7),                               # unlisted result: ignored
    ], VALUES)
    run = S.sync_odm2(store, listed, values)
    got = sorted(tuple(r) for r in run.written.collect())
    assert got == [("uuid_a", T + dt.timedelta(microseconds=200000), 6.0, -7.0),
                   ("uuid_a", T + dt.timedelta(minutes=30), -9999.0, -7.0),
                   ("uuid_b", T, 2.0, -6.0)]
    counts = {r["InfluxIdentifier"]: tuple(r)[2:] for r in run.counts.collect()}
    assert counts == {"uuid_a": (4, 3, 2, 2), "uuid_b": (3, 3, 3, 1)}
    assert run.failures.count() == 0


def test_all_rejected_is_reported(spark):
    store = _store(spark, [])
    listed = spark.createDataFrame([(1, "uuid_a")], "ResultID bigint, InfluxIdentifier string")
    values = spark.createDataFrame([(1, 1, NAN, T, -7)], VALUES)
    run = S.sync_odm2(store, listed, values)
    assert [tuple(r) for r in run.failures.collect()] == [("odm2", "uuid_a", "all_rejected")]


def test_second_run_changes_no_current_point(spark, sf0001):
    s = Sources(spark, sf0001)
    store = PointsStore.create(spark, new_work_dir(spark, "t"), s.stored_points)
    listed = jobs._listed_odm2(s)
    S.sync_odm2(store, listed, s.odm2_values)
    first = _rows(store.current())
    S.sync_odm2(store, listed, s.odm2_values)
    assert _rows(store.current()) == first


def test_partition_count_does_not_change_the_load(spark, sf0001):
    s = Sources(spark, sf0001)
    listed = jobs._listed_odm2(s)
    outs = []
    for n in (1, 7):
        store = PointsStore.create(spark, new_work_dir(spark, "t"), s.stored_points.repartition(n))
        run = S.sync_odm2(store, listed, s.odm2_values.repartition(n))
        outs.append(_rows(run.written))
    assert outs[0] == outs[1]


def test_loading_in_time_ordered_pieces_equals_loading_at_once(spark):
    listed = spark.createDataFrame([(1, "uuid_a")], "ResultID bigint, InfluxIdentifier string")
    rows = [(i, 1, float(i), T + dt.timedelta(minutes=15 * i), -7) for i in range(10)]
    values = spark.createDataFrame(rows, VALUES)
    once = _store(spark, [])
    S.sync_odm2(once, listed, values)
    pieces = _store(spark, [])
    S.sync_odm2(pieces, listed, values.where(F.col("ValueID") < 5))
    S.sync_odm2(pieces, listed, values)
    assert sorted(tuple(r) for r in pieces.current().collect()) == \
        sorted(tuple(r) for r in once.current().collect())


def test_streaming_equals_batch(spark, sf0001):
    from gaugeline.streaming import jobs as stream_jobs

    a = stream_jobs.stream_sync(spark, sf0001)
    b = jobs.sync_odm2(spark, sf0001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = stream_jobs.stream_waterml_sync(spark, sf0001)
    d = jobs.sync_waterml(spark, sf0001)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def _counted(df, reads):
    """The same rows; ``reads`` adds up how many are read, whatever for."""
    def count(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema)


def test_load_counts_and_failures_read_the_source_once(spark):
    listed = spark.createDataFrame([(1, "uuid_a"), (2, "uuid_b")], "ResultID bigint, InfluxIdentifier string")
    values = spark.createDataFrame([(i, 1 + i % 2, NAN if i % 2 else float(i), T + dt.timedelta(minutes=i), -7) for i in range(40)], VALUES)
    store = _store(spark, [("uuid_a", T + dt.timedelta(minutes=20), 1.0, -7.0)])
    reads = spark.sparkContext.accumulator(0)
    run = S.sync_odm2(store, listed, _counted(values, reads))
    assert run.written.count() == 10
    assert {tuple(r)[1:] for r in run.counts.collect()} == {("uuid_a", 20, 10, 10, 10), ("uuid_b", 20, 20, 0, 0)}
    assert [tuple(r) for r in run.failures.collect()] == [("odm2", "uuid_b", "all_rejected")]
    assert reads.value == 40


def test_values_of_many_series_load_without_being_sorted_by_series(spark, monkeypatch):
    listed = spark.createDataFrame([(i, f"uuid_{i}") for i in range(3)], "ResultID bigint, InfluxIdentifier string")
    values = spark.createDataFrame([(i, i % 4, float(i), T + dt.timedelta(minutes=i), -7) for i in range(40)], VALUES)
    marks = spark.createDataFrame([("uuid_1", T + dt.timedelta(minutes=20))], "InfluxIdentifier string, mark timestamp_ntz")
    few = [_rows(read(listed, values, marks)) for read in (S.odm2_annotated, S.incremental_delta)]
    monkeypatch.setattr(S, "MANY_SERIES", 2)
    many = [read(listed, values, marks) for read in (S.odm2_annotated, S.incremental_delta)]
    assert all("ShuffledHashJoin" in df._jdf.queryExecution().executedPlan().toString() for df in many)
    assert [_rows(df) for df in many] == few and [len(rows) for rows in few] == [30, 25]


def test_a_load_without_a_report_writes_the_same_points(spark, sf0001):
    s = Sources(spark, sf0001)
    for sync, listed, values in ((S.sync_odm2, jobs._listed_odm2(s), s.odm2_values), (S.sync_odm1, jobs._listed_odm1(s), s.odm1_data_values)):
        stores = [PointsStore.create(spark, new_work_dir(spark, "t"), s.stored_points) for _ in range(2)]
        with_report, without = (sync(store, listed, values, write_report=report) for store, report in zip(stores, (True, False)))
        assert _rows(without.written) == _rows(with_report.written)
        assert _rows(without.counts) == _rows(with_report.counts)
        assert _rows(without.failures) == _rows(with_report.failures)


def test_stored_catalog_names_the_series(spark):
    from gaugeline.operators import observations as O

    catalog = spark.createDataFrame([("AB-1", "renamed"), ("AB-1", "renamed"), ("00", "other"), (None, "gauge")], "ResultUUID string, InfluxIdentifier string")
    results = spark.createDataFrame([(1, "ab-1"), (2, "cd-2")], "ResultID bigint, ResultUUID string")
    assert [tuple(r) for r in O.odm2_series_from_catalog(catalog, results).collect()] == [(1, "renamed")]


def test_only_series_of_several_loads_are_sorted_to_merge_them(spark, monkeypatch):
    first = [("both", T, 1.0, -7.0), ("both", T + dt.timedelta(hours=1), 5.0, -7.0), ("one", T, 3.0, -7.0), (None, T, 4.0, -7.0)]
    second = [("both", T, 2.0, -7.0), ("idle", T, 6.0, -7.0), (None, T, 4.0, -6.0)]
    loaded = spark.createDataFrame(first + second, POINTS)
    # Points without a series are written, but the counts don't find them.
    counts = spark.createDataFrame([("both", 2), ("one", 1), ("idle", 0), (None, 0), ("both", 1), ("idle", 1), (None, 0)],
                                   "InfluxIdentifier string, n_written bigint")
    resolved, collapse = [], S.P.collapse_repeats
    monkeypatch.setattr(S.P, "collapse_repeats", lambda points: resolved.append(points) or collapse(points))
    merged = S.SystemRun(None, loaded, counts, None, None).written
    assert set(merged.collect()) == set(spark.createDataFrame([
        ("both", T, 2.0, -7.0), ("both", T + dt.timedelta(hours=1), 5.0, -7.0), ("one", T, 3.0, -7.0), ("idle", T, 6.0, -7.0),
        (None, T, 4.0, -6.0)], POINTS).collect())
    assert merged.count() == 5
    assert {r["InfluxIdentifier"] for r in resolved[0].collect()} == {"both", None}
