"""Streaming loads: a restart resumes where it stopped, and a replayed batch changes nothing."""

from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import catalog as C
from gaugeline.operators import observations as O
from gaugeline.plans import sync as S
from gaugeline.session import new_work_dir
from gaugeline.sources.points_store import PointsStore
from gaugeline.sources.tables import Sources
from gaugeline.streaming import sync as T


def _rows(df):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_restart_resumes_and_equals_batch(spark, sf0001):
    s = Sources(spark, sf0001)
    work = new_work_dir(spark, "stream-test")
    landing = f"{work}/landing"
    values = s.odm2_values
    # Arrivals land in two files; the stream stops after the first and restarts for the second.
    values.where(F.col("ValueID") % 2 == 0).coalesce(1).write.parquet(f"{landing}/a")
    catalog = C.catalog_odm2(s.odm2_results, s.odm2_feature_actions, s.odm_variables, s.odm_units,
                             s.odm_levels, s.odm2_values)
    listed = O.odm2_series(catalog, s.odm2_results)
    store = PointsStore.create(spark, f"{work}/store", initial=s.stored_points)
    folder = f"{work}/state"

    def run():
        stream = (spark.readStream.schema(schemas.ODM2_VALUES).option("recursiveFileLookup", "true")
                  .parquet(landing))
        T.start_odm2_stream(spark, store, listed, stream, folder).awaitTermination()

    run()
    first = T.stream_written(spark, store, folder).count()
    values.where(F.col("ValueID") % 2 == 1).coalesce(1).write.parquet(f"{landing}/b")
    run()
    run()  # nothing new: no change
    got = T.stream_written(spark, store, folder)
    batch_store = PointsStore.create(spark, f"{work}/batch", initial=s.stored_points)
    want = S.sync_odm2(batch_store, listed, values).written
    assert 0 < first <= got.count()
    assert _rows(got) == _rows(want)
    assert _rows(store.current()) == _rows(batch_store.current())


def test_waterml_stream_counts_only_the_latest_fetch(spark):
    import datetime as dt

    from tests.test_waterml_sync import PAYLOADS, POINTS, doc

    t = dt.datetime(2024, 1, 1)
    work = new_work_dir(spark, "stream-test")
    landing = f"{work}/landing"
    store = PointsStore.create(spark, f"{work}/store", spark.createDataFrame([], POINTS))
    series = spark.createDataFrame([("g1", "http://g/1"), ("g2", "http://g/2")],
                                   "InfluxIdentifier string, url string")
    older = (1, "http://g/1", t, 200, doc(("2024-01-01T00:00:00.000", "1"), ("2024-01-02T00:00:00.000", "2")), None)
    other = (2, "http://g/2", t, 200, doc(("2024-01-01T00:00:00.000", "5")), None)
    newer = (3, "http://g/1", t + dt.timedelta(days=1), 200, doc(("2024-01-03T00:00:00.000", "3")), None)
    folder = f"{work}/state"

    def land_and_run(rows, name):
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(PAYLOADS).option("recursiveFileLookup", "true").parquet(landing)
        T.start_waterml_stream(spark, store, series, stream, folder).awaitTermination()

    land_and_run([older, other], "a")
    land_and_run([newer], "b")
    got = sorted((r["InfluxIdentifier"], r["DataValue"]) for r in T.stream_written(spark, store, folder).collect())
    assert got == [("g1", 3.0), ("g2", 5.0)]
    batch_store = PointsStore.create(spark, f"{work}/batch", spark.createDataFrame([], POINTS))
    payloads = spark.createDataFrame([older, other, newer], PAYLOADS)
    want = sorted((r["InfluxIdentifier"], r["DataValue"]) for r in S.sync_waterml(batch_store, series, payloads).written.collect())
    assert got == want


def test_documents_in_any_order_equal_one_batch(spark):
    """Two URLs feed one series; newer documents withdraw older ones, also by having less or nothing."""
    import datetime as dt

    from tests.test_waterml_sync import PAYLOADS, POINTS, doc

    t, day = dt.datetime(2024, 1, 1), "2024-01-0{}T00:00:00.000-07:00"
    stored = spark.createDataFrame([("g1", t, 0.5, -7.0), ("g1", dt.datetime(2024, 1, 2), float("nan"), -7.0), ("g3", t, 0.5, -7.0)], POINTS)
    series = spark.createDataFrame([("g1", "http://g/1"), ("g1", "http://g/2"), ("g2", "http://g/2"), ("g3", "http://g/3")],
                                   "InfluxIdentifier string, url string")
    rows = [(1, "http://g/1", t, 200, doc((day.format(2), "1"), (day.format(3), "2"), (day.format(4), "3")), None),
            (2, "http://g/2", t, 200, doc((day.format(5), "9"), (day.format(3), "7")), None),
            (3, "http://g/1", t + dt.timedelta(days=1), 200, doc((day.format(3), "4")), None),
            (4, "http://g/3", t, 200, doc((day.format(1), "5")), None),
            (5, "http://g/3", t + dt.timedelta(days=1), 404, None, "HTTP status 404")]
    batch = PointsStore.create(spark, new_work_dir(spark, "t"), stored)
    want = _rows(S.sync_waterml(batch, series, spark.createDataFrame(rows, PAYLOADS)).written)
    assert want == [("g1", dt.datetime(2024, 1, 3), 7.0, -7.0), ("g1", dt.datetime(2024, 1, 5), 9.0, -7.0),
                    ("g2", dt.datetime(2024, 1, 3), 7.0, -7.0), ("g2", dt.datetime(2024, 1, 5), 9.0, -7.0)]

    for order in ([[1, 2], [3, 4, 5]], [[3, 5], [4, 1], [2]], [[4], [2], [1], [5], [3]]):
        work = new_work_dir(spark, "stream-test")
        store = PointsStore.create(spark, f"{work}/store", stored)
        for n, ids in enumerate(order):
            spark.createDataFrame([r for r in rows if r[0] in ids], PAYLOADS).coalesce(1).write.parquet(f"{work}/landing/{n}")
            stream = spark.readStream.schema(PAYLOADS).option("recursiveFileLookup", "true").parquet(f"{work}/landing")
            T.start_waterml_stream(spark, store, series, stream, f"{work}/state").awaitTermination()
        assert _rows(T.stream_written(spark, store, f"{work}/state")) == want, order
        assert _rows(store.current()) == _rows(batch.current()), order


def test_a_later_smaller_value_does_not_replace_an_earlier_arrival(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    work = new_work_dir(spark, "stream-test")
    store = PointsStore.create(spark, f"{work}/store")
    listed = spark.createDataFrame([(1, "a")], "ResultID bigint, InfluxIdentifier string")
    arrivals = [[(1, 1, 5.0, t, -7), (2, 1, 1.0, t + dt.timedelta(days=40), -7)], [(3, 1, 3.0, t, -7)], [(4, 1, 5.0, t, -6)]]
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schemas.ODM2_VALUES).coalesce(1).write.parquet(f"{work}/landing/{n}")
        stream = spark.readStream.schema(schemas.ODM2_VALUES).option("recursiveFileLookup", "true").parquet(f"{work}/landing")
        query = T.start_odm2_stream(spark, store, listed, stream, f"{work}/state")
        query.awaitTermination()
        assert not any(p.stateOperators for p in query.recentProgress)  # nothing is kept between batches
    assert _rows(store.current()) == [("a", t, 5.0, -6.0), ("a", t + dt.timedelta(days=40), 1.0, -7.0)]
    assert _rows(store.load(store.next_load_id() - 1)) == [("a", t, 5.0, -6.0)]  # only touched times
