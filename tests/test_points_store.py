"""The append-only points store: loads, resolution, replay, deletion and compaction."""

import datetime as dt
from pathlib import Path

import pytest

from gaugeline.session import new_work_dir
from gaugeline.sources.points_store import PointsStore

T0 = dt.datetime(2024, 1, 1, 10, 0)
POINTS = "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"


def _pts(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def _current(store):
    return sorted(tuple(r) for r in store.current().collect())


def test_newest_load_wins_and_repeats_collapse(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0),
                                                                            ("b", T0, 5.0, -7.0)]))
    store.append(_pts(spark, [("a", T0, 2.0, -7.0), ("a", T0, 3.0, -8.0), ("a", T0, 3.0, -6.0)]), "x")
    assert _current(store) == [("a", T0, 3.0, -6.0), ("b", T0, 5.0, -7.0)]


def test_replaying_a_load_is_idempotent(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"))
    batch = _pts(spark, [("a", T0, 1.0, -7.0), ("a", T0 + dt.timedelta(minutes=15), 2.0, -7.0)])
    store.append(batch, "x", load_id=4)
    store.append(batch, "x", load_id=4)
    assert store.loads().count() == 2
    assert store.next_load_id() == 5


def test_delete_all_leaves_empty_store_with_same_columns(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0)]))
    out = store.delete_all()
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == ["InfluxIdentifier", "DateTime", "DataValue", "UTCOffset"]
    assert PointsStore(spark, store.path).current().count() == 0
    assert store.next_load_id() >= 1


def test_marks_ignore_points_without_value_and_fast_path_matches(spark):
    nan = float("nan")
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [
        ("a", T0, 1.0, -7.0), ("a", T0 + dt.timedelta(hours=1), nan, -7.0), ("b", T0, None, None)]))
    assert sorted(tuple(r) for r in store.marks().collect()) == [("a", T0)]
    # A later load that stores a NaN over a valued point forces resolution.
    store.append(_pts(spark, [("a", T0, nan, -7.0)]), "x")
    assert store.marks().count() == 0


def test_compact_keeps_current_points(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0)]))
    store.append(_pts(spark, [("a", T0, 2.0, -7.0), ("b", T0, 1.0, -7.0)]), "x")
    before = _current(store)
    store.compact()
    assert _current(store) == before
    assert store.loads().select("load_id").distinct().count() == 1


def test_loads_after_a_compaction_count_and_older_ones_do_not(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0)]))
    store.append(_pts(spark, [("a", T0, 2.0, -7.0)]), "x")
    store.compact()
    store.append(_pts(spark, [("a", T0 + dt.timedelta(hours=1), 3.0, -7.0)]), "x")
    store.append(_pts(spark, [("a", T0, 9.0, -7.0)]), "x", load_id=0)
    assert _current(store) == [("a", T0, 2.0, -7.0), ("a", T0 + dt.timedelta(hours=1), 3.0, -7.0)]
    assert [tuple(r) for r in store.marks().collect()] == [("a", T0 + dt.timedelta(hours=1))]


def test_a_compaction_that_stops_before_its_log_row_changes_nothing(spark, monkeypatch):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0)]))
    store.append(_pts(spark, [("b", T0, 2.0, -7.0)]), "x")
    before = _current(store)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(PointsStore, "_log", stop)
        with pytest.raises(RuntimeError):
            store.compact()
    assert _current(store) == before
    store.append(_pts(spark, [("b", T0, 5.0, -7.0)]), "x")
    assert _current(store) == [("a", T0, 1.0, -7.0), ("b", T0, 5.0, -7.0)]


def test_marks_read_no_points(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0)]))
    store.append(_pts(spark, [("b", T0, 2.0, -7.0)]), "x")
    marks = store.marks()
    assert marks.inputFiles() and not any("/points/" in f for f in marks.inputFiles())
    assert sorted(tuple(r) for r in marks.collect()) == [("a", T0), ("b", T0)]


def test_range_read_bounds_are_exclusive_in_all_four_combinations(spark):
    from gaugeline.operators import points as P

    pts = _pts(spark, [("a", T0 + dt.timedelta(hours=h), float(h), -7.0) for h in range(5)])
    t1, t3 = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)
    requests = spark.createDataFrame(
        [("a", t1, t3), ("a", t1, None), ("a", None, t3), ("a", None, None), ("b", None, None)],
        "InfluxIdentifier string, start timestamp_ntz, end timestamp_ntz")
    got = {}
    for r in P.series_range(pts, requests).collect():
        got.setdefault((r["start"], r["end"]), []).append(r["DataValue"])
    assert {k: sorted(v) for k, v in got.items()} == {
        (t1, t3): [2.0], (t1, None): [2.0, 3.0, 4.0], (None, t3): [0.0, 1.0, 2.0],
        (None, None): [0.0, 1.0, 2.0, 3.0, 4.0]}


def _years(spark, values):
    """One point of series a in each given year from 2001 on."""
    return _pts(spark, [("a", dt.datetime(2000 + m, 3, 5), v, -7.0) for m, v in values])


def _spoil(store, load_id, year):
    """Make the files of one year of a load unreadable, so that any read of them fails."""
    folder = Path(store.points_path.removeprefix("file:")) / f"load_id={load_id}" / f"period={2000 + year}-01-01"
    files = list(folder.glob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made up for the test: not Parquet")


def test_a_range_read_opens_only_its_years(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _years(spark, [(m, 1.0) for m in range(1, 7)]))
    store.append(_years(spark, [(3, 2.0)]), "x")
    for year in (1, 5, 6):
        _spoil(store, 0, year)
    found = store.current(dt.datetime(2002, 3, 5), dt.datetime(2004, 3, 4))
    assert sorted((r.DateTime.year - 2000, r.DataValue) for r in found.collect()) == [(2, 1.0), (3, 2.0)]
    store.append(_years(spark, [(7, 2.0)]), "x")  # a small load reads nothing, either
    assert store.current(since=dt.datetime(2007, 1, 1)).count() == 1


def test_only_years_that_loads_share_are_resolved(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _years(spark, [(m, 1.0) for m in range(1, 7)]))
    assert "Repartition" not in store.current()._jdf.queryExecution().optimizedPlan().toString()
    store.append(_years(spark, [(6, 2.0), (7, 2.0)]), "x")
    assert store.periods() == {0: {dt.date(2000 + m, 1, 1) for m in range(1, 7)}, 1: {dt.date(2006, 1, 1), dt.date(2007, 1, 1)}}
    assert {r.DateTime.year - 2000: r.DataValue for r in store.current().collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2}
    for year in (1, 2, 3, 4, 5):
        _spoil(store, 0, year)
    alone, resolved = store.current()._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert "Relation" in alone and resolved.count("Relation") == 1
    assert store.current(since=dt.datetime(2006, 1, 1)).count() == 2


def test_withdrawn_points_uncover_what_other_loads_hold(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0), ("b", T0, 1.0, -7.0)]))
    later = T0 + dt.timedelta(hours=1)
    store.append(_pts(spark, [("a", T0, 2.0, -7.0), ("a", later, 2.0, -7.0), ("b", T0, 2.0, -7.0)]), "x")
    gone = spark.createDataFrame([("a", 1)], "InfluxIdentifier string, load_id bigint")
    for _ in range(2):  # a replay changes nothing
        store.append(_pts(spark, [("c", T0, 3.0, -7.0)]), "x", load_id=2, withdraws=gone)
        assert _current(store) == [("a", T0, 1.0, -7.0), ("b", T0, 2.0, -7.0), ("c", T0, 3.0, -7.0)]
        assert {r.InfluxIdentifier: r.mark for r in store.marks().collect()} == {"a": T0, "b": T0, "c": T0}
    store.compact()
    assert _current(store) == [("a", T0, 1.0, -7.0), ("b", T0, 2.0, -7.0), ("c", T0, 3.0, -7.0)]


def test_a_store_is_not_created_over_another(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), _pts(spark, [("a", T0, 1.0, -7.0)]))
    with pytest.raises(Exception, match="already exists"):
        PointsStore.create(spark, store.path)
    assert _current(store) == [("a", T0, 1.0, -7.0)]


def test_summaries_resolve_loads_in_all_partitions(spark):
    t = dt.datetime(2024, 1, 1)
    store = PointsStore.create(spark, new_work_dir(spark, "t"), spark.createDataFrame([("a", t, 1.0, 0.0), ("b", t, 1.0, 0.0)], POINTS))
    store.append(spark.createDataFrame([("a", t, 2.0, 0.0)], POINTS), kind="later")
    found = store.current(summarised=True)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", t, 2.0, 0.0), ("b", t, 1.0, 0.0)]
