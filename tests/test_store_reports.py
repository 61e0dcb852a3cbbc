"""Daily summaries, full reloads and comparisons with served documents, on hand-written rows."""

import datetime as dt

from gaugeline.operators import points as P
from gaugeline.operators import waterml as W
from gaugeline.plans import jobs
from gaugeline.plans import sync as S
from gaugeline.session import new_work_dir
from gaugeline.sources.fetch import recorded_replies
from gaugeline.sources.points_store import PointsStore
from gaugeline.sources.tables import Sources

POINTS = "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"
NAN = float("nan")
T = dt.datetime(2024, 1, 1, 23, 59)
NEXT = T + dt.timedelta(minutes=1)


def test_days_leave_out_nodata_and_keep_their_row(spark):
    points = spark.createDataFrame([("a", T, 1.0, -7.0), ("a", T.replace(hour=1), 3.0, -7.0), ("a", T.replace(hour=2), NAN, None),
                                    ("a", NEXT, -9999.0, -7.0), ("b", T, -9999.0, 0.0), ("b", NEXT, None, 0.0)], POINTS)
    catalog = spark.createDataFrame([("a", -9999.0), ("a", -1.0), ("b", None), (None, 1.0)], "InfluxIdentifier string, NoDataValue double")
    day, after = T.date(), NEXT.date()
    assert {tuple(r) for r in P.daily_summaries(points, catalog).collect()} == {
        ("a", day, 3, 2, 1.0, 2.0, 3.0), ("a", after, 1, 0, None, None, None),
        ("b", day, 1, 1, -9999.0, -9999.0, -9999.0), ("b", after, 1, 0, None, None, None)}


def test_only_points_that_differ_are_changes(spark):
    stored = spark.createDataFrame([("a", T, 1.0, -7.0), ("a", NEXT, NAN, None), ("b", T, 1.0, None)], POINTS)
    source = spark.createDataFrame([("a", T, 1.0, -7.0), ("a", NEXT, NAN, None), ("b", T, 1.0, 2.0), ("b", NEXT, 5.0, 2.0)], POINTS)
    assert {tuple(r) for r in P.changed_points(source, stored).collect()} == {
        ("b", T, "changed", 1.0, 2.0, 1.0, None), ("b", NEXT, "added", 5.0, 2.0, None, None)}
    assert {tuple(r) for r in P.overlay(stored, source.where("InfluxIdentifier = 'b'")).where("DataValue > 0 AND DataValue < 9").collect()} == {
        ("a", T, 1.0, -7.0), ("b", T, 1.0, 2.0), ("b", NEXT, 5.0, 2.0)}


def test_second_backfill_changes_nothing(spark, sf0001):
    s = Sources(spark, sf0001)
    store = PointsStore.create(spark, new_work_dir(spark, "t"), s.stored_points)
    counts = []
    for _ in range(2):
        work = new_work_dir(spark, "t")
        counts.append(S.backfill(spark, s, f"{work}/catalog", store, f"{work}/full", jobs.PARAMS).count())
    assert counts[0] > 0 and counts[1] == 0


def test_served_values_are_compared_one_by_one(spark, sf0001):
    parsed = W.parse_payloads(Sources(spark, sf0001).waterml_payloads.where("status = 200"))
    served = W.waterml_values(parsed).where("DataValue IS NOT NULL").join(S.headed_series(parsed), "doc_id")
    every = P.collapse_repeats(served.select(*P.POINT_COLUMNS))
    n = served.count()
    rows = S.served_vs_stored(parsed, every).collect()
    assert len(rows) == W.waterml_series(parsed).count()
    assert sum(r.n_values for r in rows) == n and sum(r.n_absent for r in rows) == 0 < sum(r.n_equal for r in rows)
    wrong = S.served_vs_stored(parsed, every.selectExpr("InfluxIdentifier", "DateTime", "double('NaN') DataValue", "UTCOffset")).collect()
    assert sum(r.n_different for r in wrong) == n
    assert sum(r.n_absent for r in S.served_vs_stored(parsed, every.limit(0)).collect()) == n


def test_recorded_replies_answer_exact_urls_with_the_latest(spark):
    # Made-up replies for the test.
    payloads = spark.createDataFrame([(1, "u", T, 200, "old", None), (2, "u", NEXT, 200, "", None), (3, "v", T, 500, "<x/>", "bad")],
                                     "doc_id bigint, url string, fetched_at timestamp_ntz, status int, body string, error string")
    asked = spark.createDataFrame([(" u",), ("u",), ("v ",), ("U",), ("",), (None,)], "url string")
    rows = {r.url: (r.status, r.body, r.error is None) for r in recorded_replies(payloads)(asked).collect()}
    assert rows == {"u": (200, "", True), "v": (500, None, False), "U": (None, None, False)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_points_meet_once_and_without_a_table_in_memory(spark):
    plan = _plan(P.collapse_repeats(spark.createDataFrame([("a", T, 1.0, None), ("a", T, 2.0, 1.0)], POINTS)))
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan


def test_of_repeated_source_points_only_the_greatest_is_a_change(spark):
    stored = spark.createDataFrame([("a", T, 3.0, 1.0)], POINTS)
    source = spark.createDataFrame([("a", T, 2.0, 1.0), ("a", T, 3.0, 1.0), ("a", NEXT, 5.0, 1.0), ("a", NEXT, 4.0, 2.0)], POINTS)
    assert [tuple(r) for r in P.changed_points(source, stored).collect()] == [("a", NEXT, "added", 5.0, 1.0, None, None)]


def test_of_repeated_newer_points_the_greatest_replaces_the_older(spark):
    older = spark.createDataFrame([("a", T, 9.0, 1.0)], POINTS)
    newer = spark.createDataFrame([("a", T, 2.0, 1.0), ("a", T, 3.0, 1.0)], POINTS)
    assert [tuple(r) for r in P.overlay(older, newer).collect()] == [("a", T, 3.0, 1.0)]


def test_days_are_summed_up_where_their_points_were_gathered(spark):
    points = spark.createDataFrame([("a", T, 1.0, None)], POINTS)
    nodata = spark.createDataFrame([("a", -9999.0)], "InfluxIdentifier string, NoDataValue double")
    days = P.daily_summaries(P.overlay(points, points, with_month=True), nodata)
    assert not [x for x in _plan(days).splitlines() if "Exchange hashpartitioning" in x and "day" in x]
    assert [r.n_points for r in days.collect()] == [1]


def test_points_are_sorted_once_for_the_store(spark):
    points = spark.createDataFrame([("a", T, 1.0, None, T.date().replace(day=1))], POINTS + ", period date")
    plan = _plan(P.in_store_order(points))
    assert plan.count(" Sort [") == 1 and plan.count("Exchange") == 1


def test_loads_are_resolved_without_a_table_in_memory(spark):
    loads = spark.createDataFrame([("a", T, 1.0, None, 0), ("a", T, 0.5, 1.0, 1), ("a", T, None, 2.0, 1)], POINTS + ", load_id bigint")
    current = P.resolve_current(loads)
    assert "HashAggregate" not in _plan(current) and [tuple(r) for r in current.collect()] == [("a", T, 0.5, 1.0)]


def test_times_alone_are_resolved_without_a_table_in_memory(spark):
    loads = spark.createDataFrame([("a", T, 1.0, None, 0), ("a", T, None, None, 1), ("a", NEXT, 1.0, None, 1)], POINTS + ", load_id bigint")
    times = P.resolve_current(loads).select("InfluxIdentifier", "DateTime")
    assert "HashAggregate" not in _plan(times) and {tuple(r) for r in times.collect()} == {("a", T), ("a", NEXT)}
