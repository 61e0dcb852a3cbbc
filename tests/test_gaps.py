"""Gaps in stored series, compared with a plain loop over each series' points."""

import datetime as dt
import random

from gaugeline.plans.gaps import series_gaps

POINTS = "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"
CATALOG = "InfluxIdentifier string, NoDataValue double"
NAN = float("nan")
T = dt.datetime(2024, 3, 10)


def expected(points, nodata):
    """The same gaps by one loop per series."""
    rows = set()
    for name in {p[0] for p in points}:
        series = sorted((t, v is not None and v == v and v not in nodata.get(name, ())) for n, t, v, _ in points if n == name)
        valid = [i for i, (_, ok) in enumerate(series) if ok]
        spans = [(series[a][0], series[b][0], b - a - 1) for a, b in zip(valid, valid[1:])]
        lengths = sorted((end - start).total_seconds() for start, end, _ in spans)
        if lengths:
            usual = lengths[(len(lengths) - 1) // 2]
            rows |= {(name, start, end, (end - start).total_seconds(), usual, n) for start, end, n in spans
                     if (end - start).total_seconds() > 1.5 * usual}
    return rows


def test_gaps_equal_a_plain_loop(spark):
    rnd = random.Random(3)
    points = []
    for name, step in (("a", 600), ("b", 86400), ("c", 86400 * 20), ("d", 0.25)):
        time = T
        for _ in range(300):
            points.append((name, time, rnd.choice([1.0, 2.0, 3.0, -9999.0, NAN, None]), -7.0))
            time += dt.timedelta(seconds=step * rnd.choice([1, 1, 1, 1, 1.5, 2, 40]))
    rnd.shuffle(points)
    catalog = [("a", -9999.0), ("a", 3.0), ("b", -9999.0), ("c", None), (None, 1.0)]
    want = expected(points, {"a": {-9999.0, 3.0}, "b": {-9999.0}})
    got = series_gaps(spark.createDataFrame(points, POINTS), spark.createDataFrame(catalog, CATALOG)).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_months_without_valid_points_count_into_the_gap(spark):
    day = dt.timedelta(days=1)
    points = [("a", T, 1.0, 0.0), ("a", T + day, 1.0, 0.0), ("a", T + 40 * day, NAN, 0.0), ("a", T + 41 * day, None, 0.0),
              ("a", T + 90 * day, NAN, 0.0), ("a", T + 91 * day, 5.0, 0.0), ("a", T + 92 * day, 5.0, 0.0), ("a", T + 300 * day, NAN, 0.0)]
    catalog = spark.createDataFrame([], CATALOG)
    got = [tuple(r) for r in series_gaps(spark.createDataFrame(points, POINTS), catalog).collect()]
    assert got == [("a", T + day, T + 91 * day, 90 * 86400.0, 86400.0, 3)]


def test_two_points_show_no_rhythm(spark):
    points = [("a", T, 1.0, 0.0), ("a", T + dt.timedelta(days=900), 1.0, 0.0), ("b", T, NAN, 0.0)]
    catalog = spark.createDataFrame([], CATALOG)
    assert series_gaps(spark.createDataFrame(points, POINTS), catalog).count() == 0
    assert series_gaps(spark.createDataFrame([], POINTS), catalog).count() == 0


def test_lengths_are_kept_in_place_of_earlier_points(spark):
    from gaugeline.plans import gaps

    points = spark.createDataFrame([], "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double")
    ranked = gaps._ranked(points, spark.createDataFrame([], "InfluxIdentifier string, NoDataValue double"))
    assert dict(ranked.dtypes)["since"].startswith("interval") and "before" not in ranked.columns
