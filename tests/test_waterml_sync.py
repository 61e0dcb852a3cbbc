"""Loading gauge documents: latest fetch per URL, marks at full precision, failure reasons."""

import datetime as dt

from gaugeline.plans import sync as S
from gaugeline.session import new_work_dir
from gaugeline.sources.points_store import PointsStore

T = dt.datetime(2024, 1, 1)
POINTS = "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"
PAYLOADS = "doc_id bigint, url string, fetched_at timestamp_ntz, status int, body string, error string"


def doc(*values):
    """A made-up prefixed values document with (dateTime, text) values."""
    inner = "".join(f'<ns1:value dateTime="{d}">{v}</ns1:value>' for d, v in values)
    return ('<ns1:timeSeriesResponse xmlns:ns1="urn:x"><ns1:timeSeries><ns1:variable>'
            '<ns1:noDataValue>-999999</ns1:noDataValue></ns1:variable><ns1:values>'
            f'{inner}</ns1:values></ns1:timeSeries></ns1:timeSeriesResponse>')


def test_gauge_load_and_reasons(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"), spark.createDataFrame(
        [("g_old", T + dt.timedelta(days=5), 1.0, -7.0), ("g_ok", T, 1.0, -7.0)], POINTS))
    series = spark.createDataFrame([
        ("g_ok", "http://g/ok"), ("g_404", "http://g/404"), ("g_none", "http://g/never"),
        ("g_bad", "http://g/bad"), ("g_old", "http://g/old"), ("g_junk", "http://g/junk")],
        "InfluxIdentifier string, url string")
    payloads = spark.createDataFrame([
        (1, "http://g/ok", T, 200, doc(("2023-12-31T23:00:00.000-07:00", "9")), None),  # superseded
        (2, "http://g/ok", T + dt.timedelta(days=1), 200, doc(
            ("2023-12-31T23:00:00.000-07:00", "5"), ("2024-01-01T00:00:00.000-07:00", "6"),
            ("2024-01-01T00:00:00.000-07:00", "7"), ("2024-01-02T00:00:00.000", "-999999")), None),
        (3, "http://g/404", T, 404, None, "HTTP error"),
        (4, "http://g/bad", T, 200, "<ns1:timeSeriesResponse", None),
        (5, "http://g/old", T, 200, doc(("2024-01-03T00:00:00.000-07:00", "1")), None),
        (6, "http://g/junk", T, 200, doc(("2024-01-03T00:00:00.000-07:00", "Ice")), None),
    ], PAYLOADS)
    run = S.sync_waterml(store, series, payloads)
    got = sorted(tuple(r) for r in run.written.collect())
    # The mark of g_ok is T: rows at T are kept; the later position wins a repeated time.
    assert got == [("g_ok", T, 7.0, -7.0), ("g_ok", T + dt.timedelta(days=1), -999999.0, None)]
    reasons = {r["InfluxIdentifier"]: r["reason"] for r in run.failures.collect()}
    assert reasons == {"g_404": "fetch_failed", "g_none": "fetch_failed", "g_bad": "parse_failed",
                       "g_old": "no_new_rows", "g_junk": "all_rejected"}
    counts = {r["InfluxIdentifier"]: tuple(r)[2:] for r in run.counts.collect()}
    assert counts["g_ok"] == (4, 3, 3, 2)
    errors = {r["InfluxIdentifier"]: r["errors"] for r in S.errors_by_series(
        series, payloads, store.read_marks(f"load_id={run.load_id}")).collect()}
    assert errors == {"g_404": ["fetch_failed"], "g_none": ["fetch_failed"], "g_bad": ["not_xml"],
                      "g_junk": ["all_rejected"]}


def test_leading_space_in_listed_url_is_trimmed(spark):
    from gaugeline.operators import catalog as C
    from gaugeline import schemas

    row = {n: None for n in schemas.STATION_LIST.fieldNames()}
    row.update(SourceDataServiceID=4, SiteName="A ", VariableCode="1", SourceOrganization="USGS",
               GetDataURL=" http://g/x?parameterCd=00065")
    stations = spark.createDataFrame([tuple(row[n] for n in schemas.STATION_LIST.fieldNames())],
                                     schemas.STATION_LIST)
    got = [tuple(r) for r in S.gauge_series(C.catalog_seed(stations)).collect()]
    assert got == [("usgs_A_20_1_4_00065", "http://g/x?parameterCd=00065")]


def test_junk_from_one_of_several_urls_is_an_error(spark):
    series = spark.createDataFrame([("g", "http://g/1"), ("g", "http://g/2")], "InfluxIdentifier string, url string")
    payloads = spark.createDataFrame([(1, "http://g/1", T, 200, doc(("2024-01-03T00:00:00.000-07:00", "1")), None),
                                      (2, "http://g/2", T, 200, doc(("2024-01-03T00:00:00.000-07:00", "Ice")), None)], PAYLOADS)
    marks = spark.createDataFrame([], "InfluxIdentifier string, mark timestamp_ntz")
    assert [tuple(r) for r in S.errors_by_series(series, payloads, marks).collect()] == [("g", ["all_rejected"])]
