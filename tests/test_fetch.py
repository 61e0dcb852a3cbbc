"""Fetching payloads with a fake transport (no network)."""

from functools import partial

from gaugeline.operators import waterml as W
from gaugeline.sources.fetch import fetch_payloads

# Made-up documents and URLs for the test.
DOC = ('<ns1:timeSeriesResponse xmlns:ns1="urn:x"><ns1:timeSeries><ns1:variable>'
       '<ns1:noDataValue>-1</ns1:noDataValue></ns1:variable><ns1:values>'
       '<ns1:value dateTime="2024-01-01T00:00:00.000-07:00">1.5</ns1:value></ns1:values>'
       '</ns1:timeSeries></ns1:timeSeriesResponse>')


def fake_transport():
    def get(url):
        if url.endswith("missing"):
            return 404, "not here"
        if url.endswith("boom"):
            raise ConnectionError("reset by peer")
        return 200, DOC
    return get


def test_fetch_trims_dedupes_and_records_failures(spark):
    series = spark.createDataFrame(
        [("a", " http://g.example/ok"), ("b", "http://g.example/ok"), ("c", "http://g.example/missing"),
         ("d", "http://g.example/boom")], "InfluxIdentifier string, url string")
    rows = {r["url"]: r for r in fetch_payloads(series, partitions=3, make_transport=fake_transport).collect()}
    assert sorted(rows) == ["http://g.example/boom", "http://g.example/missing", "http://g.example/ok"]
    assert rows["http://g.example/ok"]["status"] == 200 and rows["http://g.example/ok"]["body"] == DOC
    assert rows["http://g.example/missing"]["status"] == 404 and rows["http://g.example/missing"]["body"] is None
    assert rows["http://g.example/boom"]["status"] is None and "reset" in rows["http://g.example/boom"]["error"]


def test_fetched_payloads_parse(spark):
    series = spark.createDataFrame([("a", "http://g.example/ok")], "InfluxIdentifier string, url string")
    landed = fetch_payloads(series, partitions=1, make_transport=fake_transport)
    vals = W.waterml_values_prefixed(W.parse_payloads(landed)).collect()
    assert [(r["value_text"], r["UTCOffset"]) for r in vals] == [("1.5", -7.0)]


def test_start_date_follows_the_mark(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from gaugeline.functions.urls import with_start_date

    df = spark.createDataFrame([
        ("http://g/dv/?sites=1&startDT=2023-01-01&statCd=3", dt.datetime(2024, 5, 6, 7, 8)),
        ("http://g/dv/?sites=1", dt.datetime(2024, 5, 6)),
        ("http://g/dv/?startDT=2023-01-01", None)], "u string, m timestamp_ntz")
    got = [r["x"] for r in df.select(with_start_date(F.col("u"), F.col("m")).alias("x")).collect()]
    assert got == ["http://g/dv/?sites=1&startDT=2024-05-06&statCd=3", "http://g/dv/?sites=1&startDT=2024-05-06",
                   "http://g/dv/?startDT=2023-01-01"]


def test_fetch_from_marks_records_the_catalog_url(spark):
    import datetime as dt

    from gaugeline.sources.fetch import fetch_from_marks

    def echo_transport():
        # The reply body is the requested address, so the test sees what was asked for.
        def get(url):
            return 200, url
        return get

    series = spark.createDataFrame([("a", " http://g.example/ok?startDT=2020-01-01")],
                                   "InfluxIdentifier string, url string")
    marks = spark.createDataFrame([("a", dt.datetime(2024, 2, 3, 4, 5))], "InfluxIdentifier string, mark timestamp_ntz")
    rows = fetch_payloads(fetch_from_marks(series, marks), partitions=1,
                          make_transport=echo_transport).collect()
    assert [(r["url"], r["body"]) for r in rows] == [
        ("http://g.example/ok?startDT=2020-01-01", "http://g.example/ok?startDT=2024-02-03")]


def test_series_are_fetched_from_their_marks_landed_and_loaded(spark):
    import datetime as dt

    from gaugeline.plans.sync import fetch_and_sync_waterml
    from gaugeline.session import new_work_dir
    from gaugeline.sources.points_store import PointsStore

    store = PointsStore.create(spark, new_work_dir(spark, "t"), spark.createDataFrame(
        [("a", dt.datetime(2023, 12, 1), 1.0, -7.0)],
        "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"))
    series = spark.createDataFrame([("a", "http://g.example/ok"), ("b", "http://g.example/missing")],
                                   "InfluxIdentifier string, url string")
    landing = new_work_dir(spark, "landing")
    result = fetch_and_sync_waterml(store, series, landing, partial(fetch_payloads, partitions=2, make_transport=fake_transport))
    assert [(r["InfluxIdentifier"], r["DateTime"], r["DataValue"]) for r in result.load.written.collect()] == [
        ("a", dt.datetime(2024, 1, 1), 1.5)]
    assert [(r["InfluxIdentifier"], r["reason"]) for r in result.load.failures.collect()] == [("b", "fetch_failed")]
    assert {tuple(r) for r in result.report.collect()} == {
        ("a", 1, 0, 1, dt.datetime(2024, 1, 1)), ("b", 1, 1, 0, None)}
    assert [r["url"] for r in result.idle_urls.collect()] == ["http://g.example/missing"]
    assert spark.read.parquet(landing).count() == 2


def test_series_with_one_url_are_fetched_from_the_earliest_mark(spark):
    import datetime as dt

    from gaugeline.sources.fetch import fetch_from_marks

    series = spark.createDataFrame([("a", "http://g/1"), ("b", "http://g/1"), ("a", "http://g/2"), ("c", "http://g/2")],
                                   "InfluxIdentifier string, url string")
    marks = spark.createDataFrame([("a", dt.datetime(2024, 2, 3)), ("b", dt.datetime(2024, 1, 2))],
                                  "InfluxIdentifier string, mark timestamp_ntz")
    assert {r["fetch_url"] for r in fetch_from_marks(series, marks).collect()} == {
        "http://g/1?startDT=2024-01-02", "http://g/2"}


def test_a_retry_requests_only_what_has_not_landed(spark):
    import pytest

    from gaugeline.session import new_work_dir
    from gaugeline.sources.fetch import land_payloads

    series = spark.createDataFrame([(f"http://g.example/{i}",) for i in range(40)] + [("http://g.example/missing",)], "url string")
    requests, broken = spark.sparkContext.accumulator(0), [True]

    def transport():
        def get(url):
            requests.add(1)
            return (404, None) if url.endswith("missing") else (200, DOC)
        return get

    def fetch(some):
        """A stand-in for the web that is lost after two slices, once."""
        fetch.calls += 1
        if broken[0] and fetch.calls == 3:
            broken[0] = False
            raise ConnectionError("made up for the test")
        return fetch_payloads(some, partitions=2, make_transport=transport)

    fetch.calls = 0
    folder = new_work_dir(spark, "landing")
    with pytest.raises(ConnectionError):
        land_payloads(series, folder, fetch, slice_urls=9)
    assert 0 < requests.value < 41
    landed = land_payloads(series, folder, fetch, slice_urls=9)
    assert requests.value == 41
    assert landed.count() == landed.select("url").distinct().count() == 41
    land_payloads(series, folder, fetch)
    assert requests.value == 41


def test_fetch_job_asks_the_logger_network_service(spark, sf0001):
    from gaugeline.plans import jobs

    urls = [r.url for r in jobs.fetch_payloads(spark, sf0001).collect()]
    assert len(urls) == len(set(urls)) > 0
    assert any(u.startswith("https://wof.example.net/odm2/") for u in urls)
    assert not any("openlogger" in u for u in urls)


def test_recorded_payloads_are_read_once_for_all_slices(spark, tmp_path):
    from gaugeline.sources.fetch import PAYLOAD_SCHEMA, land_payloads, recorded_replies

    rows = [(i, f"http://g.example/{i % 20}", None, 200, f"{i}", None) for i in range(40)]  # made up, each URL twice
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).write.parquet(f"{tmp_path}/payloads")
    answer, read = recorded_replies(spark.read.parquet(f"{tmp_path}/payloads")), []

    def fetch(series):
        replies = answer(series)
        read.extend(replies.inputFiles())
        return replies

    urls = spark.createDataFrame([(f"http://g.example/{i}",) for i in range(21)], "url string")
    landed = land_payloads(urls, f"{tmp_path}/landed", fetch, slice_urls=5)
    assert {(r.url, r.body) for r in landed.collect()} == {(f"http://g.example/{i}", f"{i + 20}" if i < 20 else None) for i in range(21)}
    assert landed.count() == 21 and not [f for f in read if f"{tmp_path}/payloads" in f]
