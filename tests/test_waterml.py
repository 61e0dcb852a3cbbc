"""WaterML extraction on hand-written documents, and against a brute-force parse."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import waterml as W
from gaugeline.sources.tables import read_table
from tests.conftest import data_root

HEADED = (
    '<timeSeriesResponse><timeSeries><sourceInfo><siteCode siteID="1">UC 1</siteCode></sourceInfo>'
    '<variable><variableCode variableID="7">Temp</variableCode></variable><values>'
    '<value dateTime="2024-01-01T00:15:00" timeOffset="-07:00">4.5</value>'
    '<value>no time, ignored</value>'
    '<value dateTime="2024-01-01T00:30:00" timeOffset="-06:30">Ice</value>'
    '<qualityControlLevel qualityControlLevelID="0"><qualityControlLevelCode>Raw</qualityControlLevelCode></qualityControlLevel>'
    '<method methodID="2"><methodCode>2</methodCode></method><source sourceID="3"><sourceCode>3</sourceCode></source>'
    '</values><values><value dateTime="2025-01-01T00:00:00" timeOffset="-07:00">9</value></values>'
    '</timeSeries></timeSeriesResponse>')
PREFIXED = (
    '<?xml version="1.0"?><ns1:timeSeriesResponse xmlns:ns1="urn:example"><ns1:timeSeries>'
    '<ns1:variable><ns1:noDataValue>-999999.0</ns1:noDataValue></ns1:variable><ns1:values>'
    '<ns1:value dateTime="2024-01-01T00:15:00.000-07:00">3.21</ns1:value>'
    '<ns1:value dateTime="2024-01-02T00:00:00.000">-999999</ns1:value>'
    '</ns1:values></ns1:timeSeries></ns1:timeSeriesResponse>')
SITES = (
    '<sitesResponse><site><siteInfo><siteName>Upper Creek </siteName><siteCode siteID="1">UC1</siteCode></siteInfo>'
    '<seriesCatalog><series><variable><variableCode variableID="7">Temp</variableCode><variableName>Temperature</variableName></variable>'
    '<method methodID="2"/><source sourceID="3"/><qualityControlLevel qualityControlLevelID="0"/></series>'
    '<series><variable><variableCode variableID="8">Stage</variableCode></variable><method methodID="1"/></series>'
    '</seriesCatalog></site><site><siteInfo><siteName>Lower</siteName><siteCode siteID="2">LC2</siteCode></siteInfo></site>'
    '</sitesResponse>')

DOCS = [
    (1, HEADED, 200),
    (2, PREFIXED, 200),
    (3, SITES, 200),
    (4, None, 404),
    (5, "", 200),
    (6, HEADED[:120], 200),  # truncated
    (7, "<html><body>Request rejected</body></html>", 200),
    (8, "<sitesResponse></sitesResponse>", 200),
    (9, HEADED.replace('<sourceInfo><siteCode siteID="1">UC 1</siteCode></sourceInfo>', ""), 200),
    (10, PREFIXED.replace("<ns1:noDataValue>-999999.0</ns1:noDataValue>", ""), 200),
    (11, HEADED.replace(">4.5<", "><"), 200),
    (12, HEADED.replace(' timeOffset="-07:00">4.5', ">4.5"), 200),
    (13, HEADED.replace('2024-01-01T00:15:00"', '2024-13-45T99:15:00"'), 200),
    (14, PREFIXED.replace(">3.21<", "><"), 200),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(
        [(d, f"http://x/{d}", dt.datetime(2024, 1, 1), s, b, None) for d, b, s in DOCS],
        "doc_id bigint, url string, fetched_at timestamp_ntz, status int, body string, error string")
    return W.parse_payloads(df).cache()


def test_error_reasons(parsed):
    got = {r["doc_id"]: r["reason"] for r in W.waterml_errors(parsed).collect()}
    assert got == {4: "fetch_failed", 5: "empty", 6: "not_xml", 7: "no_target", 8: "no_target",
                   9: "missing_header", 10: "missing_nodata", 11: "bad_value", 12: "bad_value",
                   13: "bad_value", 14: "bad_value"}


def test_headed_values_first_block_only(parsed):
    rows = W.waterml_values(parsed).where("doc_id = 1").orderBy("pos").collect()
    assert [(r["pos"], r["value_text"], r["DateTime"], r["offset_text"], r["UTCOffset"], r["DataValue"])
            for r in rows] == [
        (0, "4.5", dt.datetime(2024, 1, 1, 0, 15), "-07:00", -7.0, 4.5),
        (1, "Ice", dt.datetime(2024, 1, 1, 0, 30), "-06:30", -6.5, None)]


def test_headed_document_without_header_still_gives_values(parsed):
    assert W.waterml_values(parsed).where("doc_id = 9").count() == 2
    assert W.waterml_series(parsed).where("doc_id = 9").count() == 0


def test_series_header(parsed):
    rows = W.waterml_series(parsed).collect()
    assert [tuple(r) for r in rows] == [(1, "UC 1", "1", "Temp", "7", "2", "2", "3", "3", "Raw", "0")]


def test_prefixed_values_and_start(parsed):
    rows = W.waterml_values_prefixed(parsed).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [
        (2, 0, "3.21", dt.datetime(2024, 1, 1, 0, 15), -7.0, 3.21, -999999.0),
        (2, 1, "-999999", dt.datetime(2024, 1, 2), None, -999999.0, -999999.0)]
    later = W.waterml_values_prefixed(parsed, start=dt.datetime(2024, 1, 1, 12))
    assert [r["pos"] for r in later.collect()] == [1]


def test_site_codes_and_series(parsed):
    codes = W.waterml_site_codes(parsed).orderBy("pos").collect()
    assert [tuple(r) for r in codes] == [(3, 0, "UC1", "1", "Upper Creek "), (3, 1, "LC2", "2", "Lower")]
    series = W.waterml_site_series(parsed).orderBy("pos").collect()
    assert [tuple(r) for r in series] == [
        (3, 0, "Upper Creek ", "UC1", "7", "Temp", "Temperature", "2", "3", "0"),
        (3, 1, "Upper Creek ", "UC1", "8", "Stage", None, "1", None, None)]


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _brute_prefixed(body):
    """Rows of a prefixed values document, by walking it with ElementTree."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    if _local(root.tag) != "timeSeriesResponse":
        return None
    ts = [e for e in root if _local(e.tag) == "timeSeries"]
    if not ts:
        return None
    nodata = [e for e in ts[0].iter() if _local(e.tag) == "noDataValue"]
    blocks = [e for e in ts[0] if _local(e.tag) == "values"]
    if not nodata or not blocks:
        return None
    kids = [e for e in blocks[0] if "dateTime" in e.attrib]
    if any(not (e.text or "") for e in kids):
        return None
    return [(i, e.text, e.attrib["dateTime"][:19].replace("T", " ")) for i, e in enumerate(kids)]


def test_prefixed_values_match_brute_force_parse(spark):
    payloads = read_table(spark, f"{data_root()}/sf0.01", "waterml_payloads")
    got = {}
    for r in W.waterml_values_prefixed(W.parse_payloads(payloads)).collect():
        got.setdefault(r["doc_id"], []).append(
            (r["pos"], r["value_text"], r["DateTime"].strftime("%Y-%m-%d %H:%M:%S") if r["DateTime"] else None))
    want = {}
    for r in payloads.collect():
        b = r["body"]
        if not b or "timeSeriesResponse" not in b[:300] or "ns1:timeSeriesResponse" not in b[:300]:
            continue
        rows = _brute_prefixed(b)
        if rows:
            want[r["doc_id"]] = rows
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_timed_children_of_any_name_are_values(spark):
    # Made up for the test: elements of other names, some without a time, one empty.
    def document(prefix, inner):
        p = f"{prefix}:" if prefix else ""
        return (f"<{p}timeSeriesResponse xmlns:{prefix or 'x'}='urn:x'><{p}timeSeries><{p}variable><{p}noDataValue>-1</{p}noDataValue></{p}variable>"
                f"<{p}values>{inner}</{p}values></{p}timeSeries></{p}timeSeriesResponse>")

    time = "2024-01-0{}T00:00:00.000-07:00"
    rows = [(1, document("n", f"<n:value dateTime='{time.format(1)}'>1</n:value><n:censored q='a>b' dateTime=\"{time.format(2)}\" z='1'>2</n:censored>"
                              f"<n:note>9</n:note><daily dateTime='{time.format(3)}'>3</daily><n:values2 x='dateTime'>8</n:values2>")),
            (2, document("n", f"<n:censored dateTime='{time.format(1)}'/>"))]
    payloads = spark.createDataFrame(rows, "doc_id bigint, body string").selectExpr("doc_id", "'u' AS url", "200 AS status", "body")
    parsed = W.parse_payloads(payloads)
    assert [(r.pos, r.value_text, r.DateTime.day) for r in W.waterml_values_prefixed(parsed).orderBy("pos").collect()] == [
        (0, "1", 1), (1, "2", 2), (2, "3", 3)]
    assert [tuple(r) for r in W.waterml_errors(parsed).collect()] == [(2, "u", "bad_value")]
    headed = document("", "<reading dateTime='2024-01-01T00:00:00' timeOffset='-07:00'>5</reading>")
    parsed = W.parse_payloads(payloads.limit(1).withColumn("body", F.lit(headed)))
    assert [(r.value_text, r.UTCOffset) for r in W.waterml_values(parsed).collect()] == [("5", -7.0)]


def test_only_a_body_of_no_length_is_empty(spark):
    rows = [(1, ""), (2, "   "), (3, "\n")]
    payloads = spark.createDataFrame(rows, "doc_id bigint, body string").selectExpr("doc_id", "'u' AS url", "200 AS status", "body")
    assert {r.doc_id: r.reason for r in W.waterml_errors(W.parse_payloads(payloads)).collect()} == {1: "empty", 2: "not_xml", 3: "not_xml"}
