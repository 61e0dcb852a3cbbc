"""Taking over web services and keeping catalog periods in step with the store, on made-up documents."""

import datetime as dt

from gaugeline.operators import waterml as W
from gaugeline.plans.harvest import delivered_documents, harvest_services
from gaugeline.plans.refresh import refresh_extents
from gaugeline.session import new_work_dir
from gaugeline.sources import catalog_store
from gaugeline.sources.points_store import PointsStore

T = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(days=1)
POINTS = "InfluxIdentifier string, DateTime timestamp_ntz, DataValue double, UTCOffset double"
PAYLOADS = "doc_id bigint, url string, fetched_at timestamp_ntz, status int, body string, error string"


def sites(**variables):
    """A made-up site list: the variable codes of each site."""
    def series(code):
        return (f'<series><variable><variableCode variableID="7">{code}</variableCode></variable>'
                '<method methodID="1"/><source sourceID="2"/><qualityControlLevel qualityControlLevelID="0"/></series>')
    inner = "".join(f'<site><siteInfo><siteName>{s}</siteName><siteCode siteID="1">{s}</siteCode></siteInfo><seriesCatalog>'
                    f'{"".join(map(series, codes))}</seriesCatalog></site>' for s, codes in variables.items())
    return f"<sitesResponse>{inner}</sitesResponse>"


def served(site, variable, *values):
    """A made-up headed values document with (time, text) values."""
    inner = "".join(f'<value dateTime="{t.isoformat()}" timeOffset="-07:00">{v}</value>' for t, v in values)
    return (f'<timeSeriesResponse><timeSeries><sourceInfo><siteCode siteID="1">{site}</siteCode></sourceInfo>'
            f'<variable><variableCode variableID="7">{variable}</variableCode></variable><values>{inner}'
            '<qualityControlLevel qualityControlLevelID="0"><qualityControlLevelCode>0</qualityControlLevelCode></qualityControlLevel>'
            '<method methodID="1"><methodCode>1</methodCode></method><source sourceID="2"><sourceCode>2</sourceCode></source>'
            '</values></timeSeries></timeSeriesResponse>')


def test_announced_and_delivered_series(spark):
    payloads = spark.createDataFrame([
        (1, "l", T, 200, sites(A=["x", "y"], B=["x", ""]), None),
        (2, "a", T + DAY, 200, served("A", "x", (T, "1"), (T, "2"), (T + DAY, "3")), None),
        (3, "a", T, 200, served("A", "x", (T, "9"), (T - DAY, "8"), (T + 2 * DAY, "Ice")), None),
        (4, "c", T, 200, served("C", "x", (T, "4")), None),
        (5, "b", T, 500, served("B", "x", (T, "5")), "error"),
        (6, "b", T, 200, "<timeSeriesResponse", None), (7, "b", T, 200, None, None),
    ], PAYLOADS)
    store = PointsStore.create(spark, new_work_dir(spark, "t"), spark.createDataFrame(
        [("wof_A_x_0_2_1", T, 7.0, -7.0), ("wof_A_x_0_2_1", T + 5 * DAY, 7.0, -7.0), ("wof_B_x_0_2_1", T, 7.0, -7.0),
         ("other", T, 7.0, -7.0)], POINTS))
    got = {tuple(r) for r in harvest_services(store, payloads).collect()}
    assert got == {("wof_A_x_0_2_1", True, 2, 3, T + DAY, 3.0, 4), ("wof_A_y_0_2_1", True, 0, 0, None, None, 0),
                   ("wof_B_x_0_2_1", True, 0, 0, None, None, 1), ("wof_C_x_0_2_1", False, 1, 1, T, 4.0, 1)}
    values = {r.DateTime: r.DataValue for r in store.current().where("InfluxIdentifier = 'wof_A_x_0_2_1'").collect()}
    assert values == {T - DAY: 8.0, T: 2.0, T + DAY: 3.0, T + 5 * DAY: 7.0}


def test_documents_are_counted_without_joining_single_values(spark):
    payloads = spark.createDataFrame([(1, "a", T, 200, served("A", "x", (T, "1"), (T + DAY, "2")), None),
                                      (2, "a", T, 200, served("A", "x", (T, "Ice")), None)], PAYLOADS)
    documents = delivered_documents(W.parse_payloads(payloads))
    joined = documents._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
    assert joined.index("Aggregate") < joined.index("Generate")
    assert [tuple(r) for r in documents.collect()] == [("wof_A_x_0_2_1", 1)]


def test_no_replies(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "t"))
    assert harvest_services(store, spark.createDataFrame([], PAYLOADS)).count() == 0


def test_catalog_periods_follow_the_store(spark):
    path = new_work_dir(spark, "t")
    catalog_store.create_catalog(spark, path)
    catalog_store.catalog_replace(spark, path, spark.createDataFrame(
        [(1, "a", "s1", T, 50), (2, "a", "s1", T, 50), (3, "A", "s2", T, 50), (4, None, "s3", T, 50)],
        "SeriesID bigint, InfluxIdentifier string, SiteCode string, BeginDateTime timestamp_ntz, NumberObservations bigint"))
    store = PointsStore.create(spark, new_work_dir(spark, "t"), spark.createDataFrame(
        [("a", T + DAY, None, None), ("a", T + 3 * DAY, float("nan"), 0.0), ("a", T + 2 * DAY, 1.0, 0.0)], POINTS))
    held = (T + DAY, T + 3 * DAY, T + 3 * DAY, 3)
    for _ in range(2):
        rows = refresh_extents(spark, path, store).select(
            "SeriesID", "SiteCode", "BeginDateTime", "EndDateTime", "DateLastUpdated", "NumberObservations").collect()
        assert {tuple(r) for r in rows} == {(1, "s1", *held), (2, "s1", *held), (3, "s2", None, None, None, 0), (4, "s3", None, None, None, 0)}
    assert catalog_store.scan_catalog(spark, path).count() == 4
