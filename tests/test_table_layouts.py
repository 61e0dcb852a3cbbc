"""Streams over tables stored as one file or as several; repeated and interrupted loads."""

import datetime as dt

import pytest

from gaugeline import schemas
from gaugeline.operators import waterml as W
from gaugeline.plans import jobs
from gaugeline.session import new_work_dir
from gaugeline.sources.points_store import PointsStore
from gaugeline.streaming import jobs as stream_jobs

T0 = dt.datetime(2024, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_tables(spark, sf0001, tmp_path_factory):
    """The smallest tables with the streamed ones stored as folders of three part files."""
    folder = tmp_path_factory.mktemp("split")
    for name in schemas.TABLE_SCHEMAS:
        table = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{sf0001}/{name}.parquet")
        parts = 3 if name in ("odm2_values", "waterml_payloads") else 1
        table.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("stream, batch", [(stream_jobs.stream_sync, jobs.sync_odm2),
                                           (stream_jobs.stream_waterml_sync, jobs.sync_waterml)])
def test_streams_read_part_files(spark, sf0001, split_tables, stream, batch):
    want = _rows(batch(spark, sf0001))
    assert want
    assert _rows(stream(spark, sf0001)) == want
    assert _rows(stream(spark, split_tables)) == want


def test_repeats_in_a_first_load_are_stored_once(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "store"))
    points = spark.createDataFrame([("s", T0, 1.0, 0.0), ("s", T0, 2.0, 0.0)], schemas.POINTS)
    store.append(points, kind="test")
    assert _rows(store.current()) == [("s", T0, 2.0, 0.0)]


def test_a_load_without_log_row_is_still_resolved(spark, monkeypatch):
    store = PointsStore.create(spark, new_work_dir(spark, "store"),
                               initial=spark.createDataFrame([("s", T0, 1.0, 0.0)], schemas.POINTS))
    # Made up for the test: a writer that stopped between the points and the log.
    with monkeypatch.context() as m:
        m.setattr(PointsStore, "_log", lambda *_: None)
        store.append(spark.createDataFrame([("s", T0, 5.0, 0.0)], schemas.POINTS), kind="test")
    assert _rows(store.current()) == [("s", T0, 5.0, 0.0)]


def test_rewriting_a_load_without_rows_clears_it(spark):
    store = PointsStore.create(spark, new_work_dir(spark, "store"),
                               initial=spark.createDataFrame([("s", T0, 1.0, 0.0)], schemas.POINTS))
    row = spark.createDataFrame([("s", T0, 5.0, 0.0)], schemas.POINTS)
    store.append(row, kind="test", load_id=1)
    store.append(row.limit(0), kind="test", load_id=1)
    assert _rows(store.current()) == [("s", T0, 1.0, 0.0)]


def test_stored_catalog_sync_equals_a_full_run(spark, sf0001):
    assert _rows(jobs.sync_stored_catalog(spark, sf0001)) == _rows(jobs.sync_all(spark, sf0001))


def test_documents_with_any_prolog_are_parsed_once(spark):
    # Made up for the test: a site list behind several kinds of prolog.
    body = ("<sitesResponse><site><siteInfo><siteName>A</siteName><siteCode siteID='1'>a</siteCode></siteInfo></site></sitesResponse>")
    prologs = ["", "<?xml version='1.0'?>", "<?xml version='1.0'?>\n<?style a?>\n<!-- a > b -->", "<?one?><?two?>"]
    rows = [(i, "u", T0, 200, p + body, None) for i, p in enumerate(prologs)]
    payloads = spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["waterml_payloads"])
    parsed = W.parse_payloads(payloads)
    assert sorted(r.doc_id for r in W.waterml_site_codes(parsed).collect()) == [0, 1, 2, 3]
    plan = W.waterml_errors(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") <= 3  # one for each kind of document
