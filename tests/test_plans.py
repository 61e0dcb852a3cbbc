"""Physical plans: filters reach the scan, columns are pruned, and no Python runs per row."""

import datetime as dt

import pytest

from gaugeline.plans import jobs
from gaugeline.plans import sync as S
from gaugeline.sources.tables import Sources, scan_relational

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

READ_ONLY = ["catalog_odm2", "catalog_odm1", "catalog_seed", "catalog_union", "join_odm2_metadata",
             "join_odm1_metadata", "join_network_registry", "latest_value_time", "identifier_wof",
             "identifier_usgs", "data_url_odm1", "utc_offset_hours", "split_timestamp_offset",
             "identifier_collisions", "values_odm1", "values_odm2", "join_catalog_values",
             "clean_observations", "incremental_delta", "late_rows", "repeated_timestamps",
             "nodata_counts", "orphan_values", "sync_lag", "series_end_time", "series_profile",
             "series_range", "stale_store_series", "catalog_repeats", "waterml_site_codes",
             "waterml_site_series", "waterml_series", "waterml_values", "waterml_values_prefixed",
             "waterml_errors", "errors_by_series"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_database_filter_reaches_the_scan(spark, sf0001):
    df = scan_relational(Sources(spark, sf0001).odm1_data_values, "Alder_Creek_OD")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(source_name), EqualTo(source_name,Alder_Creek_OD)]" in plan


def test_new_series_leave_the_time_filter_to_the_others(spark, sf0001):
    values = Sources(spark, sf0001).odm2_values
    listed = spark.createDataFrame([(1, "uuid_a"), (2, "uuid_b"), (3, "uuid_new")], "ResultID bigint, InfluxIdentifier string")
    marks = spark.createDataFrame([("uuid_a", dt.datetime(2024, 1, 1, 0, 0, 0, 5)), ("uuid_b", dt.datetime(2024, 5, 1))],
                                  "InfluxIdentifier string, mark timestamp_ntz")
    scans = [line for line in plan_of(S.incremental_delta(listed, values, marks)).split("\n") if "PushedFilters" in line and "ValueID" in line]
    assert len(scans) == 2
    assert sum("GreaterThanOrEqual(ValueDateTime,2024-01-01T00:00)" in line for line in scans) == 1
    assert sum("EqualTo(ResultID,3)" in line or "In(ResultID, [3])" in line for line in scans) == 1
    assert all(f in plan_of(S.incremental_delta(listed.where("ResultID < 3"), values, marks)) for f in ["GreaterThanOrEqual(ValueDateTime,"])


def test_marks_read_only_the_columns_they_need(spark, sf0001):
    plan = plan_of(jobs.series_end_time(spark, sf0001))
    assert "ReadSchema: struct<InfluxIdentifier:string,DateTime:timestamp_ntz,DataValue:double>" in plan


def test_dimension_joins_are_planned_by_size(spark, sf0001):
    plan = plan_of(jobs.catalog_odm1(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def _jobs_run(spark, fn, data_dir, group):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        fn(spark, data_dir).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_series(spark, sf0001, sf001):
    small = _jobs_run(spark, jobs.sync_odm2, sf0001, "sync-small")
    large = _jobs_run(spark, jobs.sync_odm2, sf001, "sync-large")
    # Ten times the series; a per-series loop would multiply the jobs, runtime re-planning
    # may add a few.
    assert large <= small + 5, (small, large)
