"""Catalog construction on hand-written source rows with odd cases."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import catalog as C
from gaugeline.session import new_work_dir
from gaugeline.sources import catalog_store

T0 = dt.datetime(2024, 1, 1)
P = C.CatalogParams()


def table(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; absent columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.fixture(scope="module")
def odm2(spark):
    ts = {"AggregationStatisticCV": "Average", "IntendedTimeSpacing": 15.0, "IntendedTimeSpacingUnitsID": 9}
    results = table(spark, schemas.ODM2_RESULTS, [
        dict(ResultID=1, ResultUUID="aaaa-1", FeatureActionID=10, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=5, TimeSeries=ts),
        dict(ResultID=2, ResultUUID="aaaa-2", FeatureActionID=11, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=5,
             TimeSeries={**ts, "IntendedTimeSpacingUnitsID": None}),
        dict(ResultID=3, ResultUUID="aaaa-3", FeatureActionID=10, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=0, TimeSeries=ts),
        dict(ResultID=4, ResultUUID="aaaa-4", FeatureActionID=10, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=None, TimeSeries=ts),
        dict(ResultID=5, ResultUUID="aaaa-5", FeatureActionID=10, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=7, TimeSeries=ts),  # no values
        dict(ResultID=6, ResultUUID="aaaa-6", FeatureActionID=99, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=7, TimeSeries=ts),  # dangling action
        dict(ResultID=7, ResultUUID="aaaa-7", FeatureActionID=10, VariableID=1, UnitsID=1,
             ProcessingLevelID=0, SampledMediumCV="Water", ValueCount=7, TimeSeries=None),
    ])
    two_orgs = [dict(AffiliationID=1, OrganizationID=5, OrganizationName="Org A", OrganizationDescription="a"),
                dict(AffiliationID=2, OrganizationID=6, OrganizationName="Org B", OrganizationDescription="b")]
    actions = table(spark, schemas.ODM2_FEATURE_ACTIONS, [
        dict(FeatureActionID=10, SamplingFeatureID=100, SamplingFeatureCode="S-1", SamplingFeatureName="Site 1 ",
             Site=dict(Latitude=1.0, Longitude=2.0, SiteTypeCV="Stream"), ActionID=1000, MethodID=3,
             MethodDescription="m", BeginDateTime=T0, EndDateTime=None, BeginDateTimeUTCOffset=-7,
             ActionBy=two_orgs),
        dict(FeatureActionID=11, SamplingFeatureID=101, SamplingFeatureCode="S-2", SamplingFeatureName="Site 2",
             Site=dict(Latitude=1.0, Longitude=2.0, SiteTypeCV="Stream"), ActionID=1001, MethodID=3,
             MethodDescription="m", BeginDateTime=T0, BeginDateTimeUTCOffset=-7, ActionBy=two_orgs[:1]),
    ])
    variables = table(spark, schemas.ODM_VARIABLES, [
        dict(source_name="openlogger_odm2", VariableID=1, VariableCode="Temp", VariableName="temp",
             VariableTypeCV="Hydrology", NoDataValue=-9999.0),
        dict(source_name="openlogger_odm2", VariableID=1, VariableCode="Temp", VariableName="temp",
             VariableTypeCV="Hydrology", NoDataValue=-9999.0),  # an exact copy
    ])
    units = table(spark, schemas.ODM_UNITS, [dict(UnitsID=1, UnitsName="degree celsius", UnitsAbbreviation="°C"),
                                             dict(UnitsID=9, UnitsName="minute", UnitsAbbreviation="min")])
    levels = table(spark, schemas.ODM_LEVELS, [dict(LevelID=0, LevelCode="Raw", Definition="raw")])
    values = table(spark, schemas.ODM2_VALUES, [
        dict(ValueID=i, ResultID=r, DataValue=1.0, ValueDateTime=T0 + dt.timedelta(hours=i), ValueDateTimeUTCOffset=-7)
        for i, r in enumerate([1, 1, 2, 3, 4, 6, 7])])
    return results, actions, variables, units, levels, values


def test_odm2_catalog_rows(odm2):
    rows = C.catalog_odm2(*odm2, P).collect()
    got = sorted((r["ResultUUID"], r["SourceOrganization"], r["TimeSupportUnitsName"], r["DateLastUpdated"])
                 for r in rows)
    assert got == [("aaaa-1", "Org A", "minute", T0 + dt.timedelta(hours=1)),
                   ("aaaa-1", "Org B", "minute", T0 + dt.timedelta(hours=1)),
                   ("aaaa-2", "Org A", None, T0 + dt.timedelta(hours=2))]
    r = [x for x in rows if x["SourceOrganization"] == "Org B"][0]
    assert r["InfluxIdentifier"] == "uuid_aaaa_1"
    assert r["GetDataURL"] == ("https://wof.example.net/openlogger/GetValues?location=wofpy:S-1&variable=wofpy:Temp"
                               "&methodCode=3&sourceCode=6&qualityControlLevelCode=Raw&startDate=&endDate=")
    assert (r["SiteName"], r["VariableLevel"], r["ValueType"], r["IsActive"], r["SourceDataServiceID"]) == \
        ("Site 1 ", "Common", "Field Observation", 1, 1)
    assert [f.name for f in C.catalog_odm2(*odm2, P).schema.fields] == schemas.CATALOG_COLUMNS


def test_join_odm2_metadata_ignores_counts_and_values(odm2):
    results, actions, variables, units, levels, _ = odm2
    got = sorted(tuple(r) for r in C.join_odm2_metadata(results, actions, variables, units, levels).collect())
    # Results 1, 3, 4, 5 sit on the two-organisation action, result 2 on the other.
    assert [g[0] for g in got] == [1, 1, 2, 3, 3, 4, 4, 5, 5]


@pytest.fixture(scope="module")
def odm1(spark):
    site = dict(Latitude=1.0, Longitude=2.0, State="UT ", County="Cache", SiteType="Stream")
    base = dict(SiteID=1, SiteCode="a.b", SiteName="n", VariableID=1, VariableCode="Temp", VariableUnitsID=1,
                TimeUnitsID=9, MethodID=2, SourceID=3, QualityControlLevelID=0, Organization="Org",
                BeginDateTime=dt.datetime(2024, 1, 1, 3, 30), EndDateTime=T0 + dt.timedelta(days=9),
                BeginDateTimeUTC=dt.datetime(2024, 1, 1, 7, 0), ValueCount=5, Site=site)
    catalog = table(spark, schemas.ODM1_SERIES_CATALOG, [
        dict(base, source_name="db_one"),
        dict(base, source_name="db_one"),                      # the same series written twice
        dict(base, source_name="db_two"),                      # same ids, another database
        dict(base, source_name="db_one", SiteCode="a-b", SiteID=2),   # collides with a.b
        dict(base, source_name="db_one", VariableID=2, SiteID=3),     # variable not in the lookup
        dict(base, source_name="db_one", SiteID=4, ValueCount=0),
        dict(base, source_name="db_one", SiteID=5, Site=None),
    ])
    variables = table(spark, schemas.ODM_VARIABLES, [
        dict(source_name=s, VariableID=1, VariableCode="Temp", VariableName="t", NoDataValue=-9999.0,
             VariableLevel="Common") for s in ("db_one", "db_two")] + [
        dict(source_name="db_one", VariableID=2, VariableCode="X", VariableName="x", NoDataValue=-1.0)])
    units = table(spark, schemas.ODM_UNITS, [dict(UnitsID=1, UnitsName="degree celsius", UnitsAbbreviation="°C"),
                                             dict(UnitsID=9, UnitsName="minute", UnitsAbbreviation="min")])
    levels = table(spark, schemas.ODM_LEVELS, [dict(LevelID=0, LevelCode="Raw", Definition="raw")])
    networks = table(spark, schemas.NETWORKS, [
        dict(source_name="db_one", Network="One", wof="OneWOF", SourceDataServiceID=11),
        dict(source_name="db_two", Network="Two", wof="TwoWOF", SourceDataServiceID=12)])
    return catalog, variables, units, levels, networks


def test_odm1_catalog_rows(odm1):
    rows = C.catalog_odm1(*odm1, P, lineage=True).collect()
    got = sorted((r["source_name"], r["SiteID"], r["InfluxIdentifier"], r["UTCOffset"]) for r in rows)
    assert got == [("db_one", 1, "wof_a_b_Temp_0_3_2", -4), ("db_one", 1, "wof_a_b_Temp_0_3_2", -4),
                   ("db_one", 2, "wof_a_b_Temp_0_3_2", -4), ("db_two", 1, "wof_a_b_Temp_0_3_2", -4)]
    r = rows[0]
    assert r["GetDataURL"].startswith("https://wof.example.net/")
    assert "location=odm:a" in r["GetDataURL"] and "/qualityControlLevelCode=0&startDate=&endDate=" in r["GetDataURL"]
    assert (r["ResultUUID"], r["DateLastUpdated"], r["State"]) == (C.ALL_ZERO_UUID, T0 + dt.timedelta(days=9), "UT ")


def test_collisions_count_distinct_series(odm1):
    lineage = C.catalog_odm1(*odm1, P, lineage=True)
    assert [tuple(r) for r in C.identifier_collisions(lineage).collect()] == [("wof_a_b_Temp_0_3_2", 3)]
    repeats = {r["InfluxIdentifier"]: (r["n_rows"], r["n_distinct"])
               for r in C.catalog_repeats(lineage.select(*schemas.CATALOG_COLUMNS)).collect()}
    assert repeats == {"wof_a_b_Temp_0_3_2": (4, 3)}


def test_unregistered_database_fails(spark, odm1):
    catalog, variables, units, levels, networks = odm1
    only_one = networks.where(F.col("source_name") == "db_one")
    with pytest.raises(ValueError):
        C.assert_registered(catalog, only_one)
    with pytest.raises(PySparkException):
        C.join_network_registry(catalog, only_one).collect()


def test_renumber_and_rank(spark):
    rows = [("B", "s1", "v", "i1"), (None, "s0", "v", "i0"), ("A", "s2", "v", "i2"), ("A", "s1", "v", "i3"),
            ("A", "s1", "v", "i3")]
    df = spark.createDataFrame(rows, "Network string, SiteCode string, VariableCode string, InfluxIdentifier string")
    got = sorted((r["SeriesID"], r["Network"], r["SiteCode"]) for r in C.catalog_renumber(df).collect())
    assert got == [(1, "A", "s1"), (2, "A", "s1"), (3, "A", "s2"), (4, "B", "s1"), (5, None, "s0")]
    ranked = sorted((r["rank"], r["SiteCode"], r["InfluxIdentifier"]) for r in C.catalog_sorted(
        df.withColumn("source_name", F.lit("db"))).collect())
    assert ranked == [(1, "s0", "i0"), (2, "s1", "i1"), (3, "s1", "i3"), (3, "s1", "i3"), (5, "s2", "i2")]


def test_empty_replacement_is_refused_unless_forced(spark):
    path = new_work_dir(spark, "catalog")
    catalog_store.create_catalog(spark, path)
    one = spark.createDataFrame([("X", "wof_x")], "Network string, InfluxIdentifier string")
    catalog_store.catalog_append(spark, path, one)
    empty = one.where("false")
    assert catalog_store.catalog_replace(spark, path, empty).count() == 1
    assert catalog_store.catalog_replace(spark, path, empty, force=True).count() == 0


def test_odm1_series_from_a_stored_catalog(spark, odm1):
    from gaugeline.operators import observations as O

    catalog, variables, units, levels, networks = odm1
    rows = C.catalog_odm1(catalog, variables, units, levels, networks, P)
    listed = O.odm1_series_from_catalog(rows, networks)
    assert sorted((r["source_name"], r["SiteID"]) for r in listed.collect()) == [
        ("db_one", 1), ("db_one", 2), ("db_two", 1)]
    only_two = O.odm1_series_from_catalog(rows, networks, name_contains="TWO")
    assert [r["source_name"] for r in only_two.collect()] == ["db_two"]


def test_a_stored_catalog_is_kept_by_ensure(spark):
    path = new_work_dir(spark, "catalog")
    catalog_store.ensure_catalog(spark, path)
    assert catalog_store.scan_catalog(spark, path).count() == 0
    one = spark.createDataFrame([("X", "wof_x")], "Network string, InfluxIdentifier string")
    catalog_store.catalog_append(spark, path, one)
    catalog_store.ensure_catalog(spark, path)
    assert catalog_store.scan_catalog(spark, path).count() == 1


def test_a_replacement_that_stops_leaves_the_old_catalog(spark, monkeypatch):
    path = new_work_dir(spark, "catalog")
    catalog_store.create_catalog(spark, path)
    old, new = (spark.createDataFrame([(code,)], "SiteCode string") for code in ("old", "new"))
    reader = catalog_store.catalog_replace(spark, path, old)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(catalog_store, "_publish", stop)
        with pytest.raises(RuntimeError):
            catalog_store.catalog_replace(spark, path, new)
    assert [r.SiteCode for r in catalog_store.scan_catalog(spark, path).collect()] == ["old"]
    assert [r.SiteCode for r in catalog_store.catalog_replace(spark, path, new).collect()] == ["new"]
    assert [r.SiteCode for r in reader.collect()] == ["old"]  # a reader stays on its version
