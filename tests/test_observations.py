"""Cleaning observations and its side count of dropped rows."""

import datetime as dt

from pyspark.sql import Observation

from gaugeline import schemas
from gaugeline.operators import observations as O
from gaugeline.sources.tables import Sources

T = dt.datetime(2024, 1, 1)
NAN = float("nan")


def test_clean_keeps_sentinels_and_counts_drops_per_kind(spark):
    odm1 = spark.createDataFrame([
        ("db", 1, 1, 1, 1, 1, 1.0, T, -7.0),
        ("db", 1, 1, 1, 1, 1, None, T, -7.0),     # no value
        ("db", 1, 1, 1, 1, 1, NAN, T, -7.0),      # NaN value
        ("db", 1, 1, 1, 1, 1, 2.0, T, None),      # no offset
        ("db", 1, 1, 1, 1, 1, 2.0, T, NAN),       # NaN offset
        ("db", 1, 1, 1, 1, 1, 2.0, None, -7.0),   # no time
        ("db", 1, 1, 1, 1, 1, -9999.0, T, -7.0),  # sentinel: kept
    ], schemas.ODM1_DATA_VALUES)
    odm2 = spark.createDataFrame([(1, 1, NAN, T, -7), (2, 1, 3.0, T, -7), (3, 1, 3.0, T, -7)],
                                 schemas.ODM2_VALUES)
    kept = sorted((r["kind"], r["DataValue"]) for r in O.clean_observations(odm1, odm2).collect())
    assert kept == [("odm1", -9999.0), ("odm1", 1.0), ("odm2", 3.0), ("odm2", 3.0)]
    dropped = {r["kind"]: r["n_dropped"] for r in O.dropped_observations(odm1, odm2).collect()}
    assert dropped == {"odm1": 5, "odm2": 1}


def test_cleaning_counts_what_it_drops(spark, sf0001):
    s = Sources(spark, sf0001)
    dropped = Observation("dropped")
    kept = O.clean_observations(s.odm1_data_values, s.odm2_values, dropped).count()
    assert dropped.get == {r.kind: r.n_dropped for r in O.dropped_observations(s.odm1_data_values, s.odm2_values).collect()}
    assert kept + sum(dropped.get.values()) == s.odm1_data_values.count() + s.odm2_values.count()
