"""Identifiers, URLs and time parsing on hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeline.functions import identifiers as ids
from gaugeline.functions import times, urls


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_sanitize_encodes_then_maps_non_word_characters(spark):
    df = spark.createDataFrame([("a b",), ("a*b",), ("a~b",), ("é",), ("a-b",), ("a.b",), ("a_b",),
                                ("a+b",), (None,)], "s string")
    got = [r["x"] for r in df.select(ids.sanitize(F.col("s")).alias("x")).collect()]
    assert got == ["a_20b", "a_2Ab", "a_7Eb", "_C3_A9", "a_b", "a_b", "a_b", "a_2Bb", None]


def test_sanitize_matches_python_model_on_every_ascii_character(spark):
    import re
    from urllib.parse import quote

    chars = [chr(i) for i in range(1, 128)]
    df = spark.createDataFrame([(f"x{c}y",) for c in chars], "s string")
    got = [r["x"] for r in df.select(ids.sanitize(F.col("s")).alias("x")).collect()]
    # Python 3 leaves "~" unencoded; the identifier rule encodes it like any other byte.
    want = [re.sub(r"[^A-Za-z0-9_]", "_", quote(f"x{c}y", safe="").replace("~", "%7E")) for c in chars]
    assert got == want


def test_identifier_wof_golden(spark):
    row = ("ALD2S", "Hydro_TS-2+_Turb", 1, 67, 2)
    expr = ids.identifier_wof(F.col("s"), F.col("v"), F.col("q"), F.col("src"), F.col("m"))
    got = _one(spark, expr, "s string, v string, q int, src int, m int", row)
    assert got == "wof_ALD2S_Hydro_TS_2_2B_Turb_1_67_2"


def test_identifier_wof_null_part_gives_null(spark):
    expr = ids.identifier_wof(F.col("s"), F.col("v"), F.col("q"), F.col("src"), F.col("m"))
    assert _one(spark, expr, "s string, v string, q int, src int, m int", ("A", None, 1, 2, 3)) is None


def test_identifier_usgs_uses_padded_name_and_stat_code(spark):
    url = "https://g.example.org/dv/?sites=1&parameterCd=00065&statCd=00003"
    expr = ids.identifier_usgs(F.col("n"), F.col("v"), F.col("s"), F.col("u"))
    schema = "n string, v string, s int, u string"
    assert _one(spark, expr, schema, ("BEAR CREEK AT HWY 9, ST ", "65", 4, url)) == \
        "usgs_BEAR_20CREEK_20AT_20HWY_209_2C_20ST_20_65_4_00003"
    url2 = " https://g.example.org/iv/?sites=1&parameterCd=00065"
    assert _one(spark, expr, schema, ("BEAR CREEK AT HWY 9, ST ", "65", 4, url2)) == \
        "usgs_BEAR_20CREEK_20AT_20HWY_209_2C_20ST_20_65_4_00065"
    assert _one(spark, expr, schema, ("  A \t B  ", "1", 5, url2)) == "usgs__20A_20B_20_1_5_00065"


def test_identifier_uuid(spark):
    expr = ids.identifier_uuid(F.col("u"))
    assert _one(spark, expr, "u string", ("0A1B-2c3d",)) == "uuid_0a1b_2c3d"


def test_urls_propagate_null_and_do_not_escape(spark):
    expr = urls.data_url_odm2("http://w", F.col("s"), F.col("v"), F.col("m"), F.col("o"), F.col("q"))
    schema = "s string, v string, m int, o int, q string"
    assert _one(spark, expr, schema, ("a b", "x+y", 1, 2, "Raw")) == (
        "http://w/GetValues?location=wofpy:a b&variable=wofpy:x+y&methodCode=1&sourceCode=2"
        "&qualityControlLevelCode=Raw&startDate=&endDate=")
    assert _one(spark, expr, schema, ("a", "x", 1, None, "Raw")) is None
    q = urls.store_query_url("http://s:8086", "db1", F.col("s"))
    assert _one(spark, q, "s string", ("wof_a",)) == \
        "http://s:8086/query?db=db1&q=SELECT%20%2A%20FROM%20%22wof_a%22"


def test_utc_offset_counts_hour_boundaries(spark):
    expr = times.utc_offset_hours(F.col("l"), F.col("u"))
    schema = "l timestamp_ntz, u timestamp_ntz"
    assert _one(spark, expr, schema, (dt.datetime(2024, 1, 1, 3, 30), dt.datetime(2024, 1, 1, 7, 0))) == -4
    assert _one(spark, expr, schema, (dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 6, 1))) == -7
    assert _one(spark, expr, schema, (dt.datetime(2024, 1, 2, 1, 0), dt.datetime(2024, 1, 1, 23, 0))) == 2


def test_split_timestamp_offset(spark):
    df = spark.createDataFrame([("2024-01-01T00:15:00.000-03:30",), ("1999-09-10",),
                                ("2024-01-01T00:15:00.000+05:45",), ("2024-01-01T00:15:00.000",),
                                ("garbage",)], "t string")
    off = times.split_offset_text(F.col("t"))
    rows = df.select(times.split_local_time(F.col("t")).alias("d"), off.alias("o"),
                     times.offset_text_hours(off).alias("h")).collect()
    assert [(r["d"], r["o"], r["h"]) for r in rows] == [
        (dt.datetime(2024, 1, 1, 0, 15), "-03:30", -3.5),
        (dt.datetime(1999, 9, 10), None, None),
        (dt.datetime(2024, 1, 1, 0, 15), "+05:45", 5.75),
        (dt.datetime(2024, 1, 1, 0, 15), None, None),
        (None, None, None),
    ]


def test_plain_number_rejects_non_decimal_text(spark):
    df = spark.createDataFrame([(t,) for t in ["1.5", "-2", "+3.", ".5", "1d", "1f", "Ice", "", "1e3",
                                               "NaN", " 1", "-999999"]], "t string")
    got = [r["x"] for r in df.select(times.plain_number(F.col("t")).alias("x")).collect()]
    assert got == [1.5, -2.0, 3.0, 0.5, None, None, None, None, None, None, None, -999999.0]


def test_truncate_to_second_keeps_ntz(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 900000),)], "t timestamp_ntz")
    out = df.select(times.truncate_to_second(F.col("t")).alias("x"))
    assert out.schema["x"].dataType.typeName() == "timestamp_ntz"
    assert out.first()["x"] == dt.datetime(2024, 1, 1, 10, 0, 0)


def test_identifier_wof_raw_form(spark):
    expr = ids.identifier_wof(F.col("s"), F.col("v"), F.col("q"), F.col("src"), F.col("m"), raw=True)
    got = _one(spark, expr, "s string, v string, q int, src int, m int", ("A B", "x+y", 1, 2, 3))
    assert got == "wof_A B_x+y_1_2_3"
