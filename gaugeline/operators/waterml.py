"""Extracting sites, series and values from landed WaterML documents.

Documents are parsed on the executors with Spark's ``from_xml`` and an explicit schema:
element names match with any namespace prefix ignored, leaves stay text, and a malformed
or truncated document lands in ``_corrupt_record`` instead of failing the job. The schema
is picked by the document's root element, so each body is parsed once.

Kinds of document, by root element:

* ``sites``: ``sitesResponse`` site lists with series catalogs;
* ``values``: unprefixed ``timeSeriesResponse`` documents with a site, variable, method,
  source and QC header;
* ``values_prefixed``: prefixed (``ns1:``) gauge documents whose ``dateTime`` carries the
  offset and whose variable declares a ``noDataValue``.

Only the first ``timeSeries`` and its first ``values`` block are read. Its children that have a
``dateTime`` attribute are values, whatever their name; others are ignored. An explicit schema needs
names, so such elements are renamed to ``value`` in the text before it is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import times

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

_VALUE = "struct<_VALUE: string, _dateTime: string, _timeOffset: string>"

VALUES_SCHEMA = f"""
timeSeries array<struct<
  sourceInfo: struct<siteCode: struct<_VALUE: string, _siteID: string>>,
  variable: struct<variableCode: struct<_VALUE: string, _variableID: string>, noDataValue: string>,
  values: array<struct<
    value: array<{_VALUE}>,
    qualityControlLevel: struct<_qualityControlLevelID: string, qualityControlLevelCode: string>,
    method: struct<_methodID: string, methodCode: string>,
    source: struct<_sourceID: string, sourceCode: string>>>>>,
_corrupt_record string
"""

SITES_SCHEMA = """
site array<struct<
  siteInfo: struct<siteName: string, siteCode: struct<_VALUE: string, _siteID: string>>,
  seriesCatalog: array<struct<series: array<struct<
    variable: struct<variableCode: struct<_VALUE: string, _variableID: string>, variableName: string>,
    method: struct<_methodID: string>,
    source: struct<_sourceID: string>,
    qualityControlLevel: struct<_qualityControlLevelID: string>>>>>>>,
_corrupt_record string
"""

WELL_FORMED_SCHEMA = "_corrupt_record string"

# Root element after the prolog (declaration, processing instructions, comments and document
# type, in any order): prefix and local name.
_ROOT = (r"(?s)^\uFEFF?(?:\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)*+"
         r"<([\p{L}_][\w.-]*:)?([\p{L}_][\w.-]*)")

# A timed element of another name than value: its name, its attributes and its text.
_ATTRIBUTE = r"""[\w:.-]+\s*=\s*(?:"[^"]*"|'[^']*')"""
_TIMED = (r"<(?!(?:[\w.-]+:)?value[\s/>])((?:[\w.-]+:)?[\w.-]+)((?:\s+(?!dateTime\s*=)" + _ATTRIBUTE + r")*+"
          r"\s+dateTime\s*=\s*(?:\"[^\"]*\"|'[^']*')(?:\s+" + _ATTRIBUTE + r")*+)\s*(?:/>|>([^<]*+)</\1\s*>)")

ERROR_REASONS = ["fetch_failed", "empty", "not_xml", "no_target", "missing_header",
                 "missing_nodata", "bad_value"]


def _empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload with its kind, the parsed first time series or site list, and
    the reason it yields nothing (NULL when it yields rows)."""
    body = F.col("body")
    has_body = body.isNotNull() & (body != "")
    root_name = F.when(has_body, F.regexp_extract(body, _ROOT, 2))
    root_prefix = F.when(has_body, F.regexp_extract(body, _ROOT, 1))
    kind = (F.when(root_name == "sitesResponse", F.lit("sites"))
            .when((root_name == "timeSeriesResponse") & (root_prefix == ""), F.lit("values"))
            .when(root_name == "timeSeriesResponse", F.lit("values_prefixed"))
            .when(has_body, F.lit("other")))
    staged = payloads.select("doc_id", "url", "status", "body", kind.alias("kind"))
    k = F.col("kind")
    parsed = staged.select(
        "doc_id", "url", "status", "kind",
        F.when(k == "sites", F.from_xml("body", SITES_SCHEMA, XML_OPTIONS)).alias("sites_doc"),
        F.when(k.isin("values", "values_prefixed"),
               F.from_xml(F.regexp_replace("body", _TIMED, "<value$2>$3</value>"), VALUES_SCHEMA, XML_OPTIONS)).alias("values_doc"),
        F.when(k == "other", F.from_xml("body", WELL_FORMED_SCHEMA, XML_OPTIONS)).alias("other_doc"),
        F.col("body").isNull().alias("_null_body"),
        (F.col("body").isNotNull() & F.col("kind").isNull()).alias("_empty_body"),
        F.regexp_like(F.coalesce(F.col("body"), F.lit("")), F.lit(_ROOT)).alias("_has_root"),
    )
    # Exploding one struct is a step that Spark doesn't merge with the many uses below, so each
    # body is parsed once.
    parsed = parsed.select(F.explode(F.array(F.struct(*parsed.columns))).alias("p")).select("p.*")
    corrupt = F.coalesce(F.col("sites_doc._corrupt_record"), F.col("values_doc._corrupt_record"),
                         F.col("other_doc._corrupt_record"))
    ts = F.get(F.col("values_doc.timeSeries"), 0)
    block = F.get(ts["values"], 0)
    timed = F.filter(block["value"], lambda v: v["_dateTime"].isNotNull())
    out = parsed.select(
        "doc_id", "url", "status", "kind",
        (corrupt.isNotNull() | ~F.col("_has_root")).alias("not_xml"),
        F.col("sites_doc.site").alias("sites"),
        ts.alias("ts"), block.alias("block"), timed.alias("timed"),
        "_null_body", "_empty_body")
    return out.withColumn("reason", _reason())


def _header_complete() -> Column:
    ts, b = F.col("ts"), F.col("block")
    parts = [ts["sourceInfo"]["siteCode"]["_VALUE"], ts["sourceInfo"]["siteCode"]["_siteID"],
             ts["variable"]["variableCode"]["_VALUE"], ts["variable"]["variableCode"]["_variableID"],
             b["method"]["methodCode"], b["method"]["_methodID"],
             b["source"]["sourceCode"], b["source"]["_sourceID"],
             b["qualityControlLevel"]["qualityControlLevelCode"],
             b["qualityControlLevel"]["_qualityControlLevelID"]]
    ok = F.lit(True)
    for p in parts:
        ok = ok & p.isNotNull()
    return ok


def _values_bad() -> Column:
    """A headed document's values fail: empty text, no timeOffset or an unreadable time."""
    return F.exists(F.col("timed"), lambda v: _empty(v["_VALUE"]) | v["_timeOffset"].isNull()
                    | times.iso_local_time(v["_dateTime"]).isNull())


def _prefixed_values_bad() -> Column:
    return F.exists(F.col("timed"), lambda v: _empty(v["_VALUE"]))


def _reason() -> Column:
    k = F.col("kind")
    no_values_target = F.col("ts").isNull() | F.col("block").isNull()
    n_timed = F.coalesce(F.size(F.col("timed")), F.lit(0))
    fetch_failed = (F.col("status") != 200) | F.col("_null_body")
    return (F.when(fetch_failed, F.lit("fetch_failed"))
            .when(F.col("_empty_body"), F.lit("empty"))
            .when(F.col("not_xml"), F.lit("not_xml"))
            .when(k == "other", F.lit("no_target"))
            .when((k == "sites") & (F.coalesce(F.size(F.col("sites")), F.lit(0)) <= 0),
                  F.lit("no_target"))
            .when(k == "sites", F.lit(None).cast("string"))
            .when(no_values_target, F.lit("no_target"))
            .when((k == "values") & ~_header_complete(), F.lit("missing_header"))
            .when((k == "values_prefixed") & F.col("ts.variable.noDataValue").isNull(),
                  F.lit("missing_nodata"))
            .when((k == "values") & _values_bad(), F.lit("bad_value"))
            .when((k == "values_prefixed") & _prefixed_values_bad(), F.lit("bad_value"))
            .when(n_timed == 0, F.lit("no_target")))


def _usable(parsed: DataFrame) -> DataFrame:
    """Documents that have a body and parse (status is not considered by extraction)."""
    return parsed.where(~F.col("_null_body") & ~F.col("_empty_body") & ~F.col("not_xml"))


def waterml_site_codes(parsed: DataFrame) -> DataFrame:
    """Every site of every site-list document, in document order."""
    docs = _usable(parsed).where(F.col("kind") == "sites")
    return docs.select("doc_id", F.posexplode("sites").alias("pos", "s")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"),
        F.col("s.siteInfo.siteCode._VALUE").alias("site_code"),
        F.col("s.siteInfo.siteCode._siteID").alias("site_id"),
        F.col("s.siteInfo.siteName").alias("site_name"))


def _series_of(sites: DataFrame) -> DataFrame:
    """The series of each row's site, in document order, with their ids."""
    catalogs = F.transform(F.col("site.seriesCatalog"), lambda c: F.coalesce(c["series"], F.array()))
    return sites.select("doc_id", "site", F.posexplode(F.flatten(catalogs)).alias("pos", "s")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"),
        F.col("site.siteInfo.siteName").alias("site_name"),
        F.col("site.siteInfo.siteCode._VALUE").alias("site_code"),
        F.col("s.variable.variableCode._variableID").alias("variable_id"),
        F.col("s.variable.variableCode._VALUE").alias("variable_code"),
        F.col("s.variable.variableName").alias("variable_name"),
        F.col("s.method._methodID").alias("method_id"),
        F.col("s.source._sourceID").alias("source_id"),
        F.col("s.qualityControlLevel._qualityControlLevelID").alias("qc_id"))


def waterml_site_series(parsed: DataFrame) -> DataFrame:
    """The series of the first site of each site-list document, with their ids."""
    docs = _usable(parsed).where(F.col("kind") == "sites")
    return _series_of(docs.select("doc_id", F.get(F.col("sites"), 0).alias("site")))


def waterml_listed_series(parsed: DataFrame) -> DataFrame:
    """The series of every site of each site-list document; ``pos`` counts within a site."""
    docs = _usable(parsed).where(F.col("kind") == "sites")
    return _series_of(docs.select("doc_id", F.explode("sites").alias("site")))


def waterml_series(parsed: DataFrame) -> DataFrame:
    """Header of the first time series of every headed values document that passes."""
    docs = _usable(parsed).where((F.col("kind") == "values") & F.col("block").isNotNull()
                                 & _header_complete() & ~F.coalesce(_values_bad(), F.lit(False)))
    ts, b = F.col("ts"), F.col("block")
    return docs.select(
        "doc_id",
        ts["sourceInfo"]["siteCode"]["_VALUE"].alias("site_code"),
        ts["sourceInfo"]["siteCode"]["_siteID"].alias("site_id"),
        ts["variable"]["variableCode"]["_VALUE"].alias("variable_code"),
        ts["variable"]["variableCode"]["_variableID"].alias("variable_id"),
        b["method"]["methodCode"].alias("method_code"), b["method"]["_methodID"].alias("method_id"),
        b["source"]["sourceCode"].alias("source_code"), b["source"]["_sourceID"].alias("source_id"),
        b["qualityControlLevel"]["qualityControlLevelCode"].alias("qc_code"),
        b["qualityControlLevel"]["_qualityControlLevelID"].alias("qc_id"))


def waterml_values(parsed: DataFrame) -> DataFrame:
    """Values of the first values block of each headed document; one bad value rejects it."""
    docs = _usable(parsed).where((F.col("kind") == "values") & F.col("block").isNotNull()
                                 & ~F.coalesce(_values_bad(), F.lit(False)))
    rows = docs.select("doc_id", F.posexplode("timed").alias("pos", "v"))
    text = F.col("v._VALUE")
    offset = F.col("v._timeOffset")
    return rows.select(
        "doc_id", F.col("pos").cast("int").alias("pos"), text.alias("value_text"),
        times.iso_local_time(F.col("v._dateTime")).alias("DateTime"),
        offset.alias("offset_text"), times.offset_text_hours(offset).alias("UTCOffset"),
        times.plain_number(text).alias("DataValue"))


def waterml_values_prefixed(parsed: DataFrame, start=None) -> DataFrame:
    """Values of prefixed gauge documents; the offset is taken from inside ``dateTime``.

    ``start`` is optional: a time applied to every document, or a DataFrame of
    (doc_id, start) giving each document its own start; rows before it are left out.
    """
    docs = _usable(parsed).where(
        (F.col("kind") == "values_prefixed") & F.col("block").isNotNull()
        & F.col("ts.variable.noDataValue").isNotNull()
        & ~F.coalesce(_prefixed_values_bad(), F.lit(False)))
    rows = docs.select("doc_id", F.col("ts.variable.noDataValue").alias("_nodata"),
                       F.posexplode("timed").alias("pos", "v"))
    text = F.col("v._VALUE")
    dt = F.col("v._dateTime")
    out = rows.select(
        "doc_id", F.col("pos").cast("int").alias("pos"), text.alias("value_text"),
        times.split_local_time(dt).alias("DateTime"),
        times.offset_text_hours(times.split_offset_text(dt)).alias("UTCOffset"),
        times.plain_number(text).alias("DataValue"),
        F.col("_nodata").try_cast("double").alias("no_data_value"))
    if start is None:
        return out
    if isinstance(start, DataFrame):
        s = start.select("doc_id", F.col("start").cast("timestamp_ntz").alias("_start"))
        out = out.join(s, "doc_id", "left")
        return out.where(F.col("_start").isNull() | (F.col("DateTime") >= F.col("_start"))).drop("_start")
    return out.where(F.col("DateTime") >= F.lit(start).cast("timestamp_ntz"))


def split_timestamp_offset(parsed: DataFrame) -> DataFrame:
    """Local time, offset text and offset hours of every prefixed value, from its dateTime."""
    docs = _usable(parsed).where(
        (F.col("kind") == "values_prefixed") & F.col("block").isNotNull()
        & F.col("ts.variable.noDataValue").isNotNull()
        & ~F.coalesce(_prefixed_values_bad(), F.lit(False)))
    rows = docs.select("doc_id", F.posexplode("timed").alias("pos", "v"))
    dt = F.col("v._dateTime")
    offset = times.split_offset_text(dt)
    return rows.select("doc_id", F.col("pos").cast("int").alias("pos"),
                       times.split_local_time(dt).alias("DateTime"), offset.alias("offset_text"),
                       times.offset_text_hours(offset).alias("UTCOffset"))


def waterml_errors(parsed: DataFrame) -> DataFrame:
    """One reason per payload that yields no rows, so bad documents never fail the job."""
    return parsed.where(F.col("reason").isNotNull()).select("doc_id", "url", "reason")
