"""Building the flat series catalog.

Three sources feed the catalog: an ODM2 database (results joined to their metadata), the
ODM1 databases (their own series lists joined to variables, sites, units and levels) and
externally described gauge series. Each builder projects its source onto the 45 catalog
columns; ``catalog_union`` stacks them by column name.

Dimension tables (variables, units, levels, networks) have a fixed size and are unique by
their key (variables may repeat a row as an exact copy, so they are de-duplicated by key).
Joins to them are planned by Spark, which broadcasts a side only when its measured size is under the
broadcast threshold and otherwise shuffles, and AQE re-plans from runtime sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import identifiers as ids
from gaugeline.functions import times, urls
from gaugeline.operators.ordering import number_rows, rank_rows

ALL_ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# Lineage columns carried next to the catalog columns when a caller needs to know which
# source and which series a row came from.
LINEAGE = ["source_kind", "source_name", "series_key"]


@dataclass(frozen=True)
class CatalogParams:
    """Labels and base URLs the catalog rows are built with."""

    network: str = "OpenLogger"  # network label of the ODM2 database's series
    wof_base: str = "https://wof.example.net/openlogger"  # ODM2 WaterOneFlow base URL
    base: str = "https://wof.example.net"  # base URL of the ODM1 services
    ns: str = "odm"  # vocabulary prefix of ODM1 site and variable codes in data URLs
    store_base: str = "https://store.example.net:8086"  # points store HTTP endpoint
    db: str = "sensors"  # points store database name
    odm2_variables_source: str = "openlogger_odm2"  # source_name of ODM2 variables
    odm2_service_id: int = 1  # SourceDataServiceID of ODM2 rows


def _null(name: str) -> F.Column:
    return F.lit(None).cast(schemas.CATALOG[name].dataType).alias(name)


_CONFORM_EXPRS = [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                  for f in schemas.CATALOG.fields]


def _conform(df: DataFrame, lineage: bool) -> DataFrame:
    """Cast to the catalog types, in catalog order (one projection, built in one call)."""
    return df.selectExpr(*_CONFORM_EXPRS, *([f"`{c}`" for c in LINEAGE] if lineage else []))


# --------------------------------------------------------------------------- ODM2

def odm2_variables(variables: DataFrame, params: CatalogParams) -> DataFrame:
    return (variables.where(F.col("source_name") == F.lit(params.odm2_variables_source))
            .dropDuplicates(["VariableID"]))


def latest_value_time(values: DataFrame) -> DataFrame:
    """Latest value time of every result that has values, whatever the values are.

    A grouped max: each task pre-aggregates its rows, so a result holding a large share of
    all values adds one partial row per task to the shuffle.
    """
    return values.groupBy("ResultID").agg(F.max("ValueDateTime").alias("last_value_time"))


def join_optional_time_units(results: DataFrame, units: DataFrame) -> DataFrame:
    """Time-spacing unit of every time-series result; NULL units when absent or unknown."""
    tu = units.select(
        F.col("UnitsID").alias("_tu_id"),
        F.col("UnitsName").alias("TimeSupportUnitsName"),
        F.col("UnitsTypeCV").alias("TimeSupportUnitsType"),
        F.col("UnitsAbbreviation").alias("TimeSupportUnitsAbbreviation"))
    r = results.where(F.col("TimeSeries").isNotNull())
    return (r.join(tu, r["TimeSeries.IntendedTimeSpacingUnitsID"] == tu["_tu_id"], "left")
            .select("ResultID", "TimeSupportUnitsName", "TimeSupportUnitsType",
                    "TimeSupportUnitsAbbreviation"))


def _odm2_wide(results, feature_actions, variables, units, levels, params) -> DataFrame:
    """Results inner-joined to their metadata, one row per result and ActionBy entry."""
    v = odm2_variables(variables, params).select(
        "VariableID", "VariableCode", F.col("VariableName").alias("VariableNameCV"),
        "VariableTypeCV", "NoDataValue")
    lv = levels.select(
        F.col("LevelID").alias("ProcessingLevelID"), "LevelCode", "Definition", "Explanation")
    u = units.select("UnitsID", "UnitsName", "UnitsTypeCV", "UnitsAbbreviation")
    tu = units.select(
        F.col("UnitsID").alias("_tu_id"),
        F.col("UnitsName").alias("TimeSupportUnitsName"),
        F.col("UnitsTypeCV").alias("TimeSupportUnitsType"),
        F.col("UnitsAbbreviation").alias("TimeSupportUnitsAbbreviation"))
    fa = feature_actions.where(F.col("Site").isNotNull())
    r = results.where(F.col("TimeSeries").isNotNull())
    joined = (r.join(v, "VariableID").join(lv, "ProcessingLevelID").join(u, "UnitsID")
              .join(tu, r["TimeSeries.IntendedTimeSpacingUnitsID"] == tu["_tu_id"], "left")
              .join(fa, "FeatureActionID"))
    # explode (not explode_outer): an action with no ActionBy entry gives no row.
    return joined.withColumn("ab", F.explode("ActionBy")).drop("ActionBy")


def join_odm2_metadata(results, feature_actions, variables, units, levels,
                       params: CatalogParams = CatalogParams()) -> DataFrame:
    """Each ODM2 result joined to variable, level, units, time series, action and organisations."""
    wide = _odm2_wide(results, feature_actions, variables, units, levels, params)
    return wide.select("ResultID", F.col("ab.OrganizationID").alias("OrganizationID"),
                       "SamplingFeatureID", "MethodID", "VariableCode", "LevelCode", "UnitsName")


def catalog_odm2(results, feature_actions, variables, units, levels, values,
                 params: CatalogParams = CatalogParams(), lineage: bool = False) -> DataFrame:
    """Catalog rows of every listed ODM2 time-series result that has values.

    A result is listed when its declared count is positive, it has a time-series row, its
    variable, level, units and a sited feature action exist, and at least one value row
    exists. An action with several ``ActionBy`` entries lists the result once per entry.
    """
    wide = _odm2_wide(results.where(F.col("ValueCount") > 0), feature_actions, variables,
                      units, levels, params)
    wide = wide.join(latest_value_time(values), "ResultID")
    identifier = ids.identifier_uuid(F.col("ResultUUID"))
    out = wide.select(
        F.lit(params.odm2_service_id).alias("SourceDataServiceID"),
        F.lit(params.network).alias("Network"),
        F.col("SamplingFeatureCode").alias("SiteCode"),
        F.col("SamplingFeatureName").alias("SiteName"),
        F.col("Site.Latitude").alias("Latitude"), F.col("Site.Longitude").alias("Longitude"),
        _null("State"), _null("County"), F.col("Site.SiteTypeCV").alias("SiteType"),
        "VariableCode", F.col("VariableNameCV").alias("VariableName"),
        F.lit("Common").alias("VariableLevel"), "MethodDescription",
        F.col("UnitsName").alias("VariableUnitsName"),
        F.col("UnitsTypeCV").alias("VariableUnitsType"),
        F.col("UnitsAbbreviation").alias("VariableUnitsAbbreviation"),
        F.col("SampledMediumCV").alias("SampleMedium"),
        F.lit("Field Observation").alias("ValueType"),
        F.col("TimeSeries.AggregationStatisticCV").alias("DataType"),
        F.col("VariableTypeCV").alias("GeneralCategory"), "NoDataValue",
        F.col("TimeSeries.IntendedTimeSpacing").alias("TimeSupport"),
        "TimeSupportUnitsName", "TimeSupportUnitsType", "TimeSupportUnitsAbbreviation",
        F.col("LevelCode").alias("QualityControlLevelCode"),
        F.col("Definition").alias("QualityControlLevelDefinition"),
        F.col("Explanation").alias("QualityControlLevelExplanation"),
        F.col("ab.OrganizationName").alias("SourceOrganization"),
        F.col("ab.OrganizationDescription").alias("SourceDescription"),
        "BeginDateTime", "EndDateTime", F.col("BeginDateTimeUTCOffset").alias("UTCOffset"),
        F.col("ValueCount").alias("NumberObservations"),
        F.col("last_value_time").alias("DateLastUpdated"), F.lit(1).alias("IsActive"),
        "ResultUUID",
        urls.data_url_odm2(params.wof_base, F.col("SamplingFeatureCode"), F.col("VariableCode"),
                           F.col("MethodID"), F.col("ab.OrganizationID"),
                           F.col("LevelCode")).alias("GetDataURL"),
        urls.store_query_url(params.store_base, params.db, identifier).alias("GetDataInflux"),
        identifier.alias("InfluxIdentifier"),
        _null("SourceID"), _null("MethodID"), _null("QualityControlLevelID"), _null("SiteID"),
        _null("VariableID"),
        F.lit("odm2").alias("source_kind"), F.lit(None).cast("string").alias("source_name"),
        F.concat(F.lit("odm2|"), F.lower("ResultUUID")).alias("series_key"),
    )
    return _conform(out, lineage)


def data_url_odm2(catalog_rows: DataFrame) -> DataFrame:
    """Data URL of every ODM2 catalog row (already derived while building the rows)."""
    return catalog_rows.select("InfluxIdentifier", "GetDataURL")


# --------------------------------------------------------------------------- ODM1

def join_network_registry(series_catalog: DataFrame, networks: DataFrame) -> DataFrame:
    """Network label, service path and service id of every ODM1 series row, by database name.

    A database name missing from the registry raises an error when the rows are computed.
    """
    n = networks.select(
        F.col("source_name").alias("_reg_name"), F.col("Network").alias("_reg_network"),
        F.col("wof").alias("_reg_wof"), F.col("SourceDataServiceID").alias("_reg_sid"))
    joined = series_catalog.join(n, series_catalog["source_name"] == n["_reg_name"], "left")
    missing = F.raise_error(F.concat(F.lit("database not in the network registry: "),
                                     F.coalesce(F.col("source_name"), F.lit("NULL"))))
    check = F.when(F.col("_reg_name").isNull(), missing)
    return joined.select(
        series_catalog["*"],
        F.coalesce(F.col("_reg_network"), check.cast("string")).alias("Network"),
        F.coalesce(F.col("_reg_wof"), check.cast("string")).alias("wof"),
        F.coalesce(F.col("_reg_sid"), check.cast("int")).alias("SourceDataServiceID"))


def assert_registered(series_catalog: DataFrame, networks: DataFrame) -> None:
    """Fail when an ODM1 database name has no registry entry (one small distinct scan)."""
    names = series_catalog.select("source_name").distinct()
    missing = names.join(networks.select("source_name"), "source_name", "left_anti").take(1)
    if missing:
        raise ValueError(f"database not in the network registry: {missing[0]['source_name']!r}")


def _odm1_wide(series_catalog, variables, units, levels) -> DataFrame:
    sc = series_catalog.where(F.col("Site").isNotNull())
    v = (variables.where(F.col("VariableLevel").isNotNull())
         .dropDuplicates(["source_name", "VariableID"])
         .select("source_name", "VariableID", F.col("VariableCode").alias("v_VariableCode"),
                 F.col("VariableName").alias("v_VariableName"), "VariableLevel",
                 F.col("SampleMedium").alias("v_SampleMedium"),
                 F.col("ValueType").alias("v_ValueType"), F.col("DataType").alias("v_DataType"),
                 F.col("VariableTypeCV").alias("v_GeneralCategory"),
                 F.col("TimeSupport").alias("v_TimeSupport"),
                 F.col("NoDataValue").alias("v_NoDataValue")))
    u = units
    vu = u.select(F.col("UnitsID").alias("VariableUnitsID"),
                  F.col("UnitsName").alias("VariableUnitsName"),
                  F.col("UnitsTypeCV").alias("VariableUnitsType"),
                  F.col("UnitsAbbreviation").alias("VariableUnitsAbbreviation"))
    tu = u.select(F.col("UnitsID").alias("TimeUnitsID"),
                  F.col("UnitsName").alias("TimeSupportUnitsName"),
                  F.col("UnitsTypeCV").alias("TimeSupportUnitsType"),
                  F.col("UnitsAbbreviation").alias("TimeSupportUnitsAbbreviation"))
    qc = levels.select(
        F.col("LevelID").alias("QualityControlLevelID"),
        F.col("LevelCode").alias("QualityControlLevelCode"),
        F.col("Definition").alias("QualityControlLevelDefinition"),
        F.col("Explanation").alias("QualityControlLevelExplanation"))
    return (sc.join(v, ["source_name", "VariableID"]).join(vu, "VariableUnitsID")
            .join(tu, "TimeUnitsID").join(qc, "QualityControlLevelID"))


def join_odm1_metadata(series_catalog, variables, units, levels) -> DataFrame:
    """Each ODM1 series row joined to variable, lookup level, site, both units and QC level."""
    wide = _odm1_wide(series_catalog, variables, units, levels)
    return wide.select(*schemas.ODM1_KEY, "VariableLevel", "VariableUnitsName",
                       "TimeSupportUnitsName", "QualityControlLevelCode")


def odm1_identifier(df: DataFrame) -> F.Column:
    return ids.identifier_wof(df["SiteCode"], df["VariableCode"], df["QualityControlLevelID"],
                              df["SourceID"], df["MethodID"])


def catalog_odm1(series_catalog, variables, units, levels, networks,
                 params: CatalogParams = CatalogParams(), lineage: bool = False) -> DataFrame:
    """Catalog rows of every ODM1 series with values declared, across all registered databases."""
    wide = _odm1_wide(series_catalog.where(F.col("ValueCount") > 0), variables, units, levels)
    wide = join_network_registry(wide, networks)
    identifier = odm1_identifier(wide)
    out = wide.select(
        "SourceDataServiceID", "Network", "SiteCode", "SiteName",
        F.col("Site.Latitude").alias("Latitude"), F.col("Site.Longitude").alias("Longitude"),
        F.col("Site.State").alias("State"), F.col("Site.County").alias("County"),
        F.col("Site.SiteType").alias("SiteType"),
        F.col("v_VariableCode").alias("VariableCode"),
        F.col("v_VariableName").alias("VariableName"), "VariableLevel", "MethodDescription",
        "VariableUnitsName", "VariableUnitsType", "VariableUnitsAbbreviation",
        F.col("v_SampleMedium").alias("SampleMedium"), F.col("v_ValueType").alias("ValueType"),
        F.col("v_DataType").alias("DataType"),
        F.col("v_GeneralCategory").alias("GeneralCategory"),
        F.col("v_NoDataValue").alias("NoDataValue"), F.col("v_TimeSupport").alias("TimeSupport"),
        "TimeSupportUnitsName", "TimeSupportUnitsType", "TimeSupportUnitsAbbreviation",
        "QualityControlLevelCode", "QualityControlLevelDefinition",
        "QualityControlLevelExplanation",
        F.col("Organization").alias("SourceOrganization"), "SourceDescription",
        "BeginDateTime", "EndDateTime",
        times.utc_offset_hours(F.col("BeginDateTime"), F.col("BeginDateTimeUTC")).alias("UTCOffset"),
        F.col("ValueCount").alias("NumberObservations"),
        F.col("EndDateTime").alias("DateLastUpdated"), F.lit(1).alias("IsActive"),
        F.lit(ALL_ZERO_UUID).alias("ResultUUID"),
        urls.data_url_odm1(params.base, params.ns, F.col("wof"), F.col("SiteCode"),
                           F.col("VariableCode"), F.col("MethodID"), F.col("SourceID"),
                           F.col("QualityControlLevelID")).alias("GetDataURL"),
        urls.store_query_url(params.store_base, params.db, identifier).alias("GetDataInflux"),
        identifier.alias("InfluxIdentifier"),
        "SourceID", "MethodID", "QualityControlLevelID", "SiteID", "VariableID",
        F.lit("odm1").alias("source_kind"), "source_name",
        F.concat_ws("|", F.lit("odm1"), *[F.col(k).cast("string") for k in schemas.ODM1_KEY])
        .alias("series_key"),
    )
    return _conform(out, lineage)


def identifier_wof(series_catalog: DataFrame) -> DataFrame:
    """Store identifier of every ODM1 series row, from its codes and ids as stored."""
    return series_catalog.select(*schemas.ODM1_KEY,
                                 odm1_identifier(series_catalog).alias("InfluxIdentifier"))


def data_url_odm1(series_catalog: DataFrame, networks: DataFrame,
                  params: CatalogParams = CatalogParams()) -> DataFrame:
    """Data URL of every ODM1 series row whose database is registered."""
    n = networks.select("source_name", "wof")
    j = series_catalog.join(n, "source_name")
    return j.select(*schemas.ODM1_KEY, urls.data_url_odm1(
        params.base, params.ns, F.col("wof"), F.col("SiteCode"), F.col("VariableCode"),
        F.col("MethodID"), F.col("SourceID"), F.col("QualityControlLevelID")).alias("GetDataURL"))


def utc_offset_hours(series_catalog: DataFrame) -> DataFrame:
    """Hour boundaries from each ODM1 series' UTC begin time to its local begin time."""
    return series_catalog.select(*schemas.ODM1_KEY, times.utc_offset_hours(
        F.col("BeginDateTime"), F.col("BeginDateTimeUTC")).alias("UTCOffset"))


def filter_nonempty_series(results: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """ODM2 results and ODM1 series whose declared value count is positive (NULL drops)."""
    odm2 = results.where(F.col("ValueCount") > 0).select(
        F.lit("odm2").alias("kind"), "ResultID", "ValueCount")
    odm1 = series_catalog.where(F.col("ValueCount") > 0).select(
        F.lit("odm1").alias("kind"), *schemas.ODM1_KEY, "ValueCount")
    cols = ["kind", "ResultID", *schemas.ODM1_KEY, "ValueCount"]
    return odm2.unionByName(odm1, allowMissingColumns=True).select(*cols)


# --------------------------------------------------------------------------- gauges

def identifier_usgs(station_list: DataFrame) -> DataFrame:
    """Store identifier of every external gauge series, from its untrimmed site name."""
    return station_list.select(
        "GetDataURL", "SiteName", "VariableCode", "SourceDataServiceID",
        ids.identifier_usgs(F.col("SiteName"), F.col("VariableCode"),
                            F.col("SourceDataServiceID"), F.col("GetDataURL"))
        .alias("InfluxIdentifier"))


def catalog_seed(station_list: DataFrame, params: CatalogParams = CatalogParams(),
                 lineage: bool = False) -> DataFrame:
    """Conform an externally supplied gauge list to the catalog, deriving identifiers and URLs.

    Columns are copied as delivered, padding included; identifiers are derived from the
    untrimmed values. Nothing is filtered or de-duplicated.
    """
    identifier = ids.identifier_usgs(F.col("SiteName"), F.col("VariableCode"),
                                     F.col("SourceDataServiceID"), F.col("GetDataURL"))
    out = station_list.select(
        *[F.col(c) for c in schemas.STATION_LIST.fieldNames()],
        identifier.alias("InfluxIdentifier"),
        urls.store_query_url(params.store_base, params.db, identifier).alias("GetDataInflux"),
        _null("SourceID"), _null("MethodID"), _null("QualityControlLevelID"), _null("SiteID"),
        _null("VariableID"),
        F.lit("gauge").alias("source_kind"), F.lit(None).cast("string").alias("source_name"),
        F.concat(F.lit("gauge|"), F.trim(F.col("GetDataURL"))).alias("series_key"),
    )
    return _conform(out, lineage)


# --------------------------------------------------------------------------- whole catalog

def catalog_union(*parts: DataFrame) -> DataFrame:
    """Bag union of catalogs by column name; columns missing from a part are NULL."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def store_query_url(catalog: DataFrame) -> DataFrame:
    return catalog.select("InfluxIdentifier", "GetDataInflux")


RENUMBER_KEYS = ["Network", "SiteCode", "VariableCode", "InfluxIdentifier"]


def catalog_renumber(catalog: DataFrame) -> DataFrame:
    """Number catalog rows 1..n: networks ascending (NULL last), then site, variable, identifier.

    Ties are broken by the remaining catalog columns (ascending, NULL first), so numbers
    are reproducible from the rows alone; only exact copies take their numbers in any order.
    """
    order = [F.col("Network").asc_nulls_last(), F.col("SiteCode").asc(),
             F.col("VariableCode").asc(), F.col("InfluxIdentifier").asc()]
    order += [F.col(c).asc_nulls_first() for c in schemas.CATALOG_COLUMNS
              if c not in RENUMBER_KEYS and c in catalog.columns]
    return number_rows(catalog, order, out="SeriesID")


def catalog_sorted(catalog_rows: DataFrame) -> DataFrame:
    """ODM1 catalog rows ranked by site code, variable code and identifier (binary order)."""
    ranked = rank_rows(catalog_rows, ["SiteCode", "VariableCode", "InfluxIdentifier"])
    return ranked.select("rank", "SiteCode", "VariableCode", "InfluxIdentifier", "source_name")


def catalog_by_network(catalog: DataFrame, network: str) -> DataFrame:
    return catalog.where(F.col("Network") == F.lit(network))


def catalog_by_organization(catalog: DataFrame, organization: str = "USGS") -> DataFrame:
    """Rows of one source organisation, active or not; the match is exact (padding counts)."""
    return catalog.where(F.col("SourceOrganization") == F.lit(organization))


def identifier_collisions(catalog_with_lineage: DataFrame) -> DataFrame:
    """Identifiers that several distinct series share; repeated rows of one series count once."""
    return (catalog_with_lineage.where(F.col("InfluxIdentifier").isNotNull())
            .groupBy("InfluxIdentifier")
            .agg(F.count_distinct("series_key").alias("n_series"))
            .where(F.col("n_series") >= 2))


def catalog_repeats(catalog: DataFrame) -> DataFrame:
    """Identifiers listed on two or more rows, with the count of distinct rows among them."""
    per_row = catalog.groupBy(*schemas.CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("InfluxIdentifier")
            .agg(F.sum("_copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))
