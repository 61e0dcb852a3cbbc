"""Declared schemas of the source tables, the series catalog and the points store.

Sources are read with these schemas instead of inferring them, so a file with a drifted
type fails at the scan rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NETWORKS = _struct(("source_name", S), ("Network", S), ("wof", S), ("SourceDataServiceID", I))

ODM_UNITS = _struct(("UnitsID", I), ("UnitsName", S), ("UnitsTypeCV", S), ("UnitsAbbreviation", S))

ODM_LEVELS = _struct(("LevelID", I), ("LevelCode", S), ("Definition", S), ("Explanation", S))

ODM_VARIABLES = _struct(
    ("source_name", S), ("VariableID", I), ("VariableCode", S), ("VariableName", S),
    ("VariableTypeCV", S), ("SampleMedium", S), ("ValueType", S), ("DataType", S),
    ("TimeSupport", D), ("NoDataValue", D), ("VariableLevel", S),
)

ODM2_RESULTS = _struct(
    ("ResultID", L), ("ResultUUID", S), ("FeatureActionID", L), ("VariableID", I),
    ("UnitsID", I), ("ProcessingLevelID", I), ("SampledMediumCV", S), ("ValueCount", L),
    ("TimeSeries", _struct(("AggregationStatisticCV", S), ("IntendedTimeSpacing", D),
                           ("IntendedTimeSpacingUnitsID", I))),
)

ODM2_FEATURE_ACTIONS = _struct(
    ("FeatureActionID", L), ("SamplingFeatureID", L), ("SamplingFeatureCode", S),
    ("SamplingFeatureName", S),
    ("Site", _struct(("Latitude", D), ("Longitude", D), ("SiteTypeCV", S))),
    ("ActionID", L), ("MethodID", I), ("MethodDescription", S), ("BeginDateTime", TS),
    ("EndDateTime", TS), ("BeginDateTimeUTCOffset", I),
    ("ActionBy", T.ArrayType(_struct(("AffiliationID", I), ("OrganizationID", I),
                                     ("OrganizationName", S), ("OrganizationDescription", S)))),
)

ODM2_VALUES = _struct(
    ("ValueID", L), ("ResultID", L), ("DataValue", D), ("ValueDateTime", TS),
    ("ValueDateTimeUTCOffset", I),
)

ODM1_SERIES_CATALOG = _struct(
    ("source_name", S), ("SiteID", L), ("SiteCode", S), ("SiteName", S), ("VariableID", I),
    ("VariableCode", S), ("VariableUnitsID", I), ("TimeUnitsID", I), ("MethodID", I),
    ("MethodDescription", S), ("SourceID", I), ("Organization", S), ("SourceDescription", S),
    ("QualityControlLevelID", I), ("BeginDateTime", TS), ("EndDateTime", TS),
    ("BeginDateTimeUTC", TS), ("ValueCount", L),
    ("Site", _struct(("Latitude", D), ("Longitude", D), ("State", S), ("County", S),
                     ("SiteType", S))),
)

ODM1_DATA_VALUES = _struct(
    ("source_name", S), ("SiteID", L), ("VariableID", I), ("MethodID", I), ("SourceID", I),
    ("QualityControlLevelID", I), ("DataValue", D), ("LocalDateTime", TS), ("UTCOffset", D),
)

WATERML_PAYLOADS = _struct(
    ("doc_id", L), ("url", S), ("fetched_at", TS), ("status", I), ("body", S), ("error", S),
)

POINTS = _struct(("InfluxIdentifier", S), ("DateTime", TS), ("DataValue", D), ("UTCOffset", D))

# The flat series catalog: 45 columns, in this order.
CATALOG = _struct(
    ("SourceDataServiceID", I), ("Network", S), ("SiteCode", S), ("SiteName", S),
    ("Latitude", D), ("Longitude", D), ("State", S), ("County", S), ("SiteType", S),
    ("VariableCode", S), ("VariableName", S), ("VariableLevel", S), ("MethodDescription", S),
    ("VariableUnitsName", S), ("VariableUnitsType", S), ("VariableUnitsAbbreviation", S),
    ("SampleMedium", S), ("ValueType", S), ("DataType", S), ("GeneralCategory", S),
    ("NoDataValue", D), ("TimeSupport", D), ("TimeSupportUnitsName", S),
    ("TimeSupportUnitsType", S), ("TimeSupportUnitsAbbreviation", S),
    ("QualityControlLevelCode", S), ("QualityControlLevelDefinition", S),
    ("QualityControlLevelExplanation", S), ("SourceOrganization", S), ("SourceDescription", S),
    ("BeginDateTime", TS), ("EndDateTime", TS), ("UTCOffset", I), ("NumberObservations", L),
    ("DateLastUpdated", TS), ("IsActive", I), ("ResultUUID", S), ("GetDataURL", S),
    ("GetDataInflux", S), ("InfluxIdentifier", S), ("SourceID", I), ("MethodID", I),
    ("QualityControlLevelID", I), ("SiteID", L), ("VariableID", I),
)

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# The externally supplied station list: the catalog without store identifiers, store URLs
# and the five ODM1 ids.
STATION_LIST = T.StructType([
    f for f in CATALOG.fields
    if f.name not in ("GetDataInflux", "InfluxIdentifier", "SourceID", "MethodID",
                      "QualityControlLevelID", "SiteID", "VariableID")
])

# The stored catalog carries a row number assigned on each rebuild.
STORED_CATALOG = T.StructType(CATALOG.fields + [T.StructField("SeriesID", L, True)])

# Key of an ODM1 series: ids are local to a database, so the database name is part of it.
ODM1_KEY = ["source_name", "SiteID", "VariableID", "MethodID", "SourceID", "QualityControlLevelID"]

TABLE_SCHEMAS = {
    "networks": NETWORKS,
    "odm_units": ODM_UNITS,
    "odm_levels": ODM_LEVELS,
    "odm_variables": ODM_VARIABLES,
    "odm2_results": ODM2_RESULTS,
    "odm2_feature_actions": ODM2_FEATURE_ACTIONS,
    "odm2_values": ODM2_VALUES,
    "odm1_series_catalog": ODM1_SERIES_CATALOG,
    "odm1_data_values": ODM1_DATA_VALUES,
    "station_list": STATION_LIST,
    "waterml_payloads": WATERML_PAYLOADS,
    "stored_points": POINTS,
}
