WITH odm2_v AS (SELECT DISTINCT * FROM odm_variables WHERE source_name = 'openlogger_odm2'),
odm2_wide AS (
  SELECT r.ResultID, r.ResultUUID, r.ValueCount, r.SampledMediumCV, r.TimeSeries,
         v.VariableCode, v.VariableName AS VariableNameCV, v.VariableTypeCV, v.NoDataValue,
         lv.LevelCode, lv.Definition, lv.Explanation,
         u.UnitsName, u.UnitsTypeCV, u.UnitsAbbreviation,
         tu.UnitsName AS tu_name, tu.UnitsTypeCV AS tu_type, tu.UnitsAbbreviation AS tu_abbr,
         fa.SamplingFeatureID, fa.SamplingFeatureCode, fa.SamplingFeatureName, fa.Site, fa.MethodID,
         fa.MethodDescription, fa.BeginDateTime, fa.EndDateTime, fa.BeginDateTimeUTCOffset,
         unnest(fa.ActionBy) AS ab
  FROM odm2_results r
  JOIN odm2_v v ON v.VariableID = r.VariableID
  JOIN (SELECT DISTINCT * FROM odm_levels) lv ON lv.LevelID = r.ProcessingLevelID
  JOIN (SELECT DISTINCT * FROM odm_units) u ON u.UnitsID = r.UnitsID
  LEFT JOIN (SELECT DISTINCT * FROM odm_units) tu ON tu.UnitsID = r.TimeSeries.IntendedTimeSpacingUnitsID
  JOIN (SELECT DISTINCT * FROM odm2_feature_actions WHERE Site IS NOT NULL) fa ON fa.FeatureActionID = r.FeatureActionID
  WHERE r.TimeSeries IS NOT NULL
),
lvt AS (SELECT ResultID, max(ValueDateTime) AS last_value_time FROM odm2_values GROUP BY ResultID),
cat_odm2 AS (
  SELECT CAST(1 AS INTEGER) AS SourceDataServiceID, 'OpenLogger' AS Network,
    SamplingFeatureCode AS SiteCode, SamplingFeatureName AS SiteName,
    Site.Latitude AS Latitude, Site.Longitude AS Longitude, CAST(NULL AS VARCHAR) AS State,
    CAST(NULL AS VARCHAR) AS County, Site.SiteTypeCV AS SiteType, VariableCode,
    VariableNameCV AS VariableName, 'Common' AS VariableLevel, MethodDescription,
    UnitsName AS VariableUnitsName, UnitsTypeCV AS VariableUnitsType,
    UnitsAbbreviation AS VariableUnitsAbbreviation, SampledMediumCV AS SampleMedium,
    'Field Observation' AS ValueType, TimeSeries.AggregationStatisticCV AS DataType,
    VariableTypeCV AS GeneralCategory, NoDataValue, TimeSeries.IntendedTimeSpacing AS TimeSupport,
    tu_name AS TimeSupportUnitsName, tu_type AS TimeSupportUnitsType,
    tu_abbr AS TimeSupportUnitsAbbreviation, LevelCode AS QualityControlLevelCode,
    Definition AS QualityControlLevelDefinition, Explanation AS QualityControlLevelExplanation,
    ab.OrganizationName AS SourceOrganization, ab.OrganizationDescription AS SourceDescription,
    BeginDateTime, EndDateTime, BeginDateTimeUTCOffset AS UTCOffset,
    ValueCount AS NumberObservations, last_value_time AS DateLastUpdated, 1 AS IsActive, ResultUUID,
    'https://wof.example.net/openlogger' || '/GetValues?location=wofpy:' || SamplingFeatureCode
      || '&variable=wofpy:' || VariableCode || '&methodCode=' || CAST(MethodID AS VARCHAR)
      || '&sourceCode=' || CAST(ab.OrganizationID AS VARCHAR) || '&qualityControlLevelCode='
      || LevelCode || '&startDate=&endDate=' AS GetDataURL,
    'https://store.example.net:8086/query?db=sensors&q=SELECT%20%2A%20FROM%20%22' || 'uuid_' || replace(lower(ResultUUID), '-', '_') || '%22' AS GetDataInflux,
    'uuid_' || replace(lower(ResultUUID), '-', '_') AS InfluxIdentifier,
    CAST(NULL AS INTEGER) AS SourceID, CAST(NULL AS INTEGER) AS MethodID,
    CAST(NULL AS INTEGER) AS QualityControlLevelID, CAST(NULL AS BIGINT) AS SiteID,
    CAST(NULL AS INTEGER) AS VariableID,
    'odm2|' || lower(ResultUUID) AS series_key
  FROM (SELECT w.*, l.last_value_time FROM odm2_wide w JOIN lvt l USING (ResultID) WHERE w.ValueCount > 0)
)
SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType, VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport, TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode, QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription, BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID, GetDataURL, GetDataInflux, InfluxIdentifier, SourceID, MethodID, QualityControlLevelID, SiteID, VariableID FROM cat_odm2
