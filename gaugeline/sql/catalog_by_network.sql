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
),
odm1_wide AS (
  SELECT sc.*, v.VariableCode AS v_VariableCode, v.VariableName AS v_VariableName, v.VariableLevel,
    v.SampleMedium AS v_SampleMedium, v.ValueType AS v_ValueType, v.DataType AS v_DataType,
    v.VariableTypeCV AS v_GeneralCategory, v.TimeSupport AS v_TimeSupport, v.NoDataValue AS v_NoDataValue,
    vu.UnitsName AS VariableUnitsName, vu.UnitsTypeCV AS VariableUnitsType, vu.UnitsAbbreviation AS VariableUnitsAbbreviation,
    tu.UnitsName AS TimeSupportUnitsName, tu.UnitsTypeCV AS TimeSupportUnitsType, tu.UnitsAbbreviation AS TimeSupportUnitsAbbreviation,
    qc.LevelCode AS QualityControlLevelCode, qc.Definition AS QualityControlLevelDefinition,
    qc.Explanation AS QualityControlLevelExplanation
  FROM odm1_series_catalog sc
  JOIN (SELECT DISTINCT * FROM odm_variables WHERE VariableLevel IS NOT NULL) v
    ON v.source_name = sc.source_name AND v.VariableID = sc.VariableID
  JOIN (SELECT DISTINCT * FROM odm_units) vu ON vu.UnitsID = sc.VariableUnitsID
  JOIN (SELECT DISTINCT * FROM odm_units) tu ON tu.UnitsID = sc.TimeUnitsID
  JOIN (SELECT DISTINCT * FROM odm_levels) qc ON qc.LevelID = sc.QualityControlLevelID
  WHERE sc.Site IS NOT NULL
),
cat_odm1 AS (
  SELECT n.SourceDataServiceID, n.Network, w.SiteCode, w.SiteName, w.Site.Latitude AS Latitude,
    w.Site.Longitude AS Longitude, w.Site.State AS State, w.Site.County AS County,
    w.Site.SiteType AS SiteType, v_VariableCode AS VariableCode, v_VariableName AS VariableName,
    VariableLevel, w.MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation,
    v_SampleMedium AS SampleMedium, v_ValueType AS ValueType, v_DataType AS DataType,
    v_GeneralCategory AS GeneralCategory, v_NoDataValue AS NoDataValue, v_TimeSupport AS TimeSupport,
    TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode,
    QualityControlLevelDefinition, QualityControlLevelExplanation, w.Organization AS SourceOrganization,
    w.SourceDescription, w.BeginDateTime, w.EndDateTime,
    CAST(date_diff('day', CAST(w.BeginDateTimeUTC AS DATE), CAST(w.BeginDateTime AS DATE)) * 24
      + hour(w.BeginDateTime) - hour(w.BeginDateTimeUTC) AS INTEGER) AS UTCOffset,
    w.ValueCount AS NumberObservations, w.EndDateTime AS DateLastUpdated, 1 AS IsActive,
    '00000000-0000-0000-0000-000000000000' AS ResultUUID,
    'https://wof.example.net' || '/' || n.wof || '/REST/waterml_1_1.svc/datavalues?location=odm:'
      || w.SiteCode || '&variable=odm:' || w.VariableCode || '/methodCode=' || CAST(w.MethodID AS VARCHAR)
      || '/sourceCode=' || CAST(w.SourceID AS VARCHAR) || '/qualityControlLevelCode='
      || CAST(w.QualityControlLevelID AS VARCHAR) || '&startDate=&endDate=' AS GetDataURL,
    'https://store.example.net:8086/query?db=sensors&q=SELECT%20%2A%20FROM%20%22' || regexp_replace(replace(url_encode('wof_' || w.SiteCode || '_' || w.VariableCode || '_' || CAST(w.QualityControlLevelID AS VARCHAR) || '_' || CAST(w.SourceID AS VARCHAR) || '_' || CAST(w.MethodID AS VARCHAR)), '~', '%7E'), '[^A-Za-z0-9_]', '_', 'g') || '%22' AS GetDataInflux,
    regexp_replace(replace(url_encode('wof_' || w.SiteCode || '_' || w.VariableCode || '_' || CAST(w.QualityControlLevelID AS VARCHAR) || '_' || CAST(w.SourceID AS VARCHAR) || '_' || CAST(w.MethodID AS VARCHAR)), '~', '%7E'), '[^A-Za-z0-9_]', '_', 'g') AS InfluxIdentifier,
    w.SourceID, w.MethodID, w.QualityControlLevelID, w.SiteID, w.VariableID, w.source_name,
    'odm1|' || w.source_name || '|' || CAST(w.SiteID AS VARCHAR) || '|' || CAST(w.VariableID AS VARCHAR) || '|'
      || CAST(w.MethodID AS VARCHAR) || '|' || CAST(w.SourceID AS VARCHAR) || '|'
      || CAST(w.QualityControlLevelID AS VARCHAR) AS series_key
  FROM odm1_wide w JOIN (SELECT DISTINCT * FROM networks) n ON n.source_name = w.source_name
  WHERE w.ValueCount > 0
),
cat_seed AS (
  SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType,
    VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType,
    VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport,
    TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode,
    QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription,
    BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID,
    GetDataURL, 'https://store.example.net:8086/query?db=sensors&q=SELECT%20%2A%20FROM%20%22' || regexp_replace(replace(url_encode(trim(regexp_replace('usgs_' || SiteName || '_' || VariableCode || '_' || CAST(SourceDataServiceID AS VARCHAR) || '_' || (CASE WHEN regexp_matches(GetDataURL, '(^|[?&])statCd=') THEN regexp_extract(GetDataURL, '(^|[?&])statCd=([^&#]*)', 2) WHEN regexp_matches(GetDataURL, '(^|[?&])parameterCd=') THEN regexp_extract(GetDataURL, '(^|[?&])parameterCd=([^&#]*)', 2) END), '\s+', ' ', 'g'))), '~', '%7E'), '[^A-Za-z0-9_]', '_', 'g') || '%22' AS GetDataInflux, regexp_replace(replace(url_encode(trim(regexp_replace('usgs_' || SiteName || '_' || VariableCode || '_' || CAST(SourceDataServiceID AS VARCHAR) || '_' || (CASE WHEN regexp_matches(GetDataURL, '(^|[?&])statCd=') THEN regexp_extract(GetDataURL, '(^|[?&])statCd=([^&#]*)', 2) WHEN regexp_matches(GetDataURL, '(^|[?&])parameterCd=') THEN regexp_extract(GetDataURL, '(^|[?&])parameterCd=([^&#]*)', 2) END), '\s+', ' ', 'g'))), '~', '%7E'), '[^A-Za-z0-9_]', '_', 'g') AS InfluxIdentifier,
    CAST(NULL AS INTEGER) AS SourceID, CAST(NULL AS INTEGER) AS MethodID,
    CAST(NULL AS INTEGER) AS QualityControlLevelID, CAST(NULL AS BIGINT) AS SiteID,
    CAST(NULL AS INTEGER) AS VariableID,
    'gauge|' || trim(GetDataURL) AS series_key
  FROM station_list
),
cat_all AS (
  SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType, VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport, TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode, QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription, BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID, GetDataURL, GetDataInflux, InfluxIdentifier, SourceID, MethodID, QualityControlLevelID, SiteID, VariableID, series_key FROM cat_odm2
  UNION ALL SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType, VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport, TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode, QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription, BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID, GetDataURL, GetDataInflux, InfluxIdentifier, SourceID, MethodID, QualityControlLevelID, SiteID, VariableID, series_key FROM cat_odm1
  UNION ALL SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType, VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport, TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode, QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription, BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID, GetDataURL, GetDataInflux, InfluxIdentifier, SourceID, MethodID, QualityControlLevelID, SiteID, VariableID, series_key FROM cat_seed
)
SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType, VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport, TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode, QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription, BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID, GetDataURL, GetDataInflux, InfluxIdentifier, SourceID, MethodID, QualityControlLevelID, SiteID, VariableID FROM cat_all WHERE Network = 'OpenLogger'
