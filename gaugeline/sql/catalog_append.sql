WITH cat_seed AS (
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
)
SELECT SourceDataServiceID, Network, SiteCode, SiteName, Latitude, Longitude, State, County, SiteType, VariableCode, VariableName, VariableLevel, MethodDescription, VariableUnitsName, VariableUnitsType, VariableUnitsAbbreviation, SampleMedium, ValueType, DataType, GeneralCategory, NoDataValue, TimeSupport, TimeSupportUnitsName, TimeSupportUnitsType, TimeSupportUnitsAbbreviation, QualityControlLevelCode, QualityControlLevelDefinition, QualityControlLevelExplanation, SourceOrganization, SourceDescription, BeginDateTime, EndDateTime, UTCOffset, NumberObservations, DateLastUpdated, IsActive, ResultUUID, GetDataURL, GetDataInflux, InfluxIdentifier, SourceID, MethodID, QualityControlLevelID, SiteID, VariableID FROM cat_seed
