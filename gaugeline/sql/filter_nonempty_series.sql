SELECT 'odm2' AS kind, ResultID, CAST(NULL AS VARCHAR) AS source_name, CAST(NULL AS BIGINT) AS SiteID,
  CAST(NULL AS INTEGER) AS VariableID, CAST(NULL AS INTEGER) AS MethodID, CAST(NULL AS INTEGER) AS SourceID,
  CAST(NULL AS INTEGER) AS QualityControlLevelID, ValueCount FROM odm2_results WHERE ValueCount > 0
UNION ALL
SELECT 'odm1', CAST(NULL AS BIGINT), source_name, SiteID, VariableID, MethodID, SourceID, QualityControlLevelID, ValueCount FROM odm1_series_catalog WHERE ValueCount > 0
