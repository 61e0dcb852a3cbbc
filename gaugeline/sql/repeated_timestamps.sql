WITH obs AS (
  SELECT 'odm2' AS kind, CAST(ResultID AS VARCHAR) AS series, ValueDateTime AS DateTime, DataValue,
    CAST(ValueDateTimeUTCOffset AS DOUBLE) AS off FROM odm2_values
  UNION ALL
  SELECT 'odm1', source_name || '|' || CAST(SiteID AS VARCHAR) || '|' || CAST(VariableID AS VARCHAR) || '|'
    || CAST(MethodID AS VARCHAR) || '|' || CAST(SourceID AS VARCHAR) || '|' || CAST(QualityControlLevelID AS VARCHAR),
    LocalDateTime, DataValue, UTCOffset FROM odm1_data_values)
SELECT kind, series, DateTime, count(*) AS n_rows, count(DISTINCT DataValue) AS n_values, count(DISTINCT off) AS n_offsets
FROM obs WHERE DateTime IS NOT NULL GROUP BY kind, series, DateTime HAVING count(*) >= 2
