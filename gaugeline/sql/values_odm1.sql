SELECT source_name, SiteID, VariableID, MethodID, SourceID, QualityControlLevelID, DataValue, LocalDateTime AS DateTime, UTCOffset FROM odm1_data_values d
WHERE EXISTS (SELECT 1 FROM odm1_series_catalog c WHERE c.source_name = d.source_name AND c.SiteID = d.SiteID
  AND c.VariableID = d.VariableID AND c.MethodID = d.MethodID AND c.SourceID = d.SourceID
  AND c.QualityControlLevelID = d.QualityControlLevelID)
