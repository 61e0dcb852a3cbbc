SELECT source_name, SiteID, VariableID, MethodID, SourceID, QualityControlLevelID, DataValue, LocalDateTime, UTCOffset FROM odm1_data_values
