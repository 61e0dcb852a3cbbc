SELECT source_name, SiteID, VariableID, MethodID, SourceID, QualityControlLevelID,
  CAST(date_diff('day', CAST(BeginDateTimeUTC AS DATE), CAST(BeginDateTime AS DATE)) * 24
    + hour(BeginDateTime) - hour(BeginDateTimeUTC) AS INTEGER) AS UTCOffset
FROM odm1_series_catalog
