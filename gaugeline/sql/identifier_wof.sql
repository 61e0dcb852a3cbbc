SELECT source_name, SiteID, VariableID, MethodID, SourceID, QualityControlLevelID, regexp_replace(replace(url_encode('wof_' || SiteCode || '_' || VariableCode || '_' || CAST(QualityControlLevelID AS VARCHAR) || '_' || CAST(SourceID AS VARCHAR) || '_' || CAST(MethodID AS VARCHAR)), '~', '%7E'), '[^A-Za-z0-9_]', '_', 'g') AS InfluxIdentifier FROM odm1_series_catalog
