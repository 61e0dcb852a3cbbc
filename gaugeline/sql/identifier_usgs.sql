SELECT GetDataURL, SiteName, VariableCode, SourceDataServiceID, regexp_replace(replace(url_encode(trim(regexp_replace('usgs_' || SiteName || '_' || VariableCode || '_' || CAST(SourceDataServiceID AS VARCHAR) || '_' || (CASE WHEN regexp_matches(GetDataURL, '(^|[?&])statCd=') THEN regexp_extract(GetDataURL, '(^|[?&])statCd=([^&#]*)', 2) WHEN regexp_matches(GetDataURL, '(^|[?&])parameterCd=') THEN regexp_extract(GetDataURL, '(^|[?&])parameterCd=([^&#]*)', 2) END), '\s+', ' ', 'g'))), '~', '%7E'), '[^A-Za-z0-9_]', '_', 'g') AS InfluxIdentifier FROM station_list
