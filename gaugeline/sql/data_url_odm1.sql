SELECT sc.source_name, sc.SiteID, sc.VariableID, sc.MethodID, sc.SourceID, sc.QualityControlLevelID,
  'https://wof.example.net' || '/' || n.wof || '/REST/waterml_1_1.svc/datavalues?location=odm:'
  || sc.SiteCode || '&variable=odm:' || sc.VariableCode || '/methodCode=' || CAST(sc.MethodID AS VARCHAR)
  || '/sourceCode=' || CAST(sc.SourceID AS VARCHAR) || '/qualityControlLevelCode='
  || CAST(sc.QualityControlLevelID AS VARCHAR) || '&startDate=&endDate=' AS GetDataURL
FROM odm1_series_catalog sc JOIN (SELECT DISTINCT * FROM networks) n ON n.source_name = sc.source_name
