SELECT sc.source_name, sc.SiteID, sc.VariableID, sc.MethodID, sc.SourceID, sc.QualityControlLevelID,
  n.Network, n.wof, n.SourceDataServiceID
FROM odm1_series_catalog sc JOIN (SELECT DISTINCT * FROM networks) n ON n.source_name = sc.source_name
