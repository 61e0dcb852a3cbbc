SELECT v.ResultID, count(*) AS n_rows, count(*) FILTER (WHERE v.DataValue = var.NoDataValue) AS n_nodata,
  count(*) FILTER (WHERE lower(CAST(v.DataValue AS VARCHAR)) LIKE '%nan%') AS n_nan
FROM odm2_values v JOIN odm2_results r USING (ResultID)
JOIN (SELECT DISTINCT * FROM odm_variables WHERE source_name = 'openlogger_odm2') var ON var.VariableID = r.VariableID
GROUP BY v.ResultID
