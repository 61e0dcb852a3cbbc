SELECT InfluxIdentifier, count(*) AS n_points,
  count(*) FILTER (WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%') AS n_valid,
  min(DateTime) AS first_time, max(DateTime) AS last_time,
  min(DataValue) FILTER (WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%') AS min_value,
  max(DataValue) FILTER (WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%') AS max_value
FROM stored_points GROUP BY InfluxIdentifier
