WITH batch AS (
  SELECT 'uuid_' || replace(lower(ResultUUID), '-', '_') AS InfluxIdentifier, v.ValueDateTime AS DateTime, v.DataValue, CAST(v.ValueDateTimeUTCOffset AS DOUBLE) AS UTCOffset, 1 AS load_id
  FROM odm2_values v JOIN odm2_results r USING (ResultID)),
allp AS (SELECT InfluxIdentifier, DateTime, DataValue, UTCOffset, 0 AS load_id FROM stored_points UNION ALL SELECT * FROM batch),
ranked AS (SELECT *, row_number() OVER (PARTITION BY InfluxIdentifier, DateTime ORDER BY load_id DESC, DataValue DESC NULLS LAST, UTCOffset DESC NULLS LAST) AS rn FROM allp)
SELECT InfluxIdentifier, DateTime, DataValue, UTCOffset FROM ranked WHERE rn = 1
