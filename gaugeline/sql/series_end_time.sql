SELECT InfluxIdentifier, max(DateTime) AS last_entry, arg_max(DataValue, DateTime) AS last_value
FROM stored_points WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%' GROUP BY InfluxIdentifier
