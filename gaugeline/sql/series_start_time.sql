SELECT InfluxIdentifier, min(DateTime) AS first_entry, arg_min(DataValue, DateTime) AS first_value
FROM stored_points WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%' GROUP BY InfluxIdentifier
