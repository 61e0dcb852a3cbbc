SELECT ResultID, max(ValueDateTime) AS last_value_time FROM odm2_values GROUP BY ResultID
