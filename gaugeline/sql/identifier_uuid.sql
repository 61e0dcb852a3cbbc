SELECT ResultID, 'uuid_' || replace(lower(ResultUUID), '-', '_') AS InfluxIdentifier FROM odm2_results
