SELECT InfluxIdentifier, DateTime, DataValue, UTCOffset FROM stored_points WHERE false
