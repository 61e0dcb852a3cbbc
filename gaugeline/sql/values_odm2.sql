SELECT r.ResultUUID, v.ValueID, v.DataValue, v.ValueDateTime AS DateTime, v.ValueDateTimeUTCOffset AS UTCOffset
FROM odm2_values v JOIN odm2_results r USING (ResultID)
