SELECT 'odm1' AS kind, LocalDateTime AS DateTime, DataValue, CAST(UTCOffset AS DOUBLE) AS UTCOffset
FROM odm1_data_values WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%' AND UTCOffset IS NOT NULL AND lower(CAST(UTCOffset AS VARCHAR)) NOT LIKE '%nan%' AND LocalDateTime IS NOT NULL
UNION ALL
SELECT 'odm2', ValueDateTime, DataValue, CAST(ValueDateTimeUTCOffset AS DOUBLE)
FROM odm2_values WHERE DataValue IS NOT NULL AND lower(CAST(DataValue AS VARCHAR)) NOT LIKE '%nan%' AND ValueDateTimeUTCOffset IS NOT NULL AND lower(CAST(ValueDateTimeUTCOffset AS VARCHAR)) NOT LIKE '%nan%' AND ValueDateTime IS NOT NULL
