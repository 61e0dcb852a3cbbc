WITH req AS (SELECT InfluxIdentifier, min(DateTime) AS "start", max(DateTime) AS "end" FROM stored_points GROUP BY InfluxIdentifier)
SELECT p.InfluxIdentifier, p.DateTime, p.DataValue, p.UTCOffset, r."start", r."end"
FROM stored_points p JOIN req r ON r.InfluxIdentifier = p.InfluxIdentifier
WHERE (r."start" IS NULL OR p.DateTime > r."start") AND (r."end" IS NULL OR p.DateTime < r."end")
