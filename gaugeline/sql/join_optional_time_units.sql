SELECT r.ResultID, u.UnitsName AS TimeSupportUnitsName, u.UnitsTypeCV AS TimeSupportUnitsType,
  u.UnitsAbbreviation AS TimeSupportUnitsAbbreviation
FROM odm2_results r LEFT JOIN (SELECT DISTINCT * FROM odm_units) u ON u.UnitsID = r.TimeSeries.IntendedTimeSpacingUnitsID
WHERE r.TimeSeries IS NOT NULL
