WITH odm2_v AS (SELECT DISTINCT * FROM odm_variables WHERE source_name = 'openlogger_odm2'),
odm2_wide AS (
  SELECT r.ResultID, r.ResultUUID, r.ValueCount, r.SampledMediumCV, r.TimeSeries,
         v.VariableCode, v.VariableName AS VariableNameCV, v.VariableTypeCV, v.NoDataValue,
         lv.LevelCode, lv.Definition, lv.Explanation,
         u.UnitsName, u.UnitsTypeCV, u.UnitsAbbreviation,
         tu.UnitsName AS tu_name, tu.UnitsTypeCV AS tu_type, tu.UnitsAbbreviation AS tu_abbr,
         fa.SamplingFeatureID, fa.SamplingFeatureCode, fa.SamplingFeatureName, fa.Site, fa.MethodID,
         fa.MethodDescription, fa.BeginDateTime, fa.EndDateTime, fa.BeginDateTimeUTCOffset,
         unnest(fa.ActionBy) AS ab
  FROM odm2_results r
  JOIN odm2_v v ON v.VariableID = r.VariableID
  JOIN (SELECT DISTINCT * FROM odm_levels) lv ON lv.LevelID = r.ProcessingLevelID
  JOIN (SELECT DISTINCT * FROM odm_units) u ON u.UnitsID = r.UnitsID
  LEFT JOIN (SELECT DISTINCT * FROM odm_units) tu ON tu.UnitsID = r.TimeSeries.IntendedTimeSpacingUnitsID
  JOIN (SELECT DISTINCT * FROM odm2_feature_actions WHERE Site IS NOT NULL) fa ON fa.FeatureActionID = r.FeatureActionID
  WHERE r.TimeSeries IS NOT NULL
)
SELECT ResultID, ab.OrganizationID AS OrganizationID, SamplingFeatureID, MethodID, VariableCode, LevelCode, UnitsName FROM odm2_wide
