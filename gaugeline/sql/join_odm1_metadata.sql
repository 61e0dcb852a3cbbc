WITH odm1_wide AS (
  SELECT sc.*, v.VariableCode AS v_VariableCode, v.VariableName AS v_VariableName, v.VariableLevel,
    v.SampleMedium AS v_SampleMedium, v.ValueType AS v_ValueType, v.DataType AS v_DataType,
    v.VariableTypeCV AS v_GeneralCategory, v.TimeSupport AS v_TimeSupport, v.NoDataValue AS v_NoDataValue,
    vu.UnitsName AS VariableUnitsName, vu.UnitsTypeCV AS VariableUnitsType, vu.UnitsAbbreviation AS VariableUnitsAbbreviation,
    tu.UnitsName AS TimeSupportUnitsName, tu.UnitsTypeCV AS TimeSupportUnitsType, tu.UnitsAbbreviation AS TimeSupportUnitsAbbreviation,
    qc.LevelCode AS QualityControlLevelCode, qc.Definition AS QualityControlLevelDefinition,
    qc.Explanation AS QualityControlLevelExplanation
  FROM odm1_series_catalog sc
  JOIN (SELECT DISTINCT * FROM odm_variables WHERE VariableLevel IS NOT NULL) v
    ON v.source_name = sc.source_name AND v.VariableID = sc.VariableID
  JOIN (SELECT DISTINCT * FROM odm_units) vu ON vu.UnitsID = sc.VariableUnitsID
  JOIN (SELECT DISTINCT * FROM odm_units) tu ON tu.UnitsID = sc.TimeUnitsID
  JOIN (SELECT DISTINCT * FROM odm_levels) qc ON qc.LevelID = sc.QualityControlLevelID
  WHERE sc.Site IS NOT NULL
)
SELECT source_name, SiteID, VariableID, MethodID, SourceID, QualityControlLevelID, VariableLevel, VariableUnitsName, TimeSupportUnitsName, QualityControlLevelCode FROM odm1_wide
