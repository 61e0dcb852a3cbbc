"""Table operators: catalog construction, observations, points, WaterML extraction, reports."""
