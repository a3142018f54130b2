"""Column expressions: geometry, map projections, exact arithmetic and significance tests."""
