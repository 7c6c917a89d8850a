"""Landing zone: delivery completeness checks and line validation for raw uploads."""
