"""Writers for named files, text exports and keyed tables."""
