"""Column expressions for time arithmetic, window grids, bot detection rules and strict JSON parsing."""
