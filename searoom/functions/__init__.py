"""Column expressions for geometry, time and text."""
