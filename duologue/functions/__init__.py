"""Column expressions for ids, cells, paths, time spans and JSON text."""
