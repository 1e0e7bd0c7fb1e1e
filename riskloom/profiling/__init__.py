"""Column-level profiling of the wide input tables."""
