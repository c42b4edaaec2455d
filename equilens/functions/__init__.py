"""Column expressions: NULL-safe arithmetic, guarded windows, clocks, formatting."""
