"""Column expressions for exact arithmetic, timezone-naive timestamps and payment measures."""
