"""Column expressions and the per-row HTML helper."""
