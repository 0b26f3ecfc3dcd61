"""Column expressions and small helpers that operate on single columns or on the rows within a task."""
