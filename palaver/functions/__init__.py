"""Column expressions and plan helpers used by the jobs."""
