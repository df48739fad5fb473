"""Composed jobs: the statistics table, the report and whole-folder runs."""
