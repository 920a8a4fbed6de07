"""Data quality checks that identify input problems and their impact on the reports."""
