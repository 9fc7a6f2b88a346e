"""Data quality checks on the reading history."""
