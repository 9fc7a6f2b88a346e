"""Sources and sinks: CSV files, topics, tables, indexes, models and cursors."""
