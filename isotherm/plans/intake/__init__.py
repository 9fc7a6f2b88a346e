"""Ingestion of readings from CSV files and the message log."""
