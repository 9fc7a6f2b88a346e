"""Queries for the serving endpoint."""
