"""Monitoring for the deployed model."""
