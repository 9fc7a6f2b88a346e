"""Replay stored readings to the message log and verify their delivery."""
