"""Streaming jobs that run until the archived message log is fully consumed."""
