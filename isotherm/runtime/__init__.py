"""What every job needs from the cluster: a session, its file system and shared working storage."""
