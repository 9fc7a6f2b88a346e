"""The predictions table, the serving index and the sync between them."""
