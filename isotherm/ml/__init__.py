"""Model fitting and validation. Rows are aggregated on the cluster; the driver only processes small summaries."""
