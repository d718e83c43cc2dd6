"""Feed health metrics: lag, latency, resource utilization and volume."""
