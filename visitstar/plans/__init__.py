"""End-to-end jobs (batch rebuilds, stream runs) and the named queries."""
