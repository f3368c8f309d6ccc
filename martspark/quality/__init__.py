"""Data quality for every layer: health checks, rejects, audit metrics and reconciliations."""
