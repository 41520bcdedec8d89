"""Scans and sinks: reading the exports with fixed schemas, writing outboxes and versioned tables."""
