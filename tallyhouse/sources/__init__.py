"""Read extracts with explicit schemas and write tables idempotently."""
