"""Ingest of landed raw inputs: paged flood API responses, weather documents and raw tables."""
