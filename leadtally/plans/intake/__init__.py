"""Ingest and validate lender statements before any fees are calculated."""
