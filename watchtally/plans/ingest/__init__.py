"""Ingestion: relabelling and loading scrapes, expiring old samples and reading message topics."""
