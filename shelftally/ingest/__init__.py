"""Ingest stored crawler lookups and responses into one raw snapshot per day."""
