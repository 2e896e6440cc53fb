"""Idempotent warehouse load jobs. Each can be rerun or resumed without creating duplicates."""
