"""Data tests and profiling. Key constraints are validated after a load, not enforced on write."""
