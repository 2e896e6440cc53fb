"""Structured Streaming jobs that update tables incrementally as files arrive.

Late rows must never be dropped, so watermarks cannot be used to expire state. The jobs therefore
keep their state in tables, partitioned by date and key bucket, instead of the state store. Each
micro-batch appends new rows and rewrites only the partitions that contain updated rows.
"""
