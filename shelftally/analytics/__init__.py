"""Star schema reports. Each takes a ``StarSchema``, so it can run on stored marts or raw files.

Unpartitioned windows are only applied to data with one row per calendar day or per flag value.
"""
