"""Sales analytics on Spark for daily snapshots of a marketplace catalogue.

A crawl captures each product at most once a day, with a cumulative units-sold counter. This
package ingests and cleans those snapshots, maintains a star schema and derives daily units and
revenue from the counters.
"""

__version__ = "0.1.0"
