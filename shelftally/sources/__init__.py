"""Storage layer: input schemas, the raw folder, stored tables and the catalog."""
