"""Data sources and sinks: file folders, keyed tables, HTTP endpoints and warehouses."""
