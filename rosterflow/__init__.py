"""Spark pipelines for customer records: seed, stage, deliver, ingest, store, load and audit."""
