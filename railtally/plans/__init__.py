"""Batch jobs: ingest, preprocess, fit, predict and the incremental refresh."""
