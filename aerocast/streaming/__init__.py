"""Structured Streaming jobs: curated ingest, hourly means with lateness, continuous forecasts.

Each job reads a landing folder as a file stream (files are consumed in arrival order, a bounded
number per micro-batch) and keeps its progress in a checkpoint below its state folder, so a job
can be stopped after any batch and restarted without losing or double-applying rows. Outputs are
written per batch id with overwrite, which makes a replayed batch idempotent.
"""
