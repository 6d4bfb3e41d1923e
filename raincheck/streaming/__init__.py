"""Structured Streaming implementations of the jobs.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured; the caller sets the trigger and
starts the query. Sinks tag their commits with the batch id, which makes batch retries idempotent.
"""
